"""Tests that incremental jobs stay correct after a failure at any point and with out-of-order updates."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from latewatch.operators.features import feature_table
from latewatch.operators.geocoding import SellerProxy
from latewatch.session import create_local_dataframe
from latewatch.sources import store
from latewatch.sources.catalog import Sources
from latewatch.sources.schemas import ORDER_UPDATES
from latewatch.sources.store import StoredTable
from latewatch.streaming.feeds import Feed, replay_as_feed
from latewatch.streaming.monitors import create_daily_monitor, create_lane_monitor
from latewatch.streaming.orders import OrderUpserter, OverdueOrderMonitor
from tests import marketplace
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.marketplace import order, make_update

TABLES = marketplace.make_edge_case_tables()


@contextmanager
def stopping_after(writes: int):
    """Inject a failure after the given number of table writes and assert that the block raises it."""
    original_write = StoredTable.write
    write_counter = count(1)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) == writes:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "write", write_then_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def write_feed(base_dir, schema, *batches) -> Feed:
    for batch_id, rows in enumerate(batches):
        marketplace.write_parquet_file(
            base_dir / "feed" / f"{batch_id}.parquet", schema, rows
        )
    return Feed(str(base_dir / "feed"), files_per_batch=1)


def run_with_restarts(start_query, *fail_after_writes: int) -> None:
    for writes in fail_after_writes:
        with stopping_after(writes):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def sources(spark, awkward_dir):
    return Sources.read(spark, awkward_dir)


@pytest.fixture
def overlapping_feed(tmp_path):
    updates = TABLES["order_updates"]
    return write_feed(
        tmp_path, ORDER_UPDATES, updates[150:], updates[:100], updates[50:200]
    )


def test_order_upserter_recovers_from_failures(
    spark, sources, overlapping_feed, awkward_dir, tmp_path
):
    upserter = OrderUpserter(spark, str(tmp_path))
    run_with_restarts(lambda: upserter.start(sources.orders, overlapping_feed), 1, 2)
    assert_matches_sql(upserter.result.read(), "merge_order_updates", awkward_dir)


def test_overdue_monitor_recovers_from_failures(
    spark, sources, overlapping_feed, awkward_dir, tmp_path
):
    monitor = OverdueOrderMonitor(spark, str(tmp_path))
    run_with_restarts(lambda: monitor.start(sources.orders, overlapping_feed), 5, 2)
    assert_matches_sql(monitor.result.read(), "overdue_orders_stream", awkward_dir)


def test_daily_monitor_recovers_from_failures_between_and_after_writes(
    sources, overlapping_feed, awkward_dir, tmp_path
):
    monitor = create_daily_monitor(sources.customers, str(tmp_path))
    run_with_restarts(lambda: monitor.start(overlapping_feed), 3, 1)
    rates_df = monitor.result.read().drop("late_seconds", "avg_late_days")
    assert_matches_sql(rates_df, "daily_late_rate_stream", awkward_dir)


def test_indexed_lane_monitor_recovers_from_failures(
    sources, overlapping_feed, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "PART_BYTES", 1500)
    proxy = SellerProxy.build(sources.customers, sources.sellers, sources.geolocation)
    run_with_restarts(
        lambda: create_lane_monitor(sources.customers, proxy, str(tmp_path)).start(
            overlapping_feed
        ),
        4,
        1,
    )
    result = create_lane_monitor(sources.customers, proxy, str(tmp_path)).result.read()
    assert_matches_sql(
        result.drop("late_orders", "late_seconds"), "lane_risk_stream", awkward_dir
    )


def test_cancellation_retracts_delivery_even_when_out_of_order(spark, tmp_path):
    customers = create_local_dataframe(
        spark, [("c1", "AA"), ("c2", "BB")], "customer_id string, customer_state string"
    )
    monitor = create_daily_monitor(customers, str(tmp_path))
    batches = [
        (
            [
                make_update(1, 1, order("a")),
                make_update(9, 5, order("b", status="canceled")),
            ],
            [("AA", 1)],
        ),
        (
            [make_update(2, 1, order("a", "c2")), make_update(3, 2, order("b"))],
            [("BB", 1)],
        ),
        ([make_update(4, 3, order("a", "c2", status="canceled"))], []),
    ]
    for batch_id, (updates, expected) in enumerate(batches):
        marketplace.write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", ORDER_UPDATES, updates
        )
        monitor.start(Feed(str(tmp_path / "feed"))).awaitTermination()
        assert_same_rows(
            monitor.result.read().select("customer_state", "orders"), expected
        )


@pytest.mark.parametrize("arrival", ["received_at", None])
def test_replay_splits_all_rows_into_multiple_batches(spark, awkward_dir, arrival):
    feed = replay_as_feed(
        spark.read.parquet(f"{awkward_dir}/order_updates.parquet"), arrival
    )
    replayed_df = spark.read.parquet(feed.folder)
    assert len(replayed_df.inputFiles()) >= 3 * feed.files_per_batch
    assert_same_rows(replayed_df, TABLES["order_updates"])


# Three customers: one near the seller, one far away and one with no location.
# UPDATED_ORDERS shifts the median distance from the near customer's to the far customer's.
SHOP_TABLES = {
    "geolocation": [(1, 0.0, 0.0, "a", "AA"), (2, 0.0, 5.0, "b", "BB")],
    "shop_sellers": [("s", 1, "a", "AA")],
    "shop_customers": [
        ("near", "u", 1, "a", "AA"),
        ("far", "u", 2, "b", "BB"),
        ("lost", "u", None, None, "ZZ"),
    ],
    "shop_orders": [
        order("a", "near"),
        order("b", "near"),
        order("c", "far"),
        order("d", "lost"),
        order("e", "near"),
    ],
}
UPDATED_ORDERS = [
    order("a", "near", "canceled"),
    order("b", "far", transit=None),
    order("f", "far"),
    order("g", "lost"),
]
