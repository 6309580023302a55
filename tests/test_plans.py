"""Tests for the query plans and I/O patterns that determine whether jobs scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from latewatch.learning.encoding import Encoder
from latewatch.learning.feature_sets import FeatureSet
from latewatch.operators import joins
from latewatch.queries import features, reports
from latewatch.session import create_local_dataframe
from latewatch.sources import files, scratch, store
from latewatch.sources.catalog import Sources
from latewatch.sources.schemas import ORDER_UPDATES
from latewatch.sources.store import StoredTable
from latewatch.streaming.feeds import Feed
from latewatch.streaming.monitors import create_daily_monitor
from latewatch.streaming.orders import OrderUpserter
from tests import marketplace
from tests.helpers import assert_same_rows, get_physical_plan
from tests.marketplace import order, make_update


@contextmanager
def recording(owner, name):
    """Spy on attribute `name` of `owner`, recording each call's positional arguments and return value."""
    original, calls = getattr(owner, name), []

    def spy(*args, **kwargs):
        calls.append((args, result := original(*args, **kwargs)))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield calls


@pytest.mark.parametrize("query", [features.feature_table, reports.top_lane_orders])
def test_customers_are_joined_once_and_skew_detection_runs_only_on_scans(
    spark, tiny_dir, without_broadcasts, query
):
    with (
        recording(DataFrameWriter, "parquet") as scratch_writes,
        recording(DataFrameWriter, "save") as output_writes,
        recording(type(spark.range(1)), "collect") as collect_calls,
        recording(joins, "hot_key_salts") as salt_calls,
    ):
        result = query(spark, tiny_dir)
    computed_dfs = [
        result,
        *(args[0]._df for args, _ in scratch_writes + output_writes),
        *(args[0] for args, _ in collect_calls),
    ]
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in computed_dfs
    )
    assert len(re.findall(r"Join \w+, \(+customer_id", plans)) == 1
    assert salt_calls and not any(
        re.search("Join|Exchange", get_physical_plan(args[0])) for args, _ in salt_calls
    )


def test_large_vocabulary_is_joined_not_inlined_in_plan(spark):
    df = spark.range(60_000).selectExpr(
        "id", "format_string('%06d', id) AS route_pair", "'AA' AS customer_state"
    )
    encoder = Encoder.fit(
        df.filter("id > 0"), FeatureSet("Two", ("customer_state", "route_pair"))
    )
    encoded_df = encoder.encode(df, [])
    expected = F.when(
        F.col("id") > 0, F.array(F.lit(0), F.col("id").cast("int"))
    ).otherwise(F.array(F.lit(0)))
    assert encoded_df.filter(F.col("hot_slots") == expected).count() == 60_000
    assert "array_position" not in get_physical_plan(
        encoded_df
    ) and "059999" not in get_physical_plan(encoded_df)


def test_small_batch_reads_only_affected_buckets(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "PART_BYTES", 20_000)
    sources = Sources.read(spark, sample_dir)
    updated_order = order(
        sources.orders.first().order_id, sources.customers.dropna().first().customer_id
    )
    marketplace.write_parquet_file(
        tmp_path / "feed" / "0.parquet",
        ORDER_UPDATES,
        [make_update(1, 1, updated_order)],
    )
    upserter = OrderUpserter(spark, str(tmp_path))
    monitor = create_daily_monitor(sources.customers, str(tmp_path))
    with recording(StoredTable, "_scan") as scans:
        upserter.start(sources.orders, Feed(str(tmp_path / "feed"))).awaitTermination()
        monitor.start(Feed(str(tmp_path / "feed"))).awaitTermination()

    scanned_files = [path for _, df in scans for path in df.inputFiles()]
    for table in ("shop_orders", "daily_late_rate_customers"):
        assert (
            len(list((tmp_path / table / "v000001").glob(f"{store.BUCKET_COLUMN}=*")))
            >= 8
        )
        assert sum(f"/{table}/" in path for path in scanned_files) == 1
    assert (
        upserter.result.read().filter("last_update_id = 1").count()
        == monitor.result.read().first().orders
        == 1
    )
    assert (
        create_daily_monitor(sources.customers, str(tmp_path))
        .customers.copy.latest()
        .name
        == "v000001"
    )


def test_writer_does_not_relist_table_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = create_local_dataframe(spark, [(1,)], "key int")
    table.write(df)
    with recording(files, "list_names") as list_calls:
        table.upsert(df, ["key"])
        assert_same_rows(table.read(), [(1,)])
    assert not list_calls
    StoredTable(spark, str(tmp_path)).write(df.limit(0))
    assert table.read().isEmpty()


def test_executor_local_storage_is_rejected(spark, tmp_path, monkeypatch):
    scratch.require_shared_storage(spark, str(tmp_path))
    monkeypatch.setattr(files, "list_names", lambda *_: ["_SUCCESS"])
    with pytest.raises(RuntimeError, match="local to each machine"):
        scratch.require_shared_storage(spark, str(tmp_path))
