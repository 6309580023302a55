"""Streaming consumers of the order change feed that maintain the orders and overdue orders tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.functions.dates import days_between
from latewatch.operators.orders import is_open
from latewatch.operators.versions import (
    VERSION_COLUMNS,
    VERSION_DDL,
    with_null_version,
    newest_versions,
    filter_newer_versions,
)
from latewatch.sources.schemas import ESTIMATED_DELIVERY_AT, ORDER_UPDATES, ORDERS
from latewatch.sources.scratch import materialize
from latewatch.sources.store import StoredTable
from latewatch.streaming.feeds import Feed, create_batch_writer


class OrderUpserter:
    """Upserts the latest version of each order into a stored orders table."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.result = StoredTable(
            spark, f"{output_dir}/{ORDERS.name}", indexed_by="order_id"
        )

    def start(self, orders: DataFrame, feed: Feed) -> StreamingQuery:
        """Start the streaming query, initializing the table from `orders` on the first run."""
        # A table written to this directory by `load_exports` has no version columns yet.
        if (
            not self.result.exists()
            or VERSION_COLUMNS[0] not in self.result.read().columns
        ):
            self.result.write(with_null_version(orders))
        writer = create_batch_writer(
            feed.read(self.spark, ORDER_UPDATES), self.apply, newest_versions
        )
        return feed.start(writer, f"{self.folder}/checkpoints/order_merge")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch that is already deduplicated to the latest version of each order."""
        self.result.upsert(
            filter_newer_versions(
                batch_df, self.result.read(only=batch_df.select("order_id"))
            ),
            ["order_id"],
        )


class OverdueOrderMonitor:
    """Maintains a table of open orders past their estimated delivery date, based on the feed's event time.

    Order details are stored only for open orders. For all others, only the latest version is stored. Each
    micro-batch looks up the versions of its orders so that a late update cannot reopen a closed order.
    """

    WATCHED = ("order_id", "order_status", ESTIMATED_DELIVERY_AT)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.open_orders = StoredTable(spark, f"{output_dir}/open_orders")
        self.versions = StoredTable(
            spark,
            f"{output_dir}/order_versions",
            f"order_id string, {VERSION_DDL}",
            "order_id",
        )
        schema = f"order_id string, order_status string, {ESTIMATED_DELIVERY_AT} timestamp_ntz, overdue_days double"
        self.result = StoredTable(spark, f"{output_dir}/overdue_orders", schema)

    def start(self, orders: DataFrame, feed: Feed) -> StreamingQuery:
        """Start the streaming query, initializing the open orders from `orders` on the first run."""
        if not self.open_orders.exists():
            self.open_orders.write(orders.filter(is_open()).select(*self.WATCHED))
        writer = create_batch_writer(
            feed.read(self.spark, ORDER_UPDATES), self.apply, newest_versions
        )
        return feed.start(writer, f"{self.folder}/checkpoints/overdue_orders")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch and recompute the overdue table.

        The whole table is recomputed because event time also advances for orders with no update.
        Versions are written last, so a replayed batch detects and reapplies the same changes.
        """
        updates_df = materialize(
            filter_newer_versions(
                batch_df, self.versions.read(only=batch_df.select("order_id"))
            ),
            "newer",
        )
        previous_event_time = F.lit(self.open_orders.note("clock")).cast(
            "timestamp_ntz"
        )
        (max_event_time,) = updates_df.agg(
            F.greatest(F.max("last_updated_at"), previous_event_time).cast("string")
        ).first()
        open_df = updates_df.filter(is_open())
        closed_df = updates_df.filter(~is_open().eqNullSafe(True))
        self.open_orders.upsert(
            open_df.select(*self.WATCHED),
            ["order_id"],
            removed=closed_df,
            clock=max_event_time,
        )

        timestamped_df = self.open_orders.read().withColumn(
            "clock", F.lit(max_event_time).cast("timestamp_ntz")
        )
        overdue_df = timestamped_df.filter(
            F.col(ESTIMATED_DELIVERY_AT) < F.col("clock")
        )
        self.result.write(
            overdue_df.select(
                *self.WATCHED,
                days_between(ESTIMATED_DELIVERY_AT, "clock").alias("overdue_days"),
            )
        )
        self.versions.upsert(
            updates_df.select("order_id", *VERSION_COLUMNS), ["order_id"]
        )
