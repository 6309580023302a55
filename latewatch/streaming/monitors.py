"""Running late-delivery rates over the order change feed, by day and state or by lane and distance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.functions.dates import SECONDS_PER_DAY, seconds_between
from latewatch.functions.geo import (
    UNKNOWN_BAND,
    distance_band,
    shipping_lane,
    state_or_unknown,
)
from latewatch.functions.numbers import percentage
from latewatch.operators.geocoding import SellerProxy
from latewatch.operators.orders import LABEL, order_outcomes
from latewatch.operators.versions import (
    VERSION_COLUMNS,
    VERSION_DDL,
    newest_versions,
    filter_newer_versions,
)
from latewatch.sources.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ORDER_UPDATES,
    TableSchema,
)
from latewatch.sources.scratch import materialize
from latewatch.streaming.customers import CustomerIndex
from latewatch.streaming.feeds import Feed, create_batch_writer
from latewatch.streaming.totals import RunningTotals

# Measures summed per group. `late_seconds` is a decimal so that retracting an order leaves no floating-point error.
SUMS_SCHEMA = TableSchema(
    "sums",
    {"orders": "bigint", "late_orders": "bigint", "late_seconds": "decimal(28,6)"},
)


class DeliveryMonitor:
    """Incrementally maintains the order count, late rate and mean delay for each group of delivered orders.

    `group_schema` defines the result table's name and grouping keys, which `with_keys` adds to order outcomes.
    """

    def __init__(
        self,
        customers: DataFrame,
        folder: str,
        group_schema: TableSchema,
        with_keys: Callable[[DataFrame], DataFrame],
    ):
        self.spark = customers.sparkSession
        self.customers = CustomerIndex(
            customers, f"{folder}/{group_schema.name}_customers"
        )
        self.keys = group_schema.columns
        self.with_keys = with_keys
        self.checkpoint = f"{folder}/checkpoints/{group_schema.name}"
        metrics = {
            "delayed_rate": percentage(F.col("late_orders"), F.col("orders")),
            "avg_late_days": F.col("late_seconds").cast("double")
            / SECONDS_PER_DAY
            / F.col("orders"),
        }
        self.totals = RunningTotals(
            self.spark, folder, group_schema, SUMS_SCHEMA, VERSION_DDL, metrics
        )
        self.result = self.totals.result

    def start(self, feed: Feed) -> StreamingQuery:
        """Start consuming the feed, resuming after the last committed batch."""
        writer = create_batch_writer(
            feed.read(self.spark, ORDER_UPDATES), self.apply, newest_versions
        )
        return feed.start(writer, self.checkpoint)

    def apply(self, versions_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch that is already deduplicated to the latest version of each order."""
        previous_entries_df = self.totals.entries_of(versions_df)
        self.totals.replace(
            previous_entries_df,
            materialize(
                filter_newer_versions(self._entries(versions_df), previous_entries_df),
                "new-entries",
            ),
            batch_id,
        )

    def _entries(self, versions_df: DataFrame) -> DataFrame:
        """Return each version's contribution to its group's totals, with nulls if it has no valid outcome."""
        contributions_df = self.with_keys(
            order_outcomes(versions_df, self.customers.covering(versions_df))
        ).select(
            "order_id",
            *self.keys,
            F.lit(1).cast("bigint").alias("orders"),
            F.col(LABEL).cast("bigint").alias("late_orders"),
            seconds_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias("late_seconds"),
        )
        return versions_df.select("order_id", *VERSION_COLUMNS).join(
            contributions_df, "order_id", "left"
        )


def create_daily_monitor(customers: DataFrame, folder: str) -> DeliveryMonitor:
    """Create a monitor grouped by delivery date and customer state."""

    def with_keys(outcomes_df: DataFrame) -> DataFrame:
        return outcomes_df.withColumn("delivery_date", F.col(DELIVERED_AT).cast("date"))

    group_schema = TableSchema(
        "daily_late_rate", {"delivery_date": "date", "customer_state": "string"}
    )
    return DeliveryMonitor(customers, folder, group_schema, with_keys)


def create_lane_monitor(
    customers: DataFrame, seller_proxy: SellerProxy, folder: str
) -> DeliveryMonitor:
    """Create a monitor grouped by shipping lane and distance band. Unknown distances get a separate band."""

    def with_keys(outcomes_df: DataFrame) -> DataFrame:
        route_columns = {
            "proxy_seller_state": state_or_unknown("proxy_seller_state"),
            "distance_band": F.coalesce(distance_band(), F.lit(UNKNOWN_BAND)),
        }
        return (
            seller_proxy.attach(outcomes_df, "order_id")
            .withColumns(route_columns)
            .select("*", shipping_lane())
        )

    group_schema = TableSchema(
        "lane_risk", {"shipping_lane": "string", "distance_band": "string"}
    )
    return DeliveryMonitor(customers, folder, group_schema, with_keys)
