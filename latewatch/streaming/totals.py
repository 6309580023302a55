"""Incremental grouped sums over the order change feed, with retractions for corrected orders.

Late updates are always counted, so there is no watermark. A ledger stores each order's current
contribution to the totals. Each micro-batch retracts the previous contributions of the orders it
updates and adds their new ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.sources.schemas import TableSchema
from latewatch.sources.scratch import materialize_unless_scan
from latewatch.sources.store import StoredTable


class RunningTotals:
    """Maintains a `result` table of `sums` and `derived_metrics`, backed by a per-order `ledger`.

    `group_schema` defines the result table's name and grouping keys. Each ledger entry holds an `order_id`,
    the columns in `extra_columns_ddl`, the grouping keys and the order's contribution to each sum.
    `sums` must include an `orders` column. Null contributions are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        group_schema: TableSchema,
        sums: TableSchema,
        extra_columns_ddl: str,
        derived_metrics: dict[str, Column],
    ):
        self.keys = group_schema.columns
        self.sums = sums
        self.figures = derived_metrics
        path = f"{output_dir}/{group_schema.name}"
        totals_ddl = f"{group_schema.ddl}, {sums.ddl}"
        self.ledger = StoredTable(
            spark,
            f"{path}_ledger",
            f"order_id string, {extra_columns_ddl}, {totals_ddl}",
            "order_id",
        )
        self.result = StoredTable(
            spark,
            path,
            ", ".join([totals_ddl, *(f"{name} double" for name in derived_metrics)]),
        )

    def entries_of(self, orders: DataFrame) -> DataFrame:
        """Return the ledger entries for the given orders."""
        return materialize_unless_scan(
            self.ledger.read(only=orders.select("order_id")), "earlier-entries"
        )

    def replace(
        self, previous_entries: DataFrame, new_entries: DataFrame, batch_id: int
    ) -> None:
        """Replace the matching `previous_entries` with the materialized `new_entries` and update the totals.

        The totals are written before the ledger and record the batch ID. A replayed batch therefore either
        finds both tables unchanged, or skips the totals and only updates the ledger.
        """
        if self.result.note("batch") != batch_id:
            superseded_df = previous_entries.join(new_entries, "order_id", "left_semi")
            retractions_df = superseded_df.withColumns(
                {name: -F.col(name) for name in self.sums.columns}
            )
            dfs = [
                df.select(*self.keys, *self.sums.columns)
                for df in (self.result.read(), new_entries, retractions_df)
            ]
            agg_exprs = [
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in self.sums.types.items()
            ]
            totals_df = (
                reduce(DataFrame.unionByName, dfs)
                .groupBy(*self.keys)
                .agg(*agg_exprs)
                .filter(F.col("orders") > 0)
            )
            self.result.write(totals_df.withColumns(self.figures), batch=batch_id)
        self.ledger.upsert(new_entries, ["order_id"])
