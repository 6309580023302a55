"""Row numbering, running sums and ranking without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.joins import join_lookup
from latewatch.session import is_broadcastable
from latewatch.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Rows are range-partitioned into sorted partitions of similar size, regardless of group size, and each
    partition is numbered independently; a broadcastable table uses a plain window instead. `order_by` must
    have no ties within a group, and the `by` columns must not be null.
    """
    if is_broadcastable(df):
        window = Window.partitionBy(*by)
        window_cols = {
            "position": F.row_number().over(window.orderBy(*order_by)),
            "group_size": F.count("*").over(window),
        }
        return materialize(
            df.withColumns(
                {name: column.cast("long") for name, column in window_cols.items()}
            ),
            "numbered-rows",
        )
    partitioned_df = (
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    return with_row_numbers_from_slices(partitioned_df, by)


def with_row_numbers_from_slices(
    partitioned_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Derive `position` and `group_size` from a `_serial` that is consecutive within each group and `_slice`.

    The input is materialized first so that the partition sizes and the rows always come from the same task attempt.
    """
    partitioned_df = materialize(partitioned_df, "numbered-rows")
    partition_stats = partitioned_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    partition_window = Window.partitionBy(*by).orderBy("_slice")
    group_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        *by,
        "_slice",
        (F.sum("_rows").over(partition_window) - F.col("_last")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    with_offsets = join_lookup(
        partitioned_df,
        materialize(offsets, "slice-shifts"),
        [*by, "_slice"],
        spread_by="_serial",
    )
    return with_offsets.withColumn("position", F.col("_serial") + F.col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add per-group running sums, including the current row. `sum_cols` maps output names to input columns.

    As in `with_row_numbers`, each range partition is summed independently, then offset by the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    totals = partitioned_df.groupBy(*by, "_slice").agg(
        *[F.sum(column).alias(name) for name, column in sum_cols.items()]
    )
    partition_window = Window.partitionBy(*by).orderBy("_slice")
    offsets = totals.withColumns(
        {name: F.sum(name).over(partition_window) - F.col(name) for name in sum_cols}
    )
    with_offsets = join_lookup(
        partitioned_df,
        materialize(offsets, "slice-shifts"),
        [*by, "_slice"],
        spread_by=F.struct(*order_by),
    )
    running_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_sums = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in sum_cols.items()
    }
    return with_offsets.withColumns(running_sums).drop("_slice")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based `rank`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def weighted_mode(value: Column, count_col: str) -> Column:
    """Return the non-null value with the highest `count_col` in the group, breaking ties by the smallest value."""
    candidate = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]
