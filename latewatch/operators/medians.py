"""Exact medians for groups of any size.

Spark's `median` collects all distinct values of a group in one task. This module first uses a histogram to
find the bin containing each group's median. The rows in that bin, plus one weighted row for each of the
lower and upper tails, have the same median as the full group. This step repeats until few rows remain.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.joins import join_lookup
from latewatch.session import estimate_size_bytes, estimate_input_bytes
from latewatch.sources.scratch import materialize

# Maximum number of rows per group to collect in a single task.
GROUP_LIMIT = 250_000

# Tables up to this size have few enough distinct values to aggregate in a single task.
SMALL_TABLE_BYTES = 4 << 20

# Tables above this size always use histograms, since checking group sizes first would save nothing.
LARGE_TABLE_BYTES = 256 << 20

# The first pass uses log-scale bins, 0.2% wide at every magnitude, so it needs no statistics about the data.
LOG_BIN_EXPR = (
    "if(_value = 0, 0, bigint(signum(_value) * floor(512 * (ln(abs(_value)) + 750))))"
)

# Later passes use equal-width bins. Each endpoint gets its own bin to guarantee progress on every pass.
EQUAL_WIDTH_BIN_EXPR = "if(_value = _low, -1, floor(4096 * ((_value - _low) / (_high - _low))) + int(_value = _high))"


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    weight: str | None = None,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the median of each measure, averaging the two middle values for even counts.

    Keys must not be null, and measures must be finite or null; nulls are ignored. `weight` names an
    optional frequency column. With no keys, exactly one row is returned. For weighted input, `drawn_from`
    may be the lookup table that all measure values came from; its size then bounds their cardinality.

    Without `drawn_from`, a large input is scanned at least twice, so it should be cheap to recompute.
    """
    measure_cols = {name: value.cast("double") for name, value in measures.items()}
    is_low_cardinality = (
        weight
        and estimate_size_bytes(rows if drawn_from is None else drawn_from)
        <= SMALL_TABLE_BYTES
    )
    if drawn_from is not None and not is_low_cardinality:
        rows = materialize(rows, "median-input")
    if not is_low_cardinality and (
        estimate_input_bytes(rows) > LARGE_TABLE_BYTES or _has_large_group(rows, keys)
    ):
        values = rows.select(
            *keys,
            (F.col(weight) if weight else F.lit(1)).cast("long").alias("_weight"),
            F.posexplode(F.array(*measure_cols.values())).alias("_measure", "_value"),
        )
        rows, weight = _compress_values(values, [*keys, "_measure"]), "_weight"
        measure_cols = {
            name: F.expr(f"if(_measure = {index}, _value, null)")
            for index, name in enumerate(measure_cols)
        }
    return rows.groupBy(*keys).agg(
        *[
            _in_memory_median(value, weight).alias(name)
            for name, value in measure_cols.items()
        ]
    )


def subtotal_medians(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    expand_subtotals: Callable[..., DataFrame],
) -> DataFrame:
    """Return the `median` of a measure for every subtotal of a modest number of groups, using two scans.

    `expand_subtotals(df, *passthrough_cols)` replicates each row once per subtotal it belongs to, with that
    subtotal's keys. Only the per-group histograms are expanded this way; input rows are kept only if they fall
    in the median bin of some subtotal. Keys and measure must not be null.
    """
    keys, source_bin = list(keys), F.struct(*keys, "_bin").alias("_origin")
    values = rows.select(
        *keys, F.col(measure).cast("double").alias("_value"), F.lit(1).alias("_weight")
    )
    base_bins = materialize(
        _histogram(values, keys, LOG_BIN_EXPR), "finest-bins"
    ).select("*", source_bin)
    expanded_bins = expand_subtotals(
        base_bins, "_origin", "_bin", "_rows", "_bottom", "_top"
    )
    bins = expanded_bins.groupBy(*keys, "_bin").agg(
        *[F.sum("_rows").alias(name) for name in ("_weight", "_rows")],
        F.min("_bottom").alias("_bottom"),
        F.max("_top").alias("_top"),
    )
    median_bins = materialize(_find_median_bins(bins, keys), "median-bins")
    candidate_bins = (
        expanded_bins.drop("_rows")
        .join(median_bins.filter("_rows > 0"), keys)
        .filter("_bottom BETWEEN _low AND _high")
    )
    candidate_bins = materialize(candidate_bins.select("_origin", *keys), "wanted-bins")
    binned_df = values.withColumn("_bin", F.expr(LOG_BIN_EXPR)).select(
        source_bin, "_weight", "_value"
    )
    matched_df = join_lookup(
        binned_df, candidate_bins, ["_origin"], spread_by="_value", how="inner"
    ).drop("_origin")
    candidates = materialize(
        matched_df.unionByName(
            _collapse_tails(median_bins, keys).drop("_low", "_high")
        ),
        "median-candidates",
    )
    return exact_medians(
        candidates, keys, {"median": F.col("_value")}, weight="_weight"
    )


def _has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    return (
        not rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {GROUP_LIMIT}")
        .isEmpty()
    )


def _in_memory_median(value: Column, weight: str | None) -> Column:
    """Compute the median of a group known to fit in one task. Sorting a list is 3x as fast as `percentile`."""
    if weight:
        return F.percentile(value, 0.5, F.col(weight))
    sorted_values = F.sort_array(F.collect_list(value))
    count = F.count(value).cast("int")
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(count, 1)) / 2
    )


def _compress_values(values: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce each group to a small set of weighted values with the same median."""
    bin_expr = LOG_BIN_EXPR
    while True:
        median_bins = materialize(
            _find_median_bins(_histogram(values, keys, bin_expr), keys), "median-bins"
        )
        unresolved_ranges = median_bins.filter("_rows > 0").select(
            *keys, "_low", "_high"
        )
        with_bounds = join_lookup(
            values.drop("_low", "_high"),
            unresolved_ranges,
            keys,
            spread_by="_value",
            how="inner",
        )
        values = with_bounds.filter("_value BETWEEN _low AND _high").unionByName(
            _collapse_tails(median_bins, keys)
        )
        # Another histogram pass is cheaper than sorting many values, so iterate until well below the limit.
        if median_bins.filter(f"_rows > {GROUP_LIMIT // 5}").isEmpty():
            return values
        values = materialize(values, "median-candidates")
        bin_expr = EQUAL_WIDTH_BIN_EXPR


def _collapse_tails(median_bins: DataFrame, keys: list[str]) -> DataFrame:
    """Return one weighted row for the values below each median bin and one for the values above it."""
    tails = median_bins.selectExpr(
        *keys,
        "_low",
        "_high",
        "stack(2, _below, _low, _above, _high) AS (_weight, _value)",
    )
    return tails.filter("_weight > 0")


def _histogram(values: DataFrame, keys: list[str], bin_expr: str) -> DataFrame:
    return values.groupBy(*keys, F.expr(bin_expr).alias("_bin")).agg(
        F.expr("sum(if(_value IS NULL, 0, _weight)) AS _weight"),
        F.expr("count(*) AS _rows"),
        F.expr("min(_value) AS _bottom"),
        F.expr("max(_value) AS _top"),
    )


def _find_median_bins(bins: DataFrame, keys: list[str]) -> DataFrame:
    """Find the `_low` to `_high` range containing each group's median, its `_rows`, and the weight outside it.

    A group is resolved (`_rows` is 0) if its median bin holds a single distinct value, or if the
    midpoint falls between two bins. The two bounds are then the middle values themselves.
    """
    window = Window.partitionBy(*keys).orderBy("_bin")
    cumulative_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_tail_weights = bins.withColumns(
        {
            "_below": cumulative_weight - F.col("_weight"),
            "_above": total_weight - cumulative_weight,
        }
    )
    is_resolved = "count(*) > 1 OR min(_bottom) <=> max(_top)"
    return (
        with_tail_weights.filter("abs(_below - _above) <= _weight")
        .groupBy(*keys)
        .agg(
            F.expr("least(min(_top), max(_bottom)) AS _low"),
            F.expr("greatest(min(_top), max(_bottom)) AS _high"),
            F.expr(f"if({is_resolved}, 0, min(_rows)) AS _rows"),
            F.expr(f"if({is_resolved}, 1, min(_below)) AS _below"),
            F.expr(f"if({is_resolved}, 1, min(_above)) AS _above"),
        )
    )
