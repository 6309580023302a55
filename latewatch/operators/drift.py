"""Measure feature drift between a model's training data and its inference requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import finite_or_null
from latewatch.operators.joins import join_lookup
from latewatch.operators.medians import exact_medians
from latewatch.operators.ranking import with_running_sums
from latewatch.session import create_local_dataframe
from latewatch.sources.scratch import materialize

SIDES = ("train", "request")

# Round numeric values to this many decimal places so floating-point noise is not reported as drift.
DECIMALS = 6


def compute_input_drift(
    train_df: DataFrame,
    requests_df: DataFrame,
    numeric: Sequence[str],
    texts: Sequence[str],
) -> DataFrame:
    """Compare the training and request distributions of each given column, ignoring nulls.

    `drift` ranges from 0 to 1: the Kolmogorov-Smirnov distance for numeric columns and the total variation
    distance for categorical (`texts`) columns. `outside` counts requests outside the training range or in a
    category not seen in training. Both metrics are exact, and null if either dataset has no values.
    """
    numeric_df = _count_feature_values(
        train_df,
        requests_df,
        [finite_or_null(name).cast("double").alias(name) for name in numeric],
    )
    categorical_df = _count_feature_values(
        train_df, requests_df, [F.col(name) for name in texts]
    )
    counts_df = numeric_df.drop("value").unionByName(categorical_df.drop("value"))
    totals_df = materialize(
        counts_df.groupBy("feature").agg(
            *[F.sum(s).alias(f"{s}_values") for s in SIDES]
        ),
        "input-sizes",
    )

    def with_proportion_diff(
        df: DataFrame, train_count_col: str, request_count_col: str
    ) -> DataFrame:
        nonzero_totals_df = totals_df.filter("train_values > 0 AND request_values > 0")
        abs_diff = F.abs(
            F.col(train_count_col) / F.col("train_values")
            - F.col(request_count_col) / F.col("request_values")
        )
        return join_lookup(
            df, nonzero_totals_df, ["feature"], spread_by="value", how="inner"
        ).withColumn("gap", abs_diff)

    def count_requests_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, request, 0)) AS outside")

    rounded_counts = numeric_df.groupBy(
        "feature", F.round("value", DECIMALS).alias("value")
    )
    rounded_counts = rounded_counts.agg(*[F.sum(side).alias(side) for side in SIDES])
    cumulative_df = with_running_sums(
        rounded_counts,
        ["value"],
        ["feature"],
        {f"{side}_so_far": side for side in SIDES},
    )
    out_of_range_count = count_requests_where(
        "train = 0 AND train_so_far IN (0, train_values)"
    )
    numeric_drift_df = (
        with_proportion_diff(cumulative_df, "train_so_far", "request_so_far")
        .groupBy("feature")
        .agg(F.max("gap"), out_of_range_count)
    )
    categorical_drift_df = (
        with_proportion_diff(categorical_df, *SIDES)
        .groupBy("feature")
        .agg(F.sum("gap") / 2, count_requests_where("train = 0"))
    )

    features_df = create_local_dataframe(
        train_df.sparkSession,
        [(name,) for name in (*numeric, *texts)],
        "feature string",
    )
    result_df = features_df.join(totals_df, "feature", "left").fillna(0)
    result_df = result_df.join(
        numeric_drift_df.union(categorical_drift_df).toDF(
            "feature", "drift", "outside"
        ),
        "feature",
        "left",
    )
    for side in SIDES:
        medians_df = exact_medians(
            numeric_df.filter(F.col(side) > 0),
            ["feature"],
            {f"{side}_median": F.col("value")},
            side,
        )
        result_df = result_df.join(medians_df, "feature", "left")
    return result_df


def _count_feature_values(
    train_df: DataFrame, requests_df: DataFrame, columns: Sequence[Column]
) -> DataFrame:
    """Count the occurrences of each (`feature`, `value`) pair in the training and request data."""
    combined_df = train_df.select(F.lit("train").alias("side"), *columns).union(
        requests_df.select(F.lit("request"), *columns)
    )
    grouped = (
        combined_df.unpivot("side", None, "feature", "value")
        .dropna()
        .groupBy("feature", "value")
    )
    return materialize(
        grouped.agg(*[F.count_if(F.col("side") == side).alias(side) for side in SIDES]),
        "input-values",
    )
