"""Calibrate class-weighted scores into delay probabilities using isotonic regression.

The fitted mapping is a table of linear segments, so it can be persisted and applied to new scores.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from latewatch.functions.decisions import has_valid_probability
from latewatch.operators.evaluation import EXPERIMENT
from latewatch.operators.joins import join_lookup
from latewatch.operators.orders import LABEL
from latewatch.session import run_concurrently, create_local_dataframe
from latewatch.sources.scratch import materialize

# Each segment covers scores in the half-open interval [low, high).
SEGMENT_SCHEMA = "model_name string, feature_set string, low double, low_chance double, high double, high_chance double"

# Number of equal-width bins over [0, 1], used to match scores to segments with an equi-join.
NUM_SLICES = 1024

MAX_CONCURRENT_FITS = 8


def fit_calibration(scores_df: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing, least-squares) mapping to each experiment's labeled scores."""
    spark = scores_df.sparkSession
    by_score = scores_df.groupBy(*EXPERIMENT, "probability")
    tallies = materialize(
        by_score.agg(F.avg(LABEL).alias("label"), F.count("*").alias("orders")),
        "score-tallies",
    )
    experiments = tallies.select(*EXPERIMENT).distinct().collect()
    segments = []
    for start in range(0, len(experiments), MAX_CONCURRENT_FITS):
        segments += run_concurrently(
            spark,
            *[
                partial(_fit_isotonic_segments, tallies, e)
                for e in experiments[start : start + MAX_CONCURRENT_FITS]
            ],
        )
    return create_local_dataframe(spark, chain.from_iterable(segments), SEGMENT_SCHEMA)


def _fit_isotonic_segments(tallies: DataFrame, experiment: Row) -> list[tuple]:
    """Fit one experiment and return the segments between its knots, plus a constant segment at each end."""
    experiment_df = tallies.filter(
        F.struct(*EXPERIMENT)
        == F.struct(*[F.lit(experiment[key]).alias(key) for key in EXPERIMENT])
    )
    model = IsotonicRegression(featuresCol="probability", weightCol="orders").fit(
        experiment_df
    )
    knots = list(
        zip(
            model.boundaries.toArray().tolist(),
            model.predictions.toArray().tolist(),
            strict=True,
        )
    )
    return [
        (*experiment, *low, *high)
        for low, high in pairwise([(-1.0, knots[0][1]), *knots, (2.0, knots[-1][1])])
    ]


def calibrate(scores_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add `calibrated_probability`, null if there is no mapping. A `probability` outside [0, 1] is set to null."""

    def bin_index(score: Column) -> Column:
        return F.floor(score * NUM_SLICES)

    score = F.col("probability")
    low = F.col("low")
    high = F.col("high")
    covered_bins = F.sequence(
        bin_index(F.greatest(low, F.lit(0))), bin_index(F.least(high, F.lit(1)))
    )
    segments_by_bin = segments_df.withColumn("_slice", F.explode(covered_bins)).groupBy(
        *EXPERIMENT, "_slice"
    )
    segments_by_bin = segments_by_bin.agg(
        F.collect_list(F.struct("low", "low_chance", "high", "high_chance")).alias(
            "_pieces"
        )
    )
    binned_df = scores_df.withColumn(
        "probability", F.when(has_valid_probability(), score)
    ).withColumn("_slice", bin_index(score))
    joined_df = join_lookup(
        binned_df,
        materialize(segments_by_bin, "calibration"),
        [*EXPERIMENT, "_slice"],
        spread_by="order_id",
    )

    segment = F.col("_piece")
    fraction = (score - segment.low) / (segment.high - segment.low)
    calibrated_probability = (
        segment.low_chance + (segment.high_chance - segment.low_chance) * fraction
    )
    matched_df = joined_df.withColumn(
        "_piece",
        F.get(F.filter("_pieces", lambda s: (s.low <= score) & (score < s.high)), 0),
    )
    return matched_df.select(
        *scores_df.columns, calibrated_probability.alias("calibrated_probability")
    )
