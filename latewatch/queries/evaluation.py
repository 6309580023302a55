"""Queries that evaluate logged scores against actual outcomes and inspect saved runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.decisions import decision_columns
from latewatch.learning.calibration import calibrate, fit_calibration
from latewatch.learning.feature_sets import WITHOUT_DISTANCE
from latewatch.learning.logistic import LogisticModel
from latewatch.operators import evaluation
from latewatch.operators.evaluation import EXPERIMENT, in_split, usable_scores
from latewatch.operators.splits import TEST, VALIDATION
from latewatch.queries.inputs import read_features, read_outcomes
from latewatch.sources import saved_runs
from latewatch.sources.catalog import read_table
from latewatch.sources.schemas import SAVED_RUNS, SCORE_LOG

log = logging.getLogger(__name__)

# Classification threshold applied to logged scores.
OPERATING_THRESHOLD = 0.66


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_scores(
        read_table(spark, data_dir, SCORE_LOG), read_outcomes(spark, data_dir)
    )


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a decision label and confidence level."""
    decision_exprs = decision_columns(OPERATING_THRESHOLD)
    decisions_df = read_table(spark, data_dir, SCORE_LOG).withColumns(decision_exprs)
    return decisions_df.select("order_id", *EXPERIMENT, *decision_exprs).distinct()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each logged experiment and split."""
    return evaluation.classification_metrics(
        _scores(spark, data_dir), [*EXPERIMENT, "split_name"], OPERATING_THRESHOLD
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's confusion matrix on the test split."""
    test_scores_df = in_split(_scores(spark, data_dir), TEST)
    return evaluation.confusion_matrix(
        evaluation.classification_metrics(
            test_scores_df, EXPERIMENT, OPERATING_THRESHOLD
        )
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 36 thresholds on each experiment's validation scores and flag the one with the best F1."""
    return evaluation.tune_threshold(_scores(spark, data_dir))


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged experiments by test F1, each at the threshold tuned on its validation scores."""
    return evaluation.leaderboard(_scores(spark, data_dir))


def baseline_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the improvement of other feature sets and models over the logistic baseline on the same orders."""
    return evaluation.improvement_over(
        _scores(spark, data_dir), LogisticModel.model_name, WITHOUT_DISTANCE.name
    )


def lane_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best logged model's false negatives and false positives by shipping lane."""
    scores_df = usable_scores(
        read_table(spark, data_dir, SCORE_LOG), read_features(spark, data_dir)
    )
    return evaluation.winner_errors_by_lane(scores_df)


def risk_ranking_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the late orders captured when test orders are ranked by descending score."""
    return evaluation.ranking_gains(in_split(_scores(spark, data_dir), TEST))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare experiments by test ROC AUC, which is independent of the threshold."""
    return evaluation.ranking_quality(in_split(_scores(spark, data_dir), TEST))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed late rate per test score bin, since class weights inflate the raw scores."""
    return evaluation.calibration(in_split(_scores(spark, data_dir), TEST))


def calibrated_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to a calibrated delay probability, fitting on validation scores only."""
    calibration_map = fit_calibration(in_split(_scores(spark, data_dir), VALIDATION))
    return calibrate(read_table(spark, data_dir, SCORE_LOG).distinct(), calibration_map)


def unreadable_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved runs whose leaderboard is missing or corrupt."""
    return saved_runs.find_unreadable_runs(read_table(spark, data_dir, SAVED_RUNS))


def load_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the leaderboards of saved runs into one DataFrame, logging a warning if any are unreadable."""
    runs_df = read_table(spark, data_dir, SAVED_RUNS)
    unreadable_count, example_run_id = (
        saved_runs.find_unreadable_runs(runs_df)
        .agg(F.count("*"), F.min("run_id"))
        .first()
    )
    if unreadable_count:
        log.warning(
            "%d run(s), such as %d, have no readable leaderboard; see unreadable_saved_runs",
            unreadable_count,
            example_run_id,
        )
    return saved_runs.parse_saved_results(runs_df)


def resolve_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the scoring threshold and its source for each saved run."""
    return saved_runs.resolve_scoring_thresholds(
        read_table(spark, data_dir, SAVED_RUNS)
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most important encoded features of each saved run."""
    return saved_runs.rank_saved_features(read_table(spark, data_dir, SAVED_RUNS))
