"""Training jobs: the full pipeline that compares models and publishes the best one, and single-model fits."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.learning.boosting import BoostingSettings
from latewatch.learning.bundle import ModelBundle
from latewatch.learning.comparison import (
    Comparison,
    compare_models,
    importance_table,
    ranked_importances,
)
from latewatch.learning.feature_sets import WITH_DISTANCE
from latewatch.learning.model import DelayModel
from latewatch.learning.training_set import TrainingSet
from latewatch.operators.evaluation import confusion_matrix
from latewatch.operators.features import DISTANCE_PROXY_NOTE, FeatureBuilder
from latewatch.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    chronological_split,
    filter_splits,
)
from latewatch.plans.feature_store import store_feature_table
from latewatch.plans.reporting import write_reports
from latewatch.plans.run_folder import RunFolder
from latewatch.plans.support import (
    load_state_points,
    store_order_history,
    store_state_points,
    store_support_tables,
)
from latewatch.session import run_concurrently
from latewatch.sources.catalog import Sources
from latewatch.sources.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT

log = logging.getLogger(__name__)

SAMPLE_SIZE = 5000


def run_training(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    boosting: BoostingSettings = BoostingSettings(),
    retrain: bool = False,
    on_stored: Callable[[str], None] = lambda artifact: None,
) -> RunFolder:
    """Build the feature table, leaderboard, best model, reports, lookup tables and metadata from the sources.

    A completed run is skipped unless `retrain` is set, and an interrupted run resumes when restarted.
    The bundle is written last and is valid only if it was built from the current feature table, so an
    interrupted retrain is never treated as complete. `on_stored` is called with the artifact name after
    the feature table is committed, and again after the bundle.
    """
    run = RunFolder(spark, output_folder)
    if all(run.readiness().values()) and not retrain:
        log.info("%s is complete; nothing to train", output_folder)
        return run

    sources = Sources.read(spark, input_folder)
    if retrain or not run.feature_table.exists():
        builder = FeatureBuilder.build(sources)
        states = builder.proxy.geocoder.states
        run_concurrently(
            spark,
            lambda: store_feature_table(builder.feature_table(sources.orders), run),
            lambda: store_state_points(states, sources.geolocation, run),
        )
        on_stored("feature_table")
    else:
        states = load_state_points(run, sources.geolocation)
    features = run.feature_table.read()
    build_id = run.feature_table.note("build")

    comparison, *_ = run_concurrently(
        spark,
        lambda: compare_models(features, boosting),
        lambda: write_reports(features, f"{output_folder}/reports", SAMPLE_SIZE),
        lambda: store_support_tables(sources, run, states),
        lambda: store_order_history(run),
    )
    best_confusion_matrix = confusion_matrix(
        comparison.leaderboard.filter(F.col("rank") == 1)
    )
    importances = importance_table(spark, comparison.explained_model).coalesce(1)
    run_concurrently(
        spark,
        lambda: write_leaderboard(comparison, run, build=build_id),
        lambda: run.importance.write(importances, "csv", build=build_id),
        lambda: run.table("reports/confusion_matrix").write(best_confusion_matrix),
        lambda: run.metadata.write(_build_metadata(comparison), build=build_id),
    )
    bundle = ModelBundle(
        comparison.winner,
        comparison.results[0]["decision_threshold"],
        ranked_importances(comparison.explained_model),
        comparison.results,
        trained_on=filter_splits(comparison.split, TRAIN, VALIDATION),
    )
    bundle.save(spark, run.model_bundle.folder, build=build_id)
    on_stored("model_bundle")
    return run


def write_leaderboard(
    comparison: Comparison, run: RunFolder, **commit_metadata: Any
) -> None:
    """Write the four leaderboard rows as a JSON array, and as CSV with the feature list serialized to JSON."""
    run.leaderboard_records.write(comparison.results, **commit_metadata)
    csv_leaderboard = comparison.leaderboard.withColumn(
        "feature_columns", F.to_json("feature_columns")
    )
    run.leaderboard.write(csv_leaderboard.coalesce(1), "csv", **commit_metadata)


def _build_metadata(comparison: Comparison) -> dict[str, Any]:
    split_counts = dict(comparison.split.groupBy("split").count().collect())
    best_result = comparison.results[0]
    return {
        "rows_modeled": sum(split_counts.values()),
        **{
            f"{split}_rows": split_counts.get(split, 0)
            for split in (TRAIN, VALIDATION, TEST)
        },
        "best_model": comparison.winner.experiment,
        "best_model_f1": best_result["f1_score"],
        "best_threshold": best_result["decision_threshold"],
        "distance_proxy_note": DISTANCE_PROXY_NOTE,
        "target_definition": {
            "delay_days": f"{DELIVERED_AT} - {PURCHASED_AT}",
            "is_delayed": f"{DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}",
        },
    }


def fit_on_chronological_split(
    features: DataFrame, fit: Callable[[TrainingSet], DelayModel]
) -> tuple[ModelBundle, DataFrame]:
    """Fit a model on the earliest 80% of orders. Return its bundle and the held-out orders."""
    split = chronological_split(WITH_DISTANCE.select(features, PURCHASED_AT))
    train = filter_splits(split, TRAIN)
    return ModelBundle(
        fit(TrainingSet.prepare(train)), trained_on=train
    ), filter_splits(split, TEST)


def train_and_save_model(
    features: DataFrame, fit: Callable[[TrainingSet], DelayModel], bundle_folder: str
) -> tuple[DelayModel, DataFrame]:
    """Fit a model on the earliest 80% of orders and save it. Return the model and the held-out orders."""
    bundle, held_out = fit_on_chronological_split(features, fit)
    bundle.save(features.sparkSession, bundle_folder)
    return bundle.model, held_out
