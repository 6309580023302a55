"""Retrain after order updates and promote the new model only if it outperforms the serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.learning.bundle import ModelBundle
from latewatch.learning.logistic import fit_logistic
from latewatch.operators.evaluation import classification_metrics
from latewatch.operators.features import feature_table
from latewatch.plans.feature_store import refresh_feature_table, store_feature_table
from latewatch.plans.run_folder import RunFolder
from latewatch.plans.training import fit_on_chronological_split
from latewatch.session import run_concurrently, create_local_dataframe
from latewatch.sources.catalog import Sources
from latewatch.sources.scratch import materialize

EVALUATION_SCHEMA = (
    "role string, train_rows bigint, test_rows bigint, late_rows bigint, "
    "true_positive bigint, false_positive bigint, f1_score double, serving boolean"
)


def retrain_and_promote(
    sources: Sources, updates: DataFrame, serving_folder: str
) -> DataFrame:
    """Fit a logistic regression candidate on the refreshed features and evaluate it against the incumbent.

    Both are evaluated on the latest orders that neither was trained on. The candidate is always saved as
    `candidate_bundle`, and replaces the serving bundle only if its F1 is strictly higher. Promotion is an
    atomic commit, so an interrupted run leaves a complete model serving. If the folder has no model, one is
    first trained on the orders before the updates. Writes and returns one evaluation row per role.
    """
    spark = updates.sparkSession
    run = RunFolder(spark, serving_folder)
    bundle_folder = run.model_bundle.folder
    if not run.model_bundle.exists():
        initial_bundle, _ = fit_on_chronological_split(
            store_feature_table(feature_table(sources), run), fit_logistic
        )
        initial_bundle.save(spark, bundle_folder, build=run.feature_table.note("build"))
    incumbent = ModelBundle.load(spark, bundle_folder)
    if incumbent.trained_on is None:
        raise ValueError(
            f"the bundle in {bundle_folder} doesn't say which orders it learnt from, so no test can be fair"
        )

    candidate, held_out = fit_on_chronological_split(
        refresh_feature_table(sources, updates, run), fit_logistic
    )
    test_orders = materialize(
        held_out.join(incumbent.trained_on, "order_id", "left_anti"), "unseen-orders"
    )
    incumbent_metrics, candidate_metrics, _ = run_concurrently(
        spark,
        lambda: _evaluate_bundle(incumbent, test_orders),
        lambda: _evaluate_bundle(candidate, test_orders),
        lambda: candidate.save(spark, f"{serving_folder}/candidate_bundle"),
    )
    previous_version = run.model_bundle.latest().name
    if candidate_metrics["f1_score"] > incumbent_metrics["f1_score"]:
        candidate.save(spark, bundle_folder, build=run.feature_table.note("build"))
    promoted = run.model_bundle.latest().name != previous_version
    rows = [
        ("incumbent", *incumbent_metrics.values(), not promoted),
        ("candidate", *candidate_metrics.values(), promoted),
    ]
    evaluation_table = run.table("promotion_trial")
    evaluation_table.write(create_local_dataframe(spark, rows, EVALUATION_SCHEMA))
    return evaluation_table.read()


def _evaluate_bundle(bundle: ModelBundle, orders: DataFrame) -> dict[str, float]:
    metrics = classification_metrics(
        bundle.model.score(orders), [], bundle.decision_threshold
    ).fillna(0)
    late_count = F.col("true_positive") + F.col("false_negative")
    summary = metrics.select(
        (late_count + F.col("true_negative") + F.col("false_positive")).alias(
            "test_rows"
        ),
        late_count.alias("late_rows"),
        "true_positive",
        "false_positive",
        "f1_score",
    )
    return {"train_rows": bundle.trained_on.count(), **summary.first().asDict()}
