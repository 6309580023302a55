"""Score what-if requests and open orders with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.decisions import decision_columns
from latewatch.learning.bundle import ModelBundle
from latewatch.learning.explanation import explain
from latewatch.learning.lead_time import safe_lead_times
from latewatch.operators.features import FeatureBuilder, feature_table
from latewatch.operators.scenarios import (
    Gazetteer,
    OrderHistory,
    complete_features,
    scenario_features,
    validate,
)
from latewatch.plans.run_folder import RunFolder
from latewatch.plans.support import load_gazetteer, load_order_history
from latewatch.session import run_concurrently
from latewatch.sources.catalog import Sources, read_table
from latewatch.sources.schemas import GEOLOCATION
from latewatch.sources.store import StoredTable

# Output columns of the scenario and open-order score tables.
SCENARIO_SCORE_COLUMNS = (
    "scenario_id",
    "submitted_at",
    "distance_km",
    "threshold",
    "probability",
    "label",
    "confidence",
)
ORDER_SCORE_COLUMNS = (
    "order_id",
    "promised_lead_days",
    "distance_km",
    "proxy_seller_state",
    "probability",
    "label",
)


@dataclass(frozen=True)
class ScenarioScorer:
    """A saved model with the lookup tables and order history needed to build features for a request."""

    bundle: ModelBundle
    gazetteer: Gazetteer
    history: OrderHistory
    features: DataFrame

    @classmethod
    def load(
        cls, run: RunFolder, input_folder: str, bundle_folder: str | None = None
    ) -> ScenarioScorer:
        """Load a run's artifacts. Missing lookup tables and features are computed from the input folder."""
        spark = run.spark
        bundle = ModelBundle.load(spark, bundle_folder or run.model_bundle.folder)
        stored_features = run.feature_table
        features = (
            stored_features.read()
            if stored_features.exists()
            else feature_table(Sources.read(spark, input_folder), details=())
        )
        gazetteer, history = run_concurrently(
            spark,
            lambda: load_gazetteer(
                run, lambda: read_table(spark, input_folder, GEOLOCATION)
            ),
            lambda: load_order_history(run, features),
        )
        return cls(bundle, gazetteer, history, features)

    def model_inputs(self, requests: DataFrame) -> DataFrame:
        """Return the valid requests with all features required by the model."""
        request_features = scenario_features(
            validate(requests), self.gazetteer, self.history
        )
        return complete_features(
            request_features, self.features, self.bundle.model.feature_set.columns
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Return the probability, predicted label and confidence for each valid request."""
        threshold = self.bundle.decision_threshold
        scored = self.bundle.model.score(self.model_inputs(requests))
        predictions = scored.withColumns(
            {"threshold": F.lit(float(threshold)), **decision_columns(threshold)}
        )
        return predictions.select(*SCENARIO_SCORE_COLUMNS)

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return each feature's contribution to the score of each valid request."""
        feature_columns = self.bundle.model.feature_set.columns
        return explain(
            self.model_inputs(requests).select("scenario_id", *feature_columns),
            self.bundle.model,
        ).drop(*feature_columns)

    def safe_lead_times(self, requests: DataFrame) -> DataFrame:
        """Find the shortest promised lead time predicted to be on time for each valid request."""
        return safe_lead_times(
            self.model_inputs(requests),
            self.bundle.model,
            self.bundle.decision_threshold,
        )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their original values and a `problem` column naming the first invalid field."""
    validated = validate(requests.withColumn("as_sent", F.struct(*requests.columns)))
    return validated.filter(F.col("problem").isNotNull()).select("as_sent.*", "problem")


def score_scenarios(
    requests: DataFrame, scorer: ScenarioScorer, output_folder: str
) -> DataFrame:
    """Deduplicate requests, write scores for the valid ones and quarantine the invalid ones."""
    spark = requests.sparkSession
    scores = StoredTable(spark, f"{output_folder}/scenario_scores")
    quarantine = StoredTable(spark, f"{output_folder}/rejected_requests")
    run_concurrently(
        spark,
        lambda: scores.write(scorer.score(requests.distinct())),
        lambda: quarantine.write(rejected_requests(requests).distinct()),
    )
    return scores.read()


def score_open_orders(
    orders: DataFrame, builder: FeatureBuilder, bundle_folder: str, output_folder: str
) -> DataFrame:
    """Write and return the late-delivery probability for every open order."""
    spark = orders.sparkSession
    bundle = ModelBundle.load(spark, bundle_folder)
    predictions = bundle.model.score(builder.open_orders(orders)).withColumns(
        decision_columns(bundle.decision_threshold)
    )
    scores = StoredTable(spark, f"{output_folder}/open_order_scores")
    scores.write(predictions.select(*ORDER_SCORE_COLUMNS))
    return scores.read()
