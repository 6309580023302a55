"""Score open orders and track weekly model quality against actual delivery outcomes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.functions.numbers import ratio_or_zero
from latewatch.learning.bundle import ModelBundle
from latewatch.operators.features import FeatureBuilder, fill_unknown_routes
from latewatch.operators.joins import join_lookup
from latewatch.operators.orders import (
    LABEL,
    has_valid_estimate,
    is_delivered,
    is_open,
    order_outcomes,
)
from latewatch.operators.versions import (
    VERSION_COLUMNS,
    VERSION_DDL,
    get_earliest_versions,
    newest_versions,
)
from latewatch.sources.schemas import DELIVERED_AT, ORDER_UPDATES, TableSchema
from latewatch.sources.scratch import materialize_unless_scan, materialize
from latewatch.streaming.customers import CustomerIndex
from latewatch.streaming.feeds import Feed, create_batch_writer
from latewatch.streaming.totals import RunningTotals

WEEKLY_QUALITY_TABLE = TableSchema("model_quality", {"week_start": "date"})
COUNT_COLUMNS = ("orders", "late_orders", "true_positive", "false_positive")
# Probabilities are summed as decimals so that retracting an order leaves no floating-point error.
SUMS_SCHEMA = TableSchema(
    "sums", dict.fromkeys(COUNT_COLUMNS, "bigint") | {"probabilities": "decimal(28,15)"}
)

# For each order, the ledger stores the prediction, the version that was scored and the latest version's outcome.
PREDICTION_SCHEMA = TableSchema(
    "prediction",
    {"scored_at": "timestamp_ntz", "scored_id": "bigint", "probability": "double"},
)


class ModelQualityMonitor:
    """Compares the prediction for each order's first open version with its latest outcome, by delivery week.

    Missing distances are imputed with the median distance of the orders in `history_df`, as in training.
    """

    def __init__(
        self,
        builder: FeatureBuilder,
        history_df: DataFrame,
        bundle_folder: str,
        folder: str,
    ):
        self.spark = history_df.sparkSession
        self.builder = builder
        self.bundle = ModelBundle.load(self.spark, bundle_folder)
        self.typical_km = builder.typical_distance(
            builder.locate(history_df.filter(is_delivered()))
        )
        self.customers = CustomerIndex(
            builder.customers, f"{folder}/{WEEKLY_QUALITY_TABLE.name}_customers"
        )
        self.checkpoint = f"{folder}/checkpoints/{WEEKLY_QUALITY_TABLE.name}"
        true_positives = F.col("true_positive")
        metrics = {
            "f1_score": ratio_or_zero(
                2 * true_positives,
                true_positives + F.col("false_positive") + F.col("late_orders"),
            ),
            "avg_probability": F.col("probabilities").cast("double") / F.col("orders"),
        }
        state_ddl = f"{PREDICTION_SCHEMA.ddl}, {VERSION_DDL}, {LABEL} int"
        self.totals = RunningTotals(
            self.spark, folder, WEEKLY_QUALITY_TABLE, SUMS_SCHEMA, state_ddl, metrics
        )
        self.result = self.totals.result

    def start(self, feed: Feed) -> StreamingQuery:
        """Start consuming the feed, resuming after the last committed batch."""
        return feed.start(
            create_batch_writer(feed.read(self.spark, ORDER_UPDATES), self.apply),
            self.checkpoint,
        )

    def predictions(self) -> DataFrame:
        """Return each scored order's probability and label. The label is null until the order has an outcome."""
        return (
            self.totals.ledger.read()
            .select("order_id", "probability", LABEL)
            .dropna(subset="probability")
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, keeping each order's earliest prediction and latest outcome regardless of arrival order."""
        customers_df = materialize_unless_scan(
            self.customers.covering(updates_df), "batch-customers"
        )
        previous_entries_df = self.totals.entries_of(updates_df)
        combined_df = previous_entries_df.unionByName(
            self._predictions(updates_df, customers_df), allowMissingColumns=True
        )
        combined_df = combined_df.unionByName(
            _get_latest_outcomes(updates_df, customers_df), allowMissingColumns=True
        )
        merged_df = combined_df.groupBy("order_id").agg(
            F.min(
                F.when(
                    F.col("probability").isNotNull(),
                    F.struct(*PREDICTION_SCHEMA.columns),
                )
            ).alias("prediction"),
            F.max(
                F.struct(*VERSION_COLUMNS, LABEL, *WEEKLY_QUALITY_TABLE.columns)
            ).alias("outcome"),
        )
        probability = F.col("probability")
        actual_late = F.col(LABEL)
        predicted_late = (probability >= self.bundle.decision_threshold).cast("int")
        contributions = (
            F.lit(1),
            actual_late,
            predicted_late * actual_late,
            predicted_late * (1 - actual_late),
            probability,
        )
        is_evaluable = probability.isNotNull() & actual_late.isNotNull()
        entries_df = merged_df.select(
            "order_id", "prediction.*", "outcome.*"
        ).withColumns(
            {
                name: F.when(is_evaluable, value).cast(data_type)
                for (name, data_type), value in zip(
                    SUMS_SCHEMA.types.items(), contributions, strict=True
                )
            }
        )
        self.totals.replace(
            previous_entries_df, materialize(entries_df, "new-entries"), batch_id
        )

    def _predictions(self, updates_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        """Score the earliest scorable version of each order in the batch."""
        customers_with_state_df = customers_df.dropna(subset="customer_state").select(
            "customer_id"
        )
        scorable_df = updates_df.filter(is_open() & has_valid_estimate())
        earliest_df = get_earliest_versions(
            join_lookup(
                scorable_df,
                customers_with_state_df,
                ["customer_id"],
                "update_id",
                how="inner",
            )
        )
        earliest_df = materialize(earliest_df, "first-open-versions")
        builder = replace(self.builder, customers=customers_df)
        scored_df = self.bundle.model.score(
            builder.describe(
                fill_unknown_routes(builder.locate(earliest_df), self.typical_km)
            )
        )
        predictions_df = earliest_df.select("order_id", *VERSION_COLUMNS).join(
            scored_df.select("order_id", "probability"), "order_id"
        )
        return predictions_df.toDF("order_id", *PREDICTION_SCHEMA.columns)


def _get_latest_outcomes(updates_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the latest version of each order in the batch, with its label and delivery week if it has an outcome."""
    latest_df = materialize(newest_versions(updates_df), "newest-versions")
    week_start = F.trunc(F.col(DELIVERED_AT).cast("date"), "week").alias("week_start")
    outcomes_df = order_outcomes(latest_df, customers_df).select(
        "order_id", LABEL, week_start
    )
    return latest_df.select("order_id", *VERSION_COLUMNS).join(
        outcomes_df, "order_id", "left"
    )
