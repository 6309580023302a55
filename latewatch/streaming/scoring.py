"""Exactly-once streaming scoring of what-if scenario requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latewatch.plans.scoring import ScenarioScorer, rejected_requests
from latewatch.sources.schemas import SCENARIO_REQUESTS
from latewatch.sources.scratch import materialize_unless_scan
from latewatch.sources.store import StoredTable
from latewatch.streaming.feeds import Feed, create_batch_writer


class ScoringStream:
    """Writes the new requests in each micro-batch to either the scores table or the rejected requests table.

    Duplicates can arrive at any time. Requests are deduplicated against the two output tables, so the
    stream itself is stateless, and each batch reads only the parts of those tables that cover its IDs.
    """

    def __init__(self, spark: SparkSession, scorer: ScenarioScorer, output_dir: str):
        self.spark = spark
        self.scorer = scorer
        self.folder = output_dir
        self._scores = StoredTable(
            spark, f"{output_dir}/scores", indexed_by="scenario_id"
        )
        self._rejected = StoredTable(
            spark, f"{output_dir}/rejected", indexed_by="scenario_id"
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the streaming query, resuming after the last committed batch."""
        writer = create_batch_writer(
            feed.read(self.spark, SCENARIO_REQUESTS),
            self.apply,
            lambda batch_df: batch_df.distinct(),
        )
        return feed.start(writer, f"{self.folder}/checkpoints/scoring")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of distinct requests. On replay, skip any table that already has the batch."""
        transforms_by_table = {
            self._scores: self.scorer.score,
            self._rejected: rejected_requests,
        }
        ids_df = batch_df.select("scenario_id")
        new_requests_df = batch_df
        for table in filter(StoredTable.exists, transforms_by_table):
            new_requests_df = new_requests_df.join(
                table.read(only=ids_df), "scenario_id", "left_anti"
            )
        new_requests_df = materialize_unless_scan(new_requests_df, "new-requests")
        for table, transform in transforms_by_table.items():
            if table.note("batch") != batch_id:
                table.upsert(
                    transform(new_requests_df), ["scenario_id"], batch=batch_id
                )

    def scores(self) -> DataFrame:
        """Return the scores from all completed batches."""
        return self._scores.read()

    def rejected(self) -> DataFrame:
        """Return the invalid requests from all completed batches, with their validation errors."""
        return self._rejected.read()
