"""Incremental updates to the ZIP lookup table from a stream of geolocation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.operators.places import PLACE_KEYS, ZIP, aggregate_places, zip_lookup
from latewatch.sources.schemas import GEO_ZIP, GEOLOCATION
from latewatch.sources.store import StoredTable
from latewatch.streaming.feeds import Feed, create_batch_writer


class ZipLookupStream:
    """Aggregates geolocation records by ZIP prefix, city and state, and upserts the prefixes that change.

    The aggregates live in Spark's state store, which grows with the number of distinct places rather than
    the number of records. Each micro-batch emits cumulative sums instead of deltas, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.tallies = StoredTable(spark, f"{output_dir}/place_tallies", indexed_by=ZIP)
        self.result = StoredTable(spark, f"{output_dir}/zip_lookup", indexed_by=ZIP)

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the streaming query, resuming after the last committed batch."""
        aggregates_df = aggregate_places(
            feed.read(self.spark, GEOLOCATION).filter(F.col(GEO_ZIP).isNotNull())
        )
        writer = create_batch_writer(aggregates_df, self.apply).outputMode("update")
        return feed.start(writer, f"{self.folder}/checkpoints/zip_lookup")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated aggregates, then recompute the lookup rows for the affected ZIP prefixes."""
        self.tallies.upsert(batch_df, PLACE_KEYS)
        self.result.upsert(
            zip_lookup(self.tallies.read(only=batch_df.select(ZIP))), [ZIP]
        )
