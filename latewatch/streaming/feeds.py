"""Read Parquet folders as streaming sources, and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latewatch.sources import files
from latewatch.sources.schemas import TableSchema
from latewatch.sources.scratch import materialize, released_afterwards, new_scratch_path


@dataclass(frozen=True)
class Feed:
    """A streaming file source. Without an `interval`, the query processes the available files and stops."""

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: TableSchema) -> DataFrame:
        """Return the feed as a streaming DataFrame with the table's schema."""
        reader = spark.readStream.schema(table.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter, checkpoint_folder: str) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_folder)
            .trigger(**trigger)
            .start()
        )


def create_batch_writer(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that reduces and materializes each micro-batch, then passes it to `apply_batch`.

    A batch may be replayed after a restart.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards(spark):
            apply_batch(materialize(reduce_batch(batch_df), "batch", spark), batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def replay_as_feed(
    df: DataFrame, arrival: str | None = None, num_batches: int = 3
) -> Feed:
    """Write a table as a file feed, to backfill or test a stream.

    Rows are batched into equal-width date ranges of the `arrival` timestamp column if given, otherwise in stored order.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "feed")
    if arrival is None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
    else:
        arrival_day = F.unix_date(F.col(arrival).cast("date"))
        start_day, end_day = df.agg(F.min(arrival_day), F.max(arrival_day) + 1).first()
        date_bucket = F.coalesce(
            F.width_bucket(
                arrival_day, F.lit(start_day or 0), F.lit(end_day or 0), num_batches
            ),
            F.lit(1),
        )
        for batch_number in range(1, num_batches + 1):
            df.filter(date_bucket == batch_number).write.mode("append").parquet(folder)
    file_count = sum(
        name.endswith(".parquet") for name in files.list_names(spark, folder)
    )
    return Feed(folder, files_per_batch=max(file_count // num_batches, 1))
