"""Deduplicate lines shared by many documents, using an incrementally built index of line hashes.

The index is an LSM tree of sorted runs. Each new batch is filtered against the runs with a sort-merge anti
join, which removes lines already known to be repeated, and the rest is written as a level-0 run. When a level
is full, its runs are compacted into one run at the next level. All runs share the same bucketing, so joins
never shuffle them. Only native DataFrame operations are used.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.cluster import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_or_salted_join,
    store,
    switched_on,
)
from latewatch.llm.matches import let
from latewatch.llm.shared_files import qualify_path
from latewatch.llm.texts import sanitize_text
from latewatch.session import create_local_dataframe
from latewatch.sources.scratch import new_scratch_path
from latewatch.sources.store import StoredDocument

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

KEY_BYTES = 16
INDEX_SCHEMA = "key binary, documents long, owner long"
BUCKETED_SCAN_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def line_hashes(docs_df: DataFrame, min_length: int = 20) -> DataFrame:
    """Return the `doc_id`, `text_hash`, `line_no` and 128-bit `key` of every line that meets the minimum length.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, and must then have at least
    `min_length` code points. Rows with a null `doc_id` are ignored.
    """
    text = sanitize_text("text")
    valid_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ).dropna()
    lines_df = valid_df.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    key = F.unhex(F.md5(F.translate(trimmed, UPPER_CASE, UPPER_CASE.lower())))
    return lines_df.filter(F.length(trimmed) >= min_length).select(
        "doc_id", "text_hash", "line_no", key.alias("key")
    )


class LineIndex:
    """Persistent index of each line's document count (`documents`) and largest `doc_id` (`owner`).

    A count may stop increasing once it reaches `min_documents`. The index is stored in `index_dir`, and later
    sessions reopen it with its original settings. A batch is committed when the manifest of runs is replaced,
    so an interrupted job leaves the index unchanged. Compacted runs leave the manifest but remain on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int = 3,
        runs_per_level: int = 3,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, index_dir)
        self.runs_per_level = max(runs_per_level, 2)
        self._manifest = StoredDocument(spark, f"{index_dir}/manifest", "runs.json")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        initial_state = {
            "min_documents": min_documents,
            "buckets": num_buckets,
            "batches": [],
            "levels": [],
        }
        self.state = self._manifest.read() if self._manifest.exists() else initial_state

    def add(self, lines_df: DataFrame, batch_id: str) -> None:
        """Index a batch of `line_hashes`. Batches must not share documents; a repeated `batch_id` is skipped."""
        if batch_id in self.state["batches"]:
            return
        agg_exprs = F.count_distinct("doc_id").alias("documents"), F.max(
            "doc_id"
        ).alias("owner")
        entries_df = (
            lines_df.groupBy("key")
            .agg(*agg_exprs)
            .repartition(self.state["buckets"], "key")
        )
        for run_df in self._runs():
            known_df = run_df.filter(
                F.col("documents") >= self.state["min_documents"]
            ).toDF("known", "held", "known_owner")
            is_redundant = (F.col("key") == F.col("known")) & (
                F.col("owner") <= F.col("known_owner")
            )
            entries_df = entries_df.join(
                known_df.hint("merge"), is_redundant, "left_anti"
            )

        levels = [list(level) for level in self.state["levels"]]
        new_run = self._write_run(entries_df)
        for level in levels:
            level.append(new_run)
            if len(level) < self.runs_per_level:
                break
            new_run = self._write_run(
                self._merged([self._scan(run_name) for run_name in level])
            )
            level.clear()
        else:
            levels.append([new_run])
        new_state = self.state | {
            "levels": levels,
            "batches": [*self.state["batches"], batch_id],
        }
        self._manifest.write(new_state)
        self.state = new_state

    def repeated(self) -> DataFrame:
        """Return the `key` and `owner` of each line that appears in at least `min_documents` documents."""
        merged_df = self._merged(
            self._runs() or [create_local_dataframe(self.spark, [], INDEX_SCHEMA)]
        )
        return merged_df.filter(
            F.col("documents") >= self.state["min_documents"]
        ).select("key", "owner")

    def _runs(self) -> list[DataFrame]:
        return [
            self._scan(run_name)
            for level in reversed(self.state["levels"])
            for run_name in level
        ]

    def _merged(self, run_dfs: list[DataFrame]) -> DataFrame:
        """Merge runs into one entry per key. Keys are unique within each run, so there are no hot keys.

        Spark 4.1 treats a union of bucketed scans as bucketed but only concatenates their partitions, which
        would leave equal keys in different partitions. Recomputing the key hides the bucketing from the planner.
        """
        union_df = reduce(DataFrame.union, run_dfs).withColumn(
            "key", F.substring("key", 1, KEY_BYTES)
        )
        grouped = union_df.repartition(self.state["buckets"], "key").groupBy("key")
        return grouped.agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _write_run(self, entries_df: DataFrame) -> str:
        run_name = f"run_{uuid.uuid4().hex}"
        writer = entries_df.write.bucketBy(self.state["buckets"], "key").sortBy("key")
        with switched_on(self.spark, BUCKETED_SCAN_ORDERING_CONF), switched_on(
            self.spark, SHUFFLE_CLEANUP_CONF
        ):
            writer.saveAsTable(
                run_name, format="parquet", path=f"{self.folder}/{run_name}"
            )
        self.spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _scan(self, run_name: str) -> DataFrame:
        """Read a run by briefly registering it as a table, since Spark only gets bucketing from the catalog."""
        location = re.sub(r"['\\]", r"\\\g<0>", f"{self.folder}/{run_name}")
        bucket_spec = (
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.state['buckets']} BUCKETS"
        )
        table_name = f"scan_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} ({INDEX_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            return self.spark.table(table_name).select("key", "documents", "owner")
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def strip_repeated_lines(
    docs_df: DataFrame, lines_df: DataFrame, index: LineIndex, counts: bool = False
) -> DataFrame:
    """Remove repeated lines from `text`, except in their owners. `lines_df` holds the documents' `line_hashes`.

    All rows and columns are preserved. With `counts`, `n_lines` (before removal) and `n_dropped` are added or replaced.
    """
    duplicates_df = broadcast_or_salted_join(
        lines_df, store(index.repeated(), "repeated-lines"), "key", "doc_id"
    ).filter("doc_id != owner")
    drops_df = store(
        duplicates_df.groupBy("doc_id", "text_hash").agg(
            F.collect_set("line_no").alias("numbers")
        ),
        "line-drops",
    )
    text = sanitize_text(docs_df["text"])
    dropped_line_nos = F.coalesce(drops_df["numbers"], F.array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    updated_cols = {
        "text": F.when(
            F.size(dropped_line_nos) > 0, let(F.split(text, "\n"), join_remaining_lines)
        ).otherwise(docs_df["text"])
    }
    if counts:
        updated_cols |= {
            "n_lines": F.size(F.split(text, "\n")).cast("long"),
            "n_dropped": F.size(dropped_line_nos).cast("long"),
        }
    output_cols = {
        name: docs_df[f"`{name.replace('`', '``')}`"] for name in docs_df.columns
    } | updated_cols
    joined_df = docs_df.join(
        drops_df,
        (docs_df["doc_id"] == drops_df["doc_id"])
        & (F.xxhash64(text) == drops_df["text_hash"]),
        "left",
    )
    return joined_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def drop_repeated_lines(
    docs_df: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    counts: bool = False,
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping each in the one with the largest id.

    The corpus is added to a new index in about `batches` id ranges, in descending order, so the owners of
    known lines are already indexed when each batch is added. The batch count does not affect the result.

    A null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty.
    The owner keeps all its copies of a line. Rows that share a `doc_id` count as one document, but each is
    filtered by its own lines. Rows with a null `doc_id` are unchanged. Empty input produces empty output.
    """
    lines_df = store(line_hashes(docs_df, min_length), "line-hashes")
    index = LineIndex(
        docs_df.sparkSession,
        new_scratch_path(docs_df.sparkSession, "line-index"),
        min_documents,
    )
    quantiles = [i / batches for i in range(batches)]
    boundaries = (
        lines_df.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    )
    for high, low in pairwise([None, *sorted(set(boundaries[1:]), reverse=True), None]):
        batch_df = lines_df if low is None else lines_df.filter(F.col("doc_id") >= low)
        index.add(
            batch_df if high is None else batch_df.filter(F.col("doc_id") < high),
            f"ids from {low}",
        )
    return strip_repeated_lines(docs_df, lines_df, index, counts)
