"""Helpers for materialising and joining intermediate tables in the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.joins import join_lookup
from latewatch.sources.scratch import materialize

BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean session config. It must not affect results, as it is shared across threads."""
    was_disabled = spark.conf.get(setting) == "false"
    if was_disabled:
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(setting, "false")


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory, clean up its shuffle files, and return a scan of it."""
    with switched_on(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint for a join on IDs if the row count is small enough; otherwise leave it to shuffle.

    The input must be materialised and have a bounded row size.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a potentially skewed key, with a broadcast join if `lookup_df` is small and a salted join otherwise.

    `lookup_df` must be materialised and have a bounded row size.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return join_lookup(rows, lookup_df, [key], spread_by, how)


def exclude_doc_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, keeping all their columns."""
    excluded_ids_df = with_join_hint(store(ids.select("doc_id"), "removed-ids"))
    return docs_df.join(
        excluded_ids_df, docs_df["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )
