"""Resolve the current version of each order.

Versions are ordered by `updated_at`, then `update_id`, and any update supersedes the original row. The
ordering is independent of arrival, so duplicates, out-of-order updates and replayed batches are safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.sources.schemas import ORDERS

VERSION_COLUMNS = ("last_updated_at", "last_update_id")
VERSION_DDL = "last_updated_at timestamp_ntz, last_update_id bigint"


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to mark rows as never updated. Null sorts before any real version."""
    return df.withColumns(
        {
            "last_update_id": F.lit(None).cast("bigint"),
            "last_updated_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def newest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order. Map-side partial aggregation limits skew from hot keys."""
    return _deduplicate_by_order(updates, F.max_by)


def get_earliest_versions(updates: DataFrame) -> DataFrame:
    """Return the earliest update for each order."""
    return _deduplicate_by_order(updates, F.min_by)


def _deduplicate_by_order(
    updates: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    version = F.struct(
        *ORDERS.columns[1:],
        F.col("update_id").alias("last_update_id"),
        F.col("updated_at").alias("last_updated_at"),
    )
    selected_version = agg_func(version, F.struct("updated_at", "update_id"))
    return (
        updates.groupBy("order_id")
        .agg(selected_version.alias("chosen"))
        .select("order_id", "chosen.*")
    )


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep versions that are newer than the stored version, or whose order is not stored yet."""
    stored_versions = stored.select(
        "order_id", F.struct(*VERSION_COLUMNS).alias("_stored")
    )
    is_newer = F.col("_stored").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("_stored")
    )
    return (
        versions.join(stored_versions, "order_id", "left")
        .filter(is_newer)
        .drop("_stored")
    )
