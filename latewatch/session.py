"""Helpers for SparkSession creation, concurrent job submission and DataFrame size estimation."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Aggregation state for every location name variant can exceed the heap, so keep it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Codegen produces a few hundred classes per job, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `SESSION_DEFAULTS` overridden by `settings`; other config comes from the cluster."""
    builder = SparkSession.builder.appName("latewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables in threads so their Spark jobs overlap, and return the results in input order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, such as model parameters."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and greatly overestimates joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the optimized plan's leaf relations."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_scan_only(df: DataFrame) -> bool:
    """Return whether the plan only scans, filters, projects, explodes or unions, so recomputing it needs no shuffle."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        if children.size() and node.nodeName() not in (
            "Project",
            "Filter",
            "Generate",
            "Union",
        ):
            return False
        stack += [children.apply(index) for index in range(children.size())]
    return True


def broadcast_limit(spark: SparkSession) -> int:
    """The bytes of `spark.sql.autoBroadcastJoinThreshold`."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)
