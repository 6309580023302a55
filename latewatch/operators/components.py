"""Distributed connected components for graphs of any size, with bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import join_lookup
from latewatch.sources.scratch import materialize
from latewatch.sources.shipping import ship_library

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, roots = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return nodes, nodes[roots]


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` in a materialized edge list to its `root`, the smallest id in its component.

    Each task contracts its partition of the edges into stars. Pointer jumping then redirects edges whose target
    has a root of its own, and the edges are repartitioned by node. This repeats until only stars remain. A node
    has one such edge per upstream task, so neither giant components nor high-degree nodes cause skew.
    """
    ship_library(edges_df.sparkSession)
    n_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    contract_partition = partial(_contract_to_stars, 2 * edges_per_task)
    partitioned_df = edges_df.toDF("node", "root").repartition(n_partitions)
    while True:
        stars_df = materialize(
            partitioned_df.mapInArrow(contract_partition, EDGE_SCHEMA), "stars"
        )
        if n_partitions == 1:
            return stars_df
        roots_df = stars_df.select(
            F.col("root").alias("node"), F.lit(None).cast("long").alias("root")
        )
        node_stats_df = (
            stars_df.union(roots_df)
            .groupBy("node")
            .agg(F.min("root").alias("next"), F.count("*").alias("roles"))
        )
        unresolved_df = node_stats_df.filter("next IS NOT NULL AND roles > 1").select(
            F.col("node").alias("root"), "next"
        )
        if (unresolved_df := materialize(unresolved_df, "unsettled")).isEmpty():
            return stars_df
        joined_df = join_lookup(stars_df, unresolved_df, ["root"], spread_by="node")
        partitioned_df = joined_df.select(
            "node", F.coalesce("next", "root").alias("root")
        ).repartition(n_partitions, "node")


def _contract_to_stars(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        buffered, n_edges = [first_batch], len(first_batch)
        while n_edges < at_once and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_edges += len(batch)
        nodes, roots = local_components(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
