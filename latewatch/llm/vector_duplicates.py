"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a partitioned cover tree.

Spark sorts the vectors by locality and partitions them into cells of bounded size. Each cell is stored as a
cover tree in a shared file. The cells' bounding balls are recursively grouped in the same way until a single
root cell remains. Traversal then proceeds top-down, with one Spark job per level: a pair of cells is pruned
or matched in full when their radii allow it, and is otherwise expanded by a task.

The result is always exact, but pruning depends on the data. No metric tree can effectively prune vectors
spread uniformly over many dimensions, so in that case the cost approaches comparing all pairs of cells.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm import shared_files
from latewatch.llm.arrays import lengths_to_offsets, concat_ranges
from latewatch.llm.cluster import with_join_hint, store
from latewatch.llm.cover_tree import CoverTree, find_close_node_pairs
from latewatch.operators.components import connected_components, local_components
from latewatch.session import create_local_dataframe
from latewatch.sources.scratch import new_scratch_path
from latewatch.sources.shipping import ship_library

CELL_SIZE = 2048
CELLS_PER_TASK = 4
CELL_PAIRS_PER_TASK = 64
NUM_LANDMARKS = 512

CELL_SCHEMA = "id long, vector array<double>, radius double, weight long, file string, members array<long>"
# Ball `id` matches `links` vectors and is connected to `partner`. A null `links` marks an unresolved candidate pair.
MATCH_SCHEMA = "id long, partner long, links long"


def cluster_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Cluster near-duplicate `embedding` values, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `component_id` is
    the smallest id in the connected component, and the row with that id is kept. Vectors that are null, empty
    or zero, contain a null or non-finite value, or have a null `vec_id` are never linked. Rows with a null
    `vec_id` have a null component and are kept. Vectors of different dimensions are never linked. Duplicate rows
    link to each other, and rows sharing an id get their average link count. Empty input gives empty output.

    Vectors are assigned to cells using a sample of 512 landmarks, which affects performance but not the result.
    """
    if not -1 <= min_cosine <= 1 - 1e-9 or cell_size < 2:
        raise ValueError(
            "min_cosine must be from -1 to below 1, and cell_size at least 2"
        )
    spark = embeddings.sparkSession
    ship_library(spark)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    points_df = vectors_df.filter(F.col("id").isNotNull() & is_valid).withColumns(
        {"radius": F.lit(0.0), "weight": F.lit(1)}
    )

    search = _HierarchicalSearch(
        new_scratch_path(spark, "cover-trees"), min_cosine, cell_size
    )
    counts_by_dim = points_df.groupBy(F.size("vector")).count().collect()
    match_dfs = [
        search.findings(points_df.filter(F.size("vector") == dim), count)
        for dim, count in counts_by_dim
    ]
    matches_df = reduce(
        DataFrame.union, match_dfs, create_local_dataframe(spark, [], MATCH_SCHEMA)
    )

    roots_df = connected_components(
        matches_df.filter("id != partner").select("id", "partner")
    ).withColumnRenamed("node", "id")
    partial_counts_df = matches_df.select("id", "links", F.lit(0).alias("rows")).union(
        points_df.select("id", F.lit(-1), F.lit(1))
    )
    link_counts_df = (
        partial_counts_df.groupBy("id")
        .agg(F.expr("sum(links) DIV sum(rows)").alias("n_links"))
        .filter("n_links > 0")
    )
    joined_df = vectors_df.join(
        with_join_hint(store(link_counts_df, "link-counts")), "id", "left"
    ).join(with_join_hint(roots_df), "id", "left")
    return joined_df.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


@dataclass(frozen=True)
class _HierarchicalSearch:
    """Similarity search over bounding balls, each with an `id`, center `vector`, `radius` and `weight` (vector count)."""

    folder: str
    min_cosine: float
    cell_size: int

    def findings(self, balls_df: DataFrame, n_balls: int) -> DataFrame:
        """Return `MATCH_SCHEMA` rows that cover each matching pair of balls once, including self-pairs."""
        cells_df = store(self._cells(balls_df, n_balls), "cells")
        if (n_cells := cells_df.count()) == 1:
            return store(
                self._open_pairs(
                    cells_df.select("id", F.col("id").alias("partner")), cells_df
                ),
                "findings",
            )
        parent_matches_df = self.findings(
            cells_df.select("id", "vector", "radius", "weight"), n_cells
        )
        confirmed_df = parent_matches_df.filter("links IS NOT NULL")
        cell_links_df = (
            confirmed_df.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(cells_df, "id")
        )
        inherited_df = cell_links_df.select(F.explode("members"), "id", "links").union(
            confirmed_df.withColumn("links", F.lit(0))
        )
        return store(
            self._open_pairs(parent_matches_df.filter("links IS NULL"), cells_df).union(
                inherited_df
            ),
            "findings",
        )

    def _cells(self, balls_df: DataFrame, n_balls: int) -> DataFrame:
        """Write the balls as cover trees of bounded size and return each tree's bounding ball."""

        def build_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), self.cell_size):
                    yield self._write_cell(batch.slice(start, self.cell_size))

        if n_balls <= self.cell_size:
            return balls_df.groupBy(F.lit(True)).applyInArrow(
                lambda cell: pa.table(self._write_cell(cell)), CELL_SCHEMA
            )
        n_partitions = math.ceil(n_balls / self.cell_size / CELLS_PER_TASK)
        sort_keys = ("landmark", "cosine", "id")
        assigned_df = store(_assign_landmarks(balls_df), "placed-vectors")
        return (
            assigned_df.repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(build_cells, CELL_SCHEMA)
        )

    def _write_cell(self, balls: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        tree = CoverTree.build(_unit_vectors(balls), balls["radius"].to_numpy())
        ids = balls["id"].to_numpy()[tree.order]
        weights = balls["weight"].to_numpy()[tree.order]
        file_name = f"{uuid.uuid4().hex}.npz"
        buffer = io.BytesIO()
        np.savez(buffer, ids=ids, weights=weights, **vars(tree))
        with shared_files.create(f"{self.folder}/{file_name}") as stream:
            stream.write(buffer.getbuffer())
        bounding_ball = {
            "id": ids[0],
            "vector": tree.vectors[0],
            "radius": tree.radius[0],
            "weight": weights.sum(),
        }
        return pa.RecordBatch.from_pylist(
            [bounding_ball | {"file": file_name, "members": ids}]
        )

    def _open_pairs(self, pairs_df: DataFrame, cells_df: DataFrame) -> DataFrame:
        """Traverse candidate cell pairs. Only file names are shuffled; each task reads the trees it needs."""

        def traverse_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_cell = lru_cache(maxsize=2)(
                lambda file_name: _Cell.read(f"{self.folder}/{file_name}")
            )
            for batch in batches:
                for pair in batch.to_pylist():
                    yield from _match_cells(
                        read_cell(pair["file"]),
                        read_cell(pair["partner_file"]),
                        self.min_cosine,
                    )

        cell_files_df = cells_df.select("id", "file")
        file_pairs_df = (
            pairs_df.select("id", "partner").distinct().join(cell_files_df, "id")
        )
        file_pairs_df = file_pairs_df.join(
            cell_files_df.toDF("partner", "partner_file"), "partner"
        )
        distinct_pairs_df = file_pairs_df.select(
            F.least("file", "partner_file"), F.greatest("file", "partner_file")
        ).distinct()
        n_partitions = max(1, math.ceil(pairs_df.count() / CELL_PAIRS_PER_TASK))
        partitioned_df = (
            distinct_pairs_df.toDF("file", "partner_file")
            .repartition(n_partitions)
            .sortWithinPartitions("file")
        )
        return partitioned_df.mapInArrow(traverse_pairs, MATCH_SCHEMA)


def _unit_vectors(balls: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = (
        pa.table(balls)["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(balls), -1)
    )
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_landmarks(balls_df: DataFrame) -> DataFrame:
    """Add each ball's nearest sampled `landmark`, indexed in cover tree order, and its `cosine` similarity."""
    sample = _unit_vectors(
        balls_df.orderBy(F.xxhash64("id")).limit(NUM_LANDMARKS).toArrow()
    )
    landmarks = CoverTree.build(sample, np.zeros(len(sample))).vectors

    def add_nearest_landmark(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _unit_vectors(batch) @ landmarks.T
            with_landmark = batch.append_column(
                "landmark", pa.array(cosines.argmax(axis=1))
            )
            yield with_landmark.append_column("cosine", pa.array(cosines.max(axis=1)))

    return balls_df.mapInArrow(
        add_nearest_landmark,
        balls_df.withColumns(
            {"landmark": F.col("id"), "cosine": F.col("radius")}
        ).schema,
    )


@dataclass(frozen=True)
class _Cell:
    """A stored cover tree, with its ball ids in tree order and the total weight of each subtree."""

    tree: CoverTree
    ids: np.ndarray
    node_weights: np.ndarray

    @classmethod
    def read(cls, path: str) -> _Cell:
        with shared_files.open_file(path) as file:
            arrays = dict(np.load(io.BytesIO(file.read())))
        ids = arrays.pop("ids")
        cumulative_weights = lengths_to_offsets(arrays.pop("weights"))
        tree = CoverTree(**arrays)
        return cls(
            tree,
            ids,
            cumulative_weights[tree.first + tree.size] - cumulative_weights[tree.first],
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.ids[self.tree.first[nodes]]

    def hand_down(
        self, node_links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Propagate link counts from nodes to their balls, returning ball ids, node center ids and link counts."""
        nodes = np.flatnonzero(node_links)
        sizes = self.tree.size[nodes]
        ball_ids = self.ids[concat_ranges(self.tree.first[nodes], sizes)]
        return (
            ball_ids,
            np.repeat(self.centres(nodes), sizes),
            np.repeat(node_links[nodes], sizes),
        )


def _match_cells(
    left: _Cell, right: _Cell, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Match two cells, yielding the unresolved candidate pairs and one aggregated row per linked ball."""
    left_links = np.zeros_like(left.node_weights)
    right_links = np.zeros_like(right.node_weights)
    nodes = roots = np.empty(0, np.int64)
    for left_nodes, right_nodes, is_confirmed in find_close_node_pairs(
        left.tree, right.tree, min_cosine
    ):
        if not is_confirmed.all():
            candidates = {
                "id": left.centres(left_nodes[~is_confirmed]),
                "partner": right.centres(right_nodes[~is_confirmed]),
            }
            yield pa.record_batch(
                candidates | {"links": pa.nulls(len(candidates["id"]), pa.int64())}
            )
        if is_confirmed.any():
            left_nodes = left_nodes[is_confirmed]
            right_nodes = right_nodes[is_confirmed]
            np.add.at(left_links, left_nodes, right.node_weights[right_nodes])
            np.add.at(right_links, right_nodes, left.node_weights[left_nodes])
            nodes, roots = local_components(
                np.append(nodes, left.centres(left_nodes)),
                np.append(roots, right.centres(right_nodes)),
            )
    # A self-join visits every pair in both orders, so one side already has all the links.
    sides = [left.hand_down(left_links)] + (
        [] if left is right else [right.hand_down(right_links)]
    )
    ball_ids, center_ids, link_counts = map(np.concatenate, zip(*sides, strict=True))
    nodes, roots = local_components(
        np.append(nodes, ball_ids), np.append(roots, center_ids)
    )
    total_links = np.zeros(len(nodes), np.int64)
    np.add.at(total_links, np.searchsorted(nodes, ball_ids), link_counts)
    yield pa.record_batch({"id": nodes, "partner": roots, "links": total_links})
