"""A cover tree (Beygelzimer, Kakade and Langford, 2006) over balls around unit vectors, with dual-tree traversal.

Distances are chord lengths on the unit sphere, so a cosine similarity of c is a distance of sqrt(2 - 2c).
A plain vector is a ball of radius 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from latewatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)

LEAF_SIZE = 16
ROWS_PER_STEP = 128

# Distances derived from dot products have a rounding error of about 1e-8, so bounds allow a larger margin.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Each node covers `size` consecutive balls starting at `first`, which is its centre. `order` maps each
    position to its input row. A leaf is its own only child.
    """

    order: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, radii: np.ndarray) -> CoverTree:
        """Build a tree from one or more balls. Each node's children cover it at half its scale, a power of two."""
        order = np.arange(len(vectors))
        nodes = [(0, len(vectors))]
        node_attrs = []
        for node, (first, size) in enumerate(nodes):
            members = order[first : first + size]
            if size == 1:
                node_attrs.append((radii[members[0]], node, 1))
                continue
            distances = np.linalg.norm(vectors[members] - vectors[members[0]], axis=1)
            radius = (distances + radii[members]).max()
            child_sizes = np.ones(size, int)
            if size > LEAF_SIZE and distances.max() > DISTANCE_TOLERANCE:
                assignments = _greedy_cover(
                    vectors[members],
                    2.0 ** (math.ceil(math.log2(distances.max() * 0.999)) - 1),
                )
                members[:], child_sizes = members[
                    np.argsort(assignments, kind="stable")
                ], np.bincount(assignments)
            node_attrs.append((radius, len(nodes), len(child_sizes)))
            nodes += zip(
                (first + lengths_to_offsets(child_sizes)[:-1]).tolist(),
                child_sizes.tolist(),
                strict=True,
            )
        return cls(
            order,
            vectors[order],
            *np.array(nodes).T,
            *map(np.array, zip(*node_attrs, strict=True)),
        )

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and, for each child, the index of its parent in `nodes`."""
        return concat_ranges(
            self.first_child[nodes], self.n_children[nodes]
        ), offsets_to_row_indices(lengths_to_offsets(self.n_children[nodes]))


def _greedy_cover(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Greedily pick centres more than `scale` apart, and assign each vector the ID of the first one within `scale`."""
    deltas = vectors - vectors[0]
    squared_norms = np.einsum("ij,ij->i", deltas, deltas)
    assignments = np.full(len(vectors), -1)
    n_centres = 0
    for candidate in range(len(vectors)):
        if assignments[candidate] < 0:
            squared_distances = (
                squared_norms[candidate:]
                + squared_norms[candidate]
                - 2 * (deltas[candidate:] @ deltas[candidate])
            )
            assignments[candidate:][
                (squared_distances <= scale**2) & (assignments[candidate:] < 0)
            ] = n_centres
            n_centres += 1
    return assignments


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run a dual-tree traversal, yielding arrays of left nodes, right nodes and whether each pair is a definite match.

    A node pair is pruned if its covering radii rule out any match, and is a definite match if they put all
    its members within range. Any other pair is expanded, except for two leaves with a non-zero radius, which
    are yielded as a possible match. Every close pair of balls lies in exactly one yielded pair.
    """
    max_distance = cosine_to_chord(min_cosine)
    root = np.zeros(1, int)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_parents, right_parents, candidate_mask = stack.pop()
        (left_children, rows), (right_children, columns) = left.children(
            left_parents
        ), right.children(right_parents)
        right_centres = right.vectors[right.first[right_children]]
        right_radii = right.radius[right_children]
        candidate_mask = candidate_mask[:, columns]
        for start in range(0, len(left_children), ROWS_PER_STEP):
            chunk = slice(start, start + ROWS_PER_STEP)
            cosines = left.vectors[left.first[left_children[chunk]]] @ right_centres.T
            prune_distance = np.add.outer(
                left.radius[left_children[chunk]] + max_distance + DISTANCE_TOLERANCE,
                right_radii,
            )
            candidates = np.flatnonzero(
                (cosines >= 1 - prune_distance * prune_distance / 2)
                & candidate_mask[rows[chunk]]
            )
            row, column = np.divmod(candidates, len(columns))
            left_nodes = left_children[chunk][row]
            right_nodes = right_children[column]
            cosine = cosines.ravel()[candidates]

            radius_sums = left.radius[left_nodes] + right.radius[right_nodes]
            both_leaves = (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
            both_points = both_leaves & (radius_sums == 0)
            is_match = np.where(
                both_points,
                cosine >= min_cosine,
                cosine_to_chord(cosine) + radius_sums
                <= max_distance - DISTANCE_TOLERANCE,
            )
            should_yield = is_match | both_leaves & ~both_points
            yield left_nodes[should_yield], right_nodes[should_yield], is_match[
                should_yield
            ]
            stack += _group_pending_pairs(
                left,
                left_nodes[~is_match & ~both_leaves],
                right_nodes[~is_match & ~both_leaves],
            )


def _group_pending_pairs(
    left: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch pending pairs, which must be sorted by left node: one batch for all left leaves and one per internal node."""
    is_leaf = left.size[left_nodes] == 1
    if is_leaf.any():
        unique_left, rows = np.unique(left_nodes[is_leaf], return_inverse=True)
        unique_right, columns = np.unique(right_nodes[is_leaf], return_inverse=True)
        candidate_mask = np.zeros((len(unique_left), len(unique_right)), bool)
        candidate_mask[rows, columns] = True
        yield unique_left, unique_right, candidate_mask
    left_nodes = left_nodes[~is_leaf]
    right_nodes = right_nodes[~is_leaf]
    for start, stop in pairwise([*run_starts(left_nodes), len(left_nodes)]):
        yield left_nodes[start : start + 1], right_nodes[start:stop], np.ones(
            (1, stop - start), bool
        )
