import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm import queries
from latewatch.llm.cover_tree import LEAF_SIZE, CoverTree, find_close_node_pairs
from latewatch.llm.vector_duplicates import cluster_duplicate_vectors
from latewatch.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import read_sample_column, reference_connected_components


def make_embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("mine") for name in ("id", "vector", "radius", "root", "n_links")}
    )


def generate_clustered_vectors(dimensions, count, seed=0):
    """Generate unit vectors in clusters of varying spread, including exact duplicates."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.minimum(rng.geometric(0.3, count), 12) - 1
    noise_scales = np.array([0, 0.01, 0.1, 0.25, 0.4, 9] * 2)[cluster_ids, None]
    vectors = rng.normal(size=(12, dimensions))[
        cluster_ids
    ] + noise_scales * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_clusters(ids, vectors, min_cosine=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = reference_connected_components(
        ids, np.take(ids, np.argwhere(adjacency)).tolist()
    )
    return [
        (vec_id, degree - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist(), strict=True)
    ]


def test_children_cover_their_parent_at_half_its_scale():
    tree = CoverTree.build(generate_clustered_vectors(3, 1500), np.zeros(1500))
    for node in np.flatnonzero((tree.size > LEAF_SIZE) & (tree.radius > 1e-5)):
        children, _ = tree.children(np.array([node]))
        scale = 2.0 ** math.ceil(math.log2(tree.radius[node] * 0.999))
        centres = tree.vectors[tree.first[children]]
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= scale / 2 < pairwise_distances.min()


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (3, 0.95), (64, 0.95), (8, -0.2)]
)
def test_traversal_yields_each_close_pair_once(dimensions, min_cosine):
    left, right = (
        CoverTree.build(vectors, np.zeros(600))
        for vectors in np.split(generate_clustered_vectors(dimensions, 1200), 2)
    )
    match_counts = np.zeros((600, 600), int)
    num_node_pairs = 0
    for batch in find_close_node_pairs(left, right, min_cosine):
        for left_node, right_node, is_match in zip(*batch, strict=True):
            match_counts[left.first[left_node] :][
                : left.size[left_node], right.first[right_node] :
            ][:, : right.size[right_node]] += is_match
            num_node_pairs += 1
    assert (match_counts == (left.vectors @ right.vectors.T >= min_cosine)).all()
    assert num_node_pairs < match_counts.sum() / 3


@pytest.mark.parametrize(("dimensions", "cell_size"), [(3, 9), (16, 100), (16, 2048)])
def test_clusters_match_all_pairs_reference(spark, dimensions, cell_size):
    vectors = (
        generate_clustered_vectors(dimensions, 500, seed=1) * np.arange(1, 501)[:, None]
    )
    ids = list(range(1000, 0, -2))
    actual = cluster_duplicate_vectors(
        make_embeddings(spark, zip(ids, vectors.tolist(), strict=True)),
        cell_size=cell_size,
    )
    assert_same_rows(actual, reference_duplicate_clusters(ids, vectors))


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(23, [1.0, -1.0])] * 2 + list(enumerate(invalid_vectors))
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    expected += [(23, 1, 23, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in range(12)
    ]
    assert_same_rows(cluster_duplicate_vectors(make_embeddings(spark, rows)), expected)
    assert cluster_duplicate_vectors(make_embeddings(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    vectors = read_sample_column(tiny_dir, "embeddings", "embedding")
    expected = reference_duplicate_clusters(
        list(vectors), np.array(list(vectors.values()))
    )
    assert_same_rows(queries.near_duplicate_embeddings(spark, tiny_dir), expected)
