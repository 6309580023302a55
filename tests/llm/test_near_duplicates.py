import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from latewatch.llm import queries
from latewatch.llm.arrays import mix_hash
from latewatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from latewatch.llm.weighted_sampling import WeightedSampler
from latewatch.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    read_sample_column,
    reference_connected_components,
)


def reference_duplicate_clusters(texts):
    """Cluster near-duplicates by computing the weighted Jaccard similarity of every pair of texts."""
    tokens_by_doc = {
        doc_id: (text or "").lower().encode().split() for doc_id, text in texts.items()
    }
    counts = {
        doc_id: Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log(len(texts) / freq, len(texts))
        for shingle, freq in doc_freq.items()
    }
    total_weight = {
        doc_id: sum(count * idf[shingle] for shingle, count in shingles.items())
        for doc_id, shingles in counts.items()
    }

    def is_similar(a, b):
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        return intersection / (total_weight[a] + total_weight[b] - intersection) >= 0.8

    roots = reference_connected_components(
        texts, [pair for pair in combinations(texts, 2) if is_similar(*pair)]
    )
    return [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]


@pytest.fixture(scope="module")
def families():
    """Generate repeatedly mutated texts, so many pairs are near the similarity threshold and matches form chains."""
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "one  two\n"]
    for length, num_variants in [(40, 12), (70, 60), (110, 70), (20_000, 2)]:
        variants = [generate_text(rng, length).split()]
        while len(variants) < num_variants:
            variant = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                variant[rng.randrange(length)] = generate_text(rng, 1)
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts + texts[:1] * 60))


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(bands=200)
    errors = []
    for trial in range(12):
        elements = mix_hash(
            np.arange(size + 1, dtype=np.uint64) + np.uint64(trial * 10_000)
        )
        left_weights, right_weights = rng.lognormal(0, 1.5, (2, size + 1))
        left_weights[0] = right_weights[-1] = 0
        collisions = sampler.samples(elements[1:], left_weights[1:]) == sampler.samples(
            elements[:-1], right_weights[:-1]
        )
        errors.append(
            collisions.mean()
            - np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum()
        )
    assert abs(np.mean(errors)) < 0.015 and np.abs(errors).max() < 0.06


def test_clusters_match_all_pairs_reference(spark, families):
    expected = reference_duplicate_clusters(families)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 120
    assert_same_rows(
        cluster_near_duplicates(make_documents(spark, families.items())), expected
    )


def test_slicing_large_buckets_preserves_clusters(spark, families, only_shuffles):
    high_collision_sampler = WeightedSampler(bands=8, rows=1)
    result = cluster_near_duplicates(
        make_documents(spark, families.items()),
        sampler=high_collision_sampler,
        slice_bytes=6000,
    )
    assert_same_rows(result, reference_duplicate_clusters(families))


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (2, "same"),
        (2, "same"),
        (5, "Same"),
        (None, "same"),
        (7, "other"),
        (7, "same"),
        (8, "other"),
        (9, "own"),
    ]
    assert_extra_columns_unchanged(
        deduplicated_df := drop_near_duplicates(make_documents(spark, rows))
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 1,
        None: 1,
        9: 1,
    }


def test_deduplicates_repeated_rows_regardless_of_other_columns(spark, only_shuffles):
    rows = [
        (1, "same", "b"),
        (1, "same", "a"),
        (1, "other", "c"),
        (3, None, "d"),
        (3, None, "d"),
        (4, "own", "e"),
    ]
    docs = create_local_dataframe(
        spark,
        [*rows, (None, "same", "f"), (None, "same", "f")],
        "doc_id long, text string, row string",
    )
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "map('from', row) AS count")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "count"]
    assert (
        sorted(
            record["row"] + record["count"]["from"]
            for record in deduplicated_df.collect()
        )
        == "aa cc dd ee ff ff".split()
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicate_query_matches_reference_clusters(spark, tiny_dir):
    expected = reference_duplicate_clusters(
        read_sample_column(tiny_dir, "documents", "text")
    )
    assert_same_rows(queries.near_duplicate_documents(spark, tiny_dir), expected)
