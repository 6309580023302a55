import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from latewatch.llm import queries
from latewatch.llm.arrays import find_sorted
from latewatch.llm.bm25 import Bm25Index
from latewatch.llm.decontamination import decontaminate, find_leaked_items
from latewatch.session import create_local_dataframe
from tests.helpers import to_indexed_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    read_sample_column,
)

RNG = random.Random(6)
QUESTIONS, ANSWERS = (
    [generate_text(RNG, length) for _ in range(30)] for length in (20, 8)
)
LONG_ANSWER = generate_text(RNG, 300)
BENCHMARK_ITEMS = [
    *zip(range(30), QUESTIONS, ANSWERS, strict=True),
    (30, generate_text(RNG, 15), LONG_ANSWER),
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (31, None, None),
    (32, "?!", ""),
    (None, "which gate opens the ninth lock at dawn", None),
]
BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    ("threshold", "block"), [(0.05, 1), (0.3, 4), (0.6, 16), (1.0, 2)]
)
def test_wand_search_matches_exhaustive_scoring(threshold, block):
    rng = np.random.default_rng(0)
    entries = [
        (60 ** rng.random(rng.integers(1, 25))).astype(np.uint64) for _ in range(150)
    ]
    passages = (70 ** rng.random((80, 40))).astype(np.uint64)
    lengths = rng.integers(0, 41, 80)
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            term: math.log(151 / (doc_freq[term] + 0.5)) * tf / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, length in enumerate(lengths):
            score = sum(
                weights.get(word, 0) for word in set(passages[query_id, :length])
            ) / sum(weights.values())
            if score >= threshold - 1e-12:
                expected[query_id, entry_id] = score

    index = Bm25Index(entries, threshold, block)
    term_ids = np.where(
        np.arange(40) < lengths[:, None], find_sorted(index.terms, passages), -1
    )
    hits = list(index.search(passages, term_ids, lengths))
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "index_bytes", [2500, 1 << 20], ids=["several parts", "one part"]
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    full_item = f"{QUESTIONS[0]}? {ANSWERS[0]}"
    edited_question = QUESTIONS[2].split()
    edited_question[9] = "changed"
    cases = [
        *[
            (
                f"{generate_text(RNG, offset)} {full_item} {generate_text(RNG, offset % 3 * 70)}",
                [(0, 1, 1)],
            )
            for offset in range(0, 200, 7)
        ],
        (
            f"{generate_text(RNG, 100_000)}\n{full_item.upper().replace(' ', ', ')}",
            [(0, 1, 1)],
        ),
        (f"Q: {QUESTIONS[1]} A: unknown", [(1, 1, 0)]),
        (
            f"{' '.join(edited_question)} The answer is {ANSWERS[2]}. {full_item}",
            [(0, 1, 1), (2, 0.95, 1)],
        ),
        (f"{generate_text(RNG, 90)} {LONG_ANSWER}", [(30, 0, 1)]),
        (BENCHMARK_ITEMS[30][1], [(30, 1, 0)]),
        ("Which gate opens the ninth lock at dawn?", [(None, 1, None)]),
        (" ".join(sorted(full_item.split())), []),
        (ANSWERS[3], []),
        *[
            (text, [])
            for text in [
                *EDGE_CASE_TEXTS,
                *(generate_text(RNG, 500) for _ in range(20)),
            ]
        ],
    ]
    leaks_col = find_leaked_items(
        "text",
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA),
        index_bytes=index_bytes,
    )
    leaks_by_doc = dict(
        make_documents(spark, enumerate(text for text, _ in cases))
        .select("doc_id", leaks_col)
        .collect()
    )
    for doc_id, (_, expected) in enumerate(cases):
        assert [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in leaks_by_doc[doc_id]
        ] == expected


def test_drops_only_contaminated_rows(spark):
    docs = make_documents(
        spark,
        [(1, QUESTIONS[4]), (1, "clean"), (None, None), (2, "clean"), (2, "clean")],
    )
    assert_extra_columns_unchanged(
        clean_df := decontaminate(
            docs, create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA)
        )
    )
    assert Counter(row.text for row in clean_df.collect()) == {"clean": 3, None: 1}
    for empty_benchmark in ([], [(1, None)]):
        assert (
            decontaminate(
                docs,
                create_local_dataframe(
                    spark, empty_benchmark, "item_id long, text string"
                ),
            ).count()
            == 5
        )
    assert decontaminate(
        make_documents(spark, []),
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA),
    ).isEmpty()


def test_benchmark_leaks_query_matches_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams, read_sample_column(sample_dir, "benchmark", "text").values()
        )
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_sample_column(sample_dir, "documents", "text").items()
    }
    actual = to_indexed_pandas(queries.benchmark_leaks(spark, sample_dir), "doc_id")
    assert dict(actual.contaminated) == expected and any(expected.values())
    assert actual.answer_overlap.max() == actual.question_overlap.max() == 1
