"""Tests for PII detection. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import random
import re

import pytest

from latewatch.llm import personal_data, queries
from latewatch.llm.personal_data import BootstrapConfig, find_personal_data
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_column


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def seeds_by_hand(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **config_kwargs):
    spans_df = find_personal_data(
        make_documents(spark, enumerate(texts)), BootstrapConfig(**config_kwargs)
    )
    return [
        [tuple(span[:3]) for span in spans] for _, spans in sorted(spans_df.collect())
    ]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "😀",
        "é",
        "+",
        "(",
        ")",
        "1",
        "255",
        "256",
        "007",
        "x.y",
    ]
    fragments += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-2030",
        "000000000000",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "+000000000000@a.b",
        "1.2.3.4.5.6.7.8",
        "mail é a@b.cd, 9.9.9.9 " * 400,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    assert collect_spans(spark, texts, iterations=0) == list(map(seeds_by_hand, texts))


def test_long_inputs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    long_prefixes = [
        "7" * 300_000,
        "1 " * 150_000,
        "x" * 300_000,
        "a@b" + ".c" * 100_000 + "_",
    ]
    actual = collect_spans(spark, [f"{prefix}; 1.2.3.4" for prefix in long_prefixes])
    assert [spans[-1] for spans in actual] == [
        ("ip", len(prefix) + 2, len(prefix) + 9) for prefix in long_prefixes
    ]
    assert list(map(len, actual)) == [1, 1, 1, 2]


@pytest.mark.parametrize("iterations", [1, 4])
def test_bootstrapping_finds_new_identifiers_from_seed_contexts(spark, iterations):
    seed_texts = [
        f"Please call me on +1 202 555 {number:04} today" for number in range(40)
    ]
    same_context_texts = [
        f"Please call me on (020) 7946-{number:04} today" for number in range(12)
    ]
    new_context_texts = [f"Switchboard: (020) 7946-{number:04}" for number in range(12)]
    second_hop_texts = ["Switchboard: 555 0199"]
    non_pii_texts = [f"Invoice {number} was paid" for number in range(770_000, 770_030)]
    actual = collect_spans(
        spark,
        seed_texts
        + same_context_texts
        + new_context_texts
        + second_hop_texts
        + non_pii_texts
        + seed_texts[:1] * 50,
        iterations=iterations,
    )
    assert (
        actual[0] == [("phone", 18, 33)]
        and actual[40:52] == [[("phone_like", 18, 33)]] * 12
    )
    assert actual[52:64] == [[("phone_like", 13, 28)]] * 12
    assert actual[64] == ([("phone_like", 13, 21)] if iterations > 1 else [])
    assert not any(actual[65:95])


def test_does_not_learn_pattern_from_duplicates_of_one_seed(spark, only_shuffles):
    rows = [(1, "write to a@b.cd now")] * 50 + [
        (None, "write to user77 now"),
        (None, None),
    ]
    span_counts = [
        (doc_id, len(spans))
        for doc_id, spans in find_personal_data(make_documents(spark, rows)).collect()
    ]
    assert sorted(span_counts, key=repr) == [(1, 1)] * 50 + [(None, 0)] * 2
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_personal_data_query_matches_reference_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans, original_store = [], personal_data.store
    monkeypatch.setattr(
        personal_data,
        "store",
        lambda df, name: plans.append(get_physical_plan(df))
        or original_store(df, name),
    )
    texts = read_sample_column(sample_dir, "documents", "text")
    result = queries.personal_data_spans(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result)])
    )
    for doc_id, *counts, digest, spans in collect_rows(result):
        expected_seeds = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in seeds_by_hand(texts.pop(doc_id))
        ]
        assert counts == [
            sum(seed.startswith(pii_type) for seed in expected_seeds)
            for pii_type in REFERENCE_FORMATS
        ]
        assert digest == hashlib.sha256(",".join(expected_seeds).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and "_like" not in span
        ] == expected_seeds
    assert not texts
