import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from latewatch.llm import queries
from latewatch.llm.language_model import KneserNeyModel
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        counts, self.followers, self.discounts = (
            Counter(ngram for text in texts for ngram in self.grams(text)),
            {},
            {},
        )
        for size in range(order, 0, -1):
            self.followers[size] = defaultdict(dict)
            for ngram, count in counts.items():
                self.followers[size][ngram[:-1]][ngram[-1]] = count
            n, self.discounts[size] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[size] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[size]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[size][min(count, 3)]
                    for count in next_counts.values()
                ),
            )
            for size, contexts in self.followers.items()
            for context, next_counts in contexts.items()
        }

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + reference_tokenize(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.chance(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[len(ngram)][ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / total

    def scores(self, text):
        counts = [self.words[token] for token in reference_tokenize(text)]
        smoothed_total = self.words.total() + 0.1 * len(self.words)
        unigram_log_prob = sum(
            math.log10((count + 0.1) / (smoothed_total + 0.1)) for count in counts
        )
        log_prob = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


RNG = random.Random(3)
TRAINING_TEXTS = (
    [generate_text(RNG, RNG.randrange(60), 400) for _ in range(150)]
    + EDGE_CASE_TEXTS * 2
    + ["end start"]
)
HELD_OUT_TEXTS = [generate_text(RNG, 30, 900) for _ in range(20)] + [
    "ONE",
    generate_text(RNG, 30_000),
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    for context in [("start", "start"), (b"de", b"de"), (b"never", b"de")]:
        assert sum(
            model.chance((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("texts", "order"),
    [(TRAINING_TEXTS, 1), (TRAINING_TEXTS, 4), (["a b a b"], 2), ([], 2)],
    ids=["one", "four", "tiny", "empty"],
)
def test_scores_match_reference_model(spark, tmp_path, texts, order):
    KneserNeyModel.fit(
        make_documents(spark, [(None, text) for text in texts]), str(tmp_path), order
    )
    model = KneserNeyModel.load(spark, str(tmp_path))
    reference_model = ReferenceKneserNeyModel(texts, order)
    rows = list(enumerate(TRAINING_TEXTS[100:] + HELD_OUT_TEXTS))
    scored_df = (
        make_documents(spark, rows)
        .select("doc_id", model.score("text").alias("s"))
        .select("doc_id", "s.*")
    )
    assert_same_rows(
        scored_df, [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(make_documents(spark, []), str(tmp_path))


def test_perplexity_query_trains_on_90_percent_split(spark, tiny_dir):
    texts = read_sample_column(tiny_dir, "documents", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    model = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )
    scores = {doc_id: model.scores(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *doc_scores[:2],
            model.words.total(),
            *doc_scores[2:],
        )
        for doc_id, doc_scores in scores.items()
    ]
    assert_same_rows(queries.perplexity_scores(spark, tiny_dir), expected)
