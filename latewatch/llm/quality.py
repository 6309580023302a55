"""Score text quality with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector over hashed text features gives each text a latent score. Ordered thresholds then give
P(grade > k) = sigmoid(score - threshold k), from which the expected grade and tail probabilities are derived.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import combine_hashes, offsets_to_row_indices, unique_counts
from latewatch.llm.fitting import collect_bounded_sample, sample_by_hash, minimize
from latewatch.llm.texts import (
    TokenizedBlock,
    split_into_blocks,
    flatten_to_bytes,
    map_text_blocks,
    make_struct_array,
    select_texts,
)
from latewatch.sources import files

FEATURE_BITS = 18
BINS_PER_METRIC = 24

# Intermediate arrays are many times larger than the input text, so fitting processes the sample in small blocks.
FIT_BLOCK_BYTES = 256 << 10

# Byte classes, whose trigrams capture a text's typography. Lowercase and non-ASCII letters are class 0.
BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with ascending `grades`, ascending `thresholds` between them, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade_column: str = "quality",
        max_documents: int = 10_000,
        max_bytes: int = 16 << 20,
        penalty: float = 0.01,
    ) -> QualityModel:
        """Fit the model on `ratings`, which assign numeric grades to a subset of `doc_id`s.

        Training uses a deterministic sample of at most `max_documents` rated documents and `max_bytes` of
        untruncated text. Null and NaN grades, ratings of unknown documents and duplicate rows are ignored;
        conflicting grades for a document are all used. If there is only one grade, every text gets that grade.
        """
        texts = select_texts(docs)
        labels = ratings.select(
            F.col("doc_id").cast("long"),
            F.col(grade_column).cast("double").alias("grade"),
        )
        sampled_labels = sample_by_hash(
            labels.dropna().join(texts, "doc_id", "left_semi"), max_documents
        )
        sample = collect_bounded_sample(
            texts.join(F.broadcast(sampled_labels), "doc_id"), max_documents, max_bytes
        )
        grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.zeros(1 << FEATURE_BITS))
        return cls(
            grades,
            *_fit_ordinal_regression(sample["text"].combine_chunks(), levels, penalty),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model."""
        return cls(
            **{
                name: np.array(values)
                for name, values in files.read_json(spark, path).items()
            }
        )

    def rate(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of the full text's `expected_grade` and its `tail_probability`, P(grade >= min_grade).

        Null text is treated as empty. A model fitted without any ratings returns a null expected grade
        and a tail probability of 1, so no rows are filtered out.
        """
        if not len(self.grades):
            return F.struct(
                F.lit(None).cast("double").alias("expected_grade"),
                F.lit(1.0).alias("tail_probability"),
            )

        def rate_block(texts: pa.Array) -> pa.StructArray:
            rows, cols, values = _extract_features(texts)
            scores = np.bincount(rows, self.weights[cols] * values, len(texts))
            tail_probs = _sigmoid(
                scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
            )
            return make_struct_array(
                expected_grade=-np.diff(tail_probs) @ self.grades,
                tail_probability=tail_probs[:, np.searchsorted(self.grades, min_grade)],
            )

        return map_text_blocks(
            text, rate_block, "expected_grade double, tail_probability double"
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Keep rows where P(grade >= min_grade) >= `min_probability`. Preserves all columns and does not shuffle."""
        return docs.filter(
            self.rate("text", min_grade)["tail_probability"] >= min_probability
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word, typography, length and repetition features as a sparse COO matrix (rows, columns, values)."""
    n_texts = len(texts)
    words = TokenizedBlock.of(pc.ascii_lower(texts))
    word_to_row = offsets_to_row_indices(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def count_per_text(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed_keys, counts = unique_counts(
            word_to_row << 32 | (hashes >> 32).astype(np.int64)
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    word_rows, word_ids, word_counts = count_per_text(words.hashes)

    data, offsets = flatten_to_bytes(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    trigrams = byte_classes[:-2] << 6 | byte_classes[1:-1] << 3 | byte_classes[2:]
    spans = zip(offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1]), strict=True)
    trigram_counts = np.array(
        [np.bincount(trigrams[start:stop], minlength=512) for start, stop in spans]
    )
    trigram_rows, trigram_ids = np.nonzero(trigram_counts)

    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    n_distinct_bigrams = np.bincount(
        count_per_text(combine_hashes(prev_hashes, words.hashes))[0], minlength=n_texts
    )
    metrics = [
        np.log2(n_words) / 12,
        np.bincount(word_to_row, words.ends - words.starts, n_texts) / n_words / 24,
        np.bincount(word_to_row, words.hashes == prev_hashes, n_texts) / n_words,
        1 - n_distinct_bigrams / n_words,
    ]
    # Thermometer-encode each metric (one feature per bin reached) so its effect can be nonlinear.
    bin_mask = np.column_stack(metrics)[:, :, None] * BINS_PER_METRIC >= np.arange(
        1, BINS_PER_METRIC + 1
    )
    bin_rows, bin_ids = np.nonzero(bin_mask.reshape(n_texts, -1))

    feature_groups = [word_ids, trigram_ids, bin_ids]
    hashes = np.concatenate(
        [
            combine_hashes(ids.astype(np.uint64), group + 1)
            for group, ids in enumerate(feature_groups)
        ]
    )
    proportions = [
        word_counts / n_words[word_rows],
        trigram_counts[trigram_rows, trigram_ids]
        / trigram_counts.sum(axis=1)[trigram_rows],
        np.full(len(bin_rows), 1 / BINS_PER_METRIC),
    ]
    rows = np.concatenate([word_rows, trigram_rows, bin_rows])
    return (
        rows,
        (hashes >> (64 - FEATURE_BITS)).astype(np.int64),
        np.sqrt(np.concatenate(proportions)),
    )


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `levels` and its gradients with respect to `scores` and `thresholds`."""
    cutpoints = np.r_[-np.inf, thresholds, np.inf]
    upper = cutpoints[levels + 1] - scores
    lower = cutpoints[levels] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
    grad_lower = 1 / gap_factor - 1 + _sigmoid(lower)
    grad_cutpoints = np.bincount(levels + 1, grad_upper, len(cutpoints)) + np.bincount(
        levels, grad_lower, len(cutpoints)
    )
    return loss.sum(), -grad_upper - grad_lower, grad_cutpoints[1:-1]


def _fit_ordinal_regression(
    texts: pa.Array, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximize the L2-penalized likelihood."""
    batches = []
    is_active = np.zeros(1 << FEATURE_BITS, bool)
    for block in split_into_blocks(texts, FIT_BLOCK_BYTES):
        rows, cols, values = _extract_features(texts[block])
        batches.append(
            (
                levels[block],
                rows.astype(np.min_scalar_type(len(texts))),
                cols.astype(np.int32),
                values,
            )
        )
        is_active[cols] = True
    n_thresholds = levels.max()
    active_cols = np.flatnonzero(is_active)
    # Arrow's pool retains the memory used to collect the sample, and NumPy can't reuse it.
    pa.default_memory_pool().release_unused()

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        """Build thresholds from the first threshold and the log gaps, a parameterization that keeps them ordered."""
        return np.cumsum(np.r_[params[0], np.exp(params[1:n_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        active_weights = params[n_thresholds:]
        thresholds = unpack_thresholds(params)
        weights = np.bincount(active_cols, active_weights, 1 << FEATURE_BITS)
        loss = penalty * (active_weights @ active_weights) / 2
        grad_thresholds = np.zeros(n_thresholds)
        grad_weights = penalty * weights
        for batch_levels, rows, cols, values in batches:
            scores = np.bincount(rows, weights[cols] * values, len(batch_levels))
            batch_loss, grad_scores, batch_grad_thresholds = ordinal_loss(
                scores, thresholds, batch_levels
            )
            loss = loss + batch_loss
            grad_thresholds = grad_thresholds + batch_grad_thresholds
            np.add.at(grad_weights, cols, grad_scores[rows] * values)
        grad_gaps = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1, np.exp(params[1:n_thresholds])]
        )
        return loss, np.concatenate([grad_gaps, grad_weights[active_cols]])

    best_params = minimize(objective, np.zeros(n_thresholds + len(active_cols)))
    return unpack_thresholds(best_params), np.bincount(
        active_cols, best_params[n_thresholds:], 1 << FEATURE_BITS
    )
