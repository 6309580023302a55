"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts without pruning, in one pass per order from highest to
lowest. Each order is stored as sorted hash arrays in a shared directory that workers memory-map, so
scoring needs no shuffle and no process loads the full model.

Texts are tokenized on ASCII whitespace with A-Z lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import shared_files
from latewatch.llm.arrays import combine_hashes, mix_hash, offsets_to_row_indices
from latewatch.llm.cluster import store
from latewatch.llm.hash_shuffle import SHUFFLE_BLOCK_SCHEMA, HashShuffle, shard_bits
from latewatch.llm.hash_table import HashTable
from latewatch.llm.texts import (
    BLOCK_BYTES,
    TokenizedBlock,
    split_into_blocks,
    map_text_blocks,
    make_struct_array,
    select_texts,
    total_bytes,
)
from latewatch.sources import files
from latewatch.sources.scratch import new_scratch_path

START, END = mix_hash(np.array([1, 2], np.uint64))
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
BASELINE_SMOOTHING = 0.1

# Row layout per n-gram: its count and, below the highest order, its continuation count (distinct preceding words);
# then, as a context, the sum of its successors' adjusted counts and how many of those counts are 1, 2 and 3+.
COUNT = 0
PRECEDERS = 1
FOLLOWED = 2
FOLLOWERS = slice(3, 6)
WIDTH = 6

SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramOrderStats:
    """Statistics for one n-gram order: total occurrences, the sum of adjusted counts, and the number of
    n-grams with an adjusted count of 1, 2, 3, 4 and 5+."""

    tokens: int
    total: int
    histogram: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        n = self.histogram
        if all(n[:4]):
            scale = n[0] / (n[0] + 2 * n[1])
            estimates = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted Kneser-Ney model. `summaries` is ordered from unigrams up to the highest order."""

    folder: str
    bits: int
    summaries: list[NgramOrderStats]

    @classmethod
    def fit(
        cls, docs_df: DataFrame, model_dir: str | None = None, order: int = 3
    ) -> KneserNeyModel:
        """Train on all texts in full and save to a new `model_dir`, by default a session-scoped directory.

        Duplicate rows are counted each time. A null or empty text consists of only the end token. If there
        is too little data to estimate discounts, 0.5, 1 and 1.5 are used. A model trained on no documents
        has only the unknown token in its vocabulary and scores every text as 0.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs_df.sparkSession
        texts_df = select_texts(docs_df).select("text")
        model_dir = shared_files.qualify_path(
            spark, model_dir or new_scratch_path(spark, "language-model")
        )
        if files.exists(spark, f"{model_dir}/model.json"):
            raise FileExistsError(f"{model_dir} already holds a model")
        bits = shard_bits(total_bytes(texts_df), 2 * BLOCK_BYTES)
        tables = [*_ngram_tables(model_dir, bits, order), None]
        order_stats = [
            _count_ngrams(texts_df, n, tables[n - 1], tables[n])
            for n in range(order, 0, -1)
        ]
        model = cls(model_dir, bits, order_stats[::-1])
        files.write_json(spark, f"{model_dir}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KneserNeyModel:
        """Load a model saved by `fit`."""
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        order_stats = [NgramOrderStats(**stats) for stats in metadata["summaries"]]
        return cls(
            shared_files.qualify_path(spark, model_dir), metadata["bits"], order_stats
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.summaries[0].tokens

    def score(self, text: Column | str) -> Column:
        """Return a struct of `n_tokens`, `n_known`, the log10 probability `score` and `perplexity` for each text.

        `base_score` is the log10 probability under a unigram model with add-0.1 smoothing, a baseline for
        measuring the gain from context. A null or empty text consists of only the end token.
        """
        tables = _ngram_tables(self.folder, self.bits, len(self.summaries))
        return map_text_blocks(
            text, lambda texts: self._score_block(texts, tables), SCORE_SCHEMA
        )

    def _score_block(self, texts: pa.Array, tables: list[HashTable]) -> pa.StructArray:
        ngrams, offsets = _hash_ngrams(texts, len(tables))
        unigram_stats = self.summaries[0]
        vocab_size = sum(unigram_stats.histogram) + 1
        probs = np.full(offsets[-1], 1 / vocab_size)
        context = np.array(
            [
                [
                    0,
                    0,
                    unigram_stats.total,
                    *unigram_stats.histogram[:2],
                    sum(unigram_stats.histogram[2:]),
                ]
            ],
            float,
        )
        for keys, table, stats in zip(ngrams, tables, self.summaries, strict=True):
            context_totals = np.roll(context[:, FOLLOWED], 1)
            backoff_mass = np.roll(context[:, FOLLOWERS] @ stats.discounts[1:], 1)
            context = table.lookup(keys)
            adjusted = _adjusted_counts(context)
            discounted = adjusted - stats.discounts[np.minimum(adjusted, 3).astype(int)]
            probs = np.where(
                context_totals > 0,
                (discounted + backoff_mass * probs) / np.maximum(context_totals, 1),
                probs,
            )
            if table is tables[0]:
                unigram_counts = context[:, COUNT].copy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return np.add.reduceat(values, offsets[:-1])

        n_tokens = np.diff(offsets) - 1
        score = sum_per_text(np.log10(probs))
        baseline_probs = (unigram_counts + BASELINE_SMOOTHING) / (
            unigram_stats.tokens + BASELINE_SMOOTHING * vocab_size
        )
        return make_struct_array(
            n_tokens=n_tokens,
            n_known=sum_per_text((unigram_counts > 0).astype(np.int64)),
            base_score=sum_per_text(np.log10(baseline_probs)),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )


def _ngram_tables(model_dir: str, bits: int, order: int) -> list[HashTable]:
    return [
        HashTable(
            f"{model_dir}/order-{n}",
            bits,
            width=1 if n == order else WIDTH,
            key_bytes=8 if n == 1 else 4,
        )
        for n in range(1, order + 1)
    ]


def _adjusted_counts(rows: np.ndarray) -> np.ndarray:
    """Return Kneser-Ney adjusted counts: raw counts at the highest order, continuation counts below it."""
    return rows[:, PRECEDERS if rows.shape[1] == WIDTH else COUNT]


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each position, one array per order, and the text offsets.

    The first position of each text represents its start padding. It serves as context but is never a token.
    """
    tokenized = TokenizedBlock.of(pc.ascii_lower(texts))
    offsets = tokenized.bounds + 2 * np.arange(len(tokenized.bounds))
    tokens = np.full(offsets[-1], END)
    tokens[offsets[:-1]] = START
    tokens[
        np.arange(len(tokenized.hashes))
        + 2 * offsets_to_row_indices(tokenized.bounds)
        + 1
    ] = tokenized.hashes
    ngrams = [tokens]
    while len(ngrams) < order:
        prefixes = np.roll(ngrams[-1], 1)
        prefixes[offsets[:-1]] = START
        ngrams.append(combine_hashes(prefixes, tokens))
    return ngrams, offsets


def _count_increments(
    texts: pa.Array, n: int, higher_order_table: HashTable | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of each n-gram occurrence and the increments it contributes to that n-gram's row.

    Each of the c occurrences of an (n+1)-gram contributes 1 / c, so the sums count distinct (n+1)-grams.
    This keeps the aggregation a plain sum by key, however many distinct words surround a frequent context.
    """
    ngrams, offsets = _hash_ngrams(texts, n + (higher_order_table is not None))
    values = np.zeros((offsets[-1], 1 if higher_order_table is None else WIDTH))
    values[:, COUNT] = 1
    values[offsets[:-1], COUNT] = 0
    if higher_order_table is not None:
        rows = higher_order_table.lookup(ngrams[n])
        weights = values[:, COUNT] / np.maximum(rows[:, COUNT], 1)
        adjusted = _adjusted_counts(rows)
        values[:, PRECEDERS] = weights
        values[:-1, FOLLOWED] = (weights * adjusted)[1:]
        values[
            np.arange(len(values) - 1),
            FOLLOWED + np.clip(adjusted[1:], 1, 3).astype(int),
        ] = weights[1:]
    return ngrams[n - 1], values


def _count_ngrams(
    texts_df: DataFrame, n: int, table: HashTable, higher_order_table: HashTable | None
) -> NgramOrderStats:
    """Count the n-grams of order `n`, write them to `table` and return their statistics."""
    shuffle = HashShuffle(table.bits, table.width, np.float64, summed=True)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in split_into_blocks(batch["text"]):
                yield shuffle.deal(
                    *_count_increments(batch["text"][text_slice], n, higher_order_table)
                )

    def write_shard(blocks: pa.Table) -> pa.Table:
        keys, values = shuffle.gather(blocks)
        table.write_shard(blocks["shard"][0].as_py(), keys, np.rint(values, out=values))
        adjusted = _adjusted_counts(values).astype(np.int64)
        histogram = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:]
        return pa.table(
            {
                "sums": [
                    [
                        int(values[:, COUNT].sum()),
                        int(adjusted.sum()),
                        *histogram.tolist(),
                    ]
                ]
            }
        )

    all_shards_df = texts_df.sparkSession.range(1 << table.bits).select(
        "id", F.lit(None).cast("binary")
    )
    blocks_df = shuffle.routed(
        texts_df.mapInArrow(partition_counts, SHUFFLE_BLOCK_SCHEMA)
    ).union(all_shards_df)
    shard_stats_df = store(
        blocks_df.groupBy("shard").applyInArrow(write_shard, "sums array<long>"),
        "n-gram-shards",
    )
    tokens, total, *histogram = shard_stats_df.agg(
        *(F.sum(F.col("sums")[i]) for i in range(7))
    ).first()
    return NgramOrderStats(tokens, total, histogram)
