"""Detect documents contaminated with benchmark test items.

The items are indexed with BM25. Every passage of every document is used as a query, and all items that
score above a threshold are then verified by word overlap with the question and the answer. Documents are
never shuffled: only the index is broadcast to the executors, in shards of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    offsets_to_row_indices,
    concat_ranges,
)
from latewatch.llm.bm25 import Bm25Index
from latewatch.llm.texts import TokenizedBlock, map_text_blocks, sanitize_text

# Passages overlap by 50% and indexed chunks are at most half a passage, so some passage contains the whole chunk.
CHUNK_WORDS = 64
PASSAGE_WORDS = 2 * CHUNK_WORDS
PASSAGES_PER_SEARCH = 1024
INDEX_BYTES = 8 << 20

_MEASURES = ("score", "overlap", "question_overlap", "answer_overlap")
LEAKS_SCHEMA = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _MEASURES)}>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), *((name, pa.float64()) for name in _MEASURES)])
)
_SENTENCE_BREAK = re.compile(r"[.?!]\s|\n")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    A passage must match at least `min_score` of the BM25 weight of the item, or of one chunk of a long item.
    At least `min_overlap` of the item's words must then appear near those passages, in matching n-grams of
    `run_words` words. A question of at least `telling_words` words counts as a leak even without its answer.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 5
    telling_words: int = 13


def find_leaked_items(
    text: Column | str,
    benchmark_df: DataFrame,
    rule: LeakRule | None = None,
    index_bytes: int = INDEX_BYTES,
) -> Column:
    """Return all items leaked by each full text, sorted by `item_id`, with scores and overlaps from 0 to 1.

    `benchmark_df` has an integer `item_id` and either a `question` and an `answer`, or a `text` whose last
    sentence is treated as the answer. A benchmark larger than `index_bytes` is indexed in several shards, all
    of which are searched. Case and punctuation are ignored. Null and empty texts have no leaks, items without
    words never match, duplicate items count once, and the overlap of a missing answer is null.
    """
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(benchmark_df.columns)
        else ["text"]
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"),
        *(sanitize_text(name).alias(name) for name in text_cols),
    )
    size_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat(*text_cols)) + 64)).first()[0] or 0
    )
    num_shards = math.ceil(size_bytes / index_bytes)
    leak_cols = [F.array().cast(LEAKS_SCHEMA)]
    for shard in range(num_shards):
        shard_items = (
            items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(num_shards)) == shard
            )
            .distinct()
            .toArrow()
        )
        finder = benchmark_df.sparkSession.sparkContext.broadcast(
            _LeakFinder(shard_items, rule or LeakRule())
        )
        leak_cols.append(
            map_text_blocks(
                text,
                lambda texts, finder=finder: finder.value.search(texts),
                LEAKS_SCHEMA,
            )
        )
    return F.sort_array(F.concat(*leak_cols))


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Filter out rows that leak a benchmark item, preserving all columns. An empty benchmark keeps every row."""
    return docs_df.filter(F.size(find_leaked_items("text", benchmark_df, rule)) == 0)


def _split_question_answer(item: dict[str, str]) -> tuple[str, str]:
    if "text" not in item:
        return item["question"], item["answer"]
    text = item["text"].strip()
    answer_start = max(
        (match.end() for match in _SENTENCE_BREAK.finditer(text)), default=len(text)
    )
    return text[:answer_start], text[answer_start:]


class _LeakFinder:
    """BM25 index over one shard of benchmark items, with their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        segments = [
            segment
            for item in items.to_pylist()
            for segment in _split_question_answer(item)
        ]
        tokenized = TokenizedBlock.plain(pa.array(segments, pa.string()))
        self.words = tokenized.hashes
        self.bounds = tokenized.bounds
        chunks, self.item_of_piece = [], []
        for item_idx in range(len(items)):
            question, answer = self._halves(item_idx)
            sequences = [np.concatenate([question, answer])]
            if rule.telling_words <= len(question) <= 2 * len(answer):
                sequences.append(question)
            for sequence in filter(len, sequences):
                chunks += np.array_split(
                    sequence, math.ceil(len(sequence) / CHUNK_WORDS)
                )
            self.item_of_piece += [item_idx] * (len(chunks) - len(self.item_of_piece))
        self.index = Bm25Index(chunks, rule.min_score) if chunks else None

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        tokenized = TokenizedBlock.plain(texts)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in (
            self._retrieve(tokenized) if self.index else {}
        ).items():
            if leak := self._verify(tokenized.in_text(text_idx), item_idx, hits):
                leaks[text_idx].append(leak)
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _halves(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start, answer_start, stop = self.bounds[2 * item_idx : 2 * item_idx + 3]
        return self.words[start:answer_start], self.words[answer_start:stop]

    def _retrieve(
        self, tokenized: TokenizedBlock
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (text, item) index pair to the word offsets and scores of passages that meet the threshold."""
        term_ids = (
            pc.index_in(tokenized.hashes, pa.array(self.index.terms))
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.diff(tokenized.bounds)
        passage_counts = np.maximum(-(-lengths // CHUNK_WORDS) - 1, lengths > 0)
        text_indices = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        offsets = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * CHUNK_WORDS
        )
        hits = defaultdict(list)
        for start in range(0, len(text_indices), PASSAGES_PER_SEARCH):
            batch_indices, batch_offsets = (
                values[start : start + PASSAGES_PER_SEARCH]
                for values in (text_indices, offsets)
            )
            positions = (tokenized.bounds[batch_indices] + batch_offsets)[
                :, None
            ] + np.arange(PASSAGE_WORDS)
            query_term_ids = np.where(
                positions < tokenized.bounds[batch_indices + 1, None],
                term_ids.take(positions, mode="clip"),
                -1,
            )
            queries = tokenized.hashes.take(positions, mode="clip")
            for passage_idx, chunk_idx, score in self.index.search(
                queries,
                query_term_ids,
                tokenized.bounds[batch_indices + 1] - positions[:, 0],
            ):
                hits[batch_indices[passage_idx], self.item_of_piece[chunk_idx]].append(
                    (batch_offsets[passage_idx], score)
                )
        return hits

    def _verify(
        self, text: np.ndarray, item_idx: int, hits: list[tuple[int, float]]
    ) -> tuple | None:
        question, answer = self._halves(item_idx)
        item_length = len(question) + len(answer)
        window_mask = np.zeros(len(text), bool)
        for offset, _ in hits:
            window_mask[
                max(offset - item_length, 0) : offset + PASSAGE_WORDS + item_length
            ] = True
        question_matches = self._recurring(question, text[window_mask])
        answer_matches = self._recurring(answer, text[window_mask])
        is_question_leaked = len(
            question
        ) >= self.rule.telling_words and question_matches >= self.rule.min_overlap * len(
            question
        )
        if (
            not is_question_leaked
            and question_matches + answer_matches < self.rule.min_overlap * item_length
        ):
            return None
        overlaps = (
            count / len(segment) if len(segment) else None
            for count, segment in (
                (question_matches, question),
                (answer_matches, answer),
            )
        )
        return (
            self.item_ids[item_idx],
            max(score for _, score in hits),
            (question_matches + answer_matches) / item_length,
            *overlaps,
        )

    def _recurring(self, segment: np.ndarray, text: np.ndarray) -> int:
        """Count the words of a question or answer that are covered by an n-gram shared with the text."""
        if not len(segment):
            return 0
        ngram_size = min(self.rule.run_words, len(segment))
        is_match = np.isin(
            ngram_hashes(segment, ngram_size), ngram_hashes(text, ngram_size)
        )
        return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size)))
