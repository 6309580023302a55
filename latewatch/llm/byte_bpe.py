"""Byte-level BPE tokenisation that applies merges to many documents at once instead of word by word.

Each task collects the distinct words in a large block of the corpus into one linked list of tokens. An
inverted index from each mergeable pair to its positions is then used to apply every merge to all those
words in rank order, re-indexing only the neighbours of merged tokens. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from latewatch.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    run_starts,
)
from latewatch.llm.texts import split_into_blocks, select_texts
from latewatch.sources.shipping import ship_library

# The GPT-2 pre-tokenisation pattern, which splits text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MERGE_BLOCK_BYTES = 16 << 20
OUTPUT_BLOCK_BYTES = 1 << 20
ID_TYPE = np.dtype("<u4")
NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank (also their ID), and a sorted table of mergeable ID pairs."""

    pattern: str
    token_bytes: np.ndarray
    token_bounds: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from ranks, which must cover all single bytes and list other tokens in merge order."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        pairs, merged_ids = (
            np.array(sorted(merges.items()), np.int64).reshape(-1, 2).T.copy()
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        token_bounds = lengths_to_offsets(list(map(len, tokens)))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(pattern, token_bytes, token_bounds, byte_ids, pairs, merged_ids)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
        with open(path, "rb") as file:
            records = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in records}, pattern
        )

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their concatenated token IDs with per-word offsets."""
        offsets = lengths_to_offsets(list(map(len, words)))
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        _BpeMerger(self, tokens, offsets).run()
        token_positions = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[token_positions].astype(ID_TYPE), np.searchsorted(
            token_positions, offsets
        )

    def decode(self, token_ids: bytes) -> bytes:
        """Decode packed token IDs to bytes. An ID beyond the vocabulary raises an error."""
        ids = np.frombuffer(token_ids, ID_TYPE).astype(np.int64)
        starts = self.token_bounds[ids]
        return self.token_bytes[
            concat_ranges(starts, self.token_bounds[ids + 1] - starts)
        ].tobytes()


class _BpeMerger:
    """Merges `tokens` in place. A merged token is stored at its first byte; its other bytes become `NO_TOKEN`."""

    def __init__(
        self, vocabulary: Vocabulary, tokens: np.ndarray, word_offsets: np.ndarray
    ):
        self.vocabulary, self.tokens = vocabulary, tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[word_offsets[:-1]] = self.after[word_offsets[1:] - 1] = NO_TOKEN
        # Rank of the pair that currently starts at each position; index entries that don't match are stale.
        self.rank_at = np.full(len(tokens), NO_TOKEN, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(tokens), OUTPUT_BLOCK_BYTES):
            self._index_pairs(positions[start : start + OUTPUT_BLOCK_BYTES])

    def run(self) -> None:
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            left_pos = candidates[self.rank_at[candidates] == rank]
            if len(left_pos):
                self._merge(self._without_overlaps(np.sort(left_pos)), rank)
                if self.due and self.due[0] < rank:
                    raise ValueError(
                        f"the ranks are not in merge order: token {self.due[0]} needs token {rank}"
                    )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run of one token, such as `aaaaa`, keep every other pair from the left."""
        overlapping = self.after[left_pos[:-1]] == left_pos[1:]
        if not overlapping.any():
            return left_pos
        indices = np.arange(len(left_pos))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlapping), 0, indices)
        )
        return left_pos[(indices - run_start) % 2 == 0]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self.after[left_pos]
        self.tokens[left_pos], self.tokens[right_pos] = rank, NO_TOKEN
        self.rank_at[left_pos] = self.rank_at[right_pos] = NO_TOKEN
        self.after[left_pos] = next_pos = self.after[right_pos]
        self.before[next_pos[next_pos != NO_TOKEN]] = left_pos[next_pos != NO_TOKEN]
        prev_pos = self.before[left_pos]
        self._index_pairs(
            np.concatenate(
                [
                    left_pos,
                    prev_pos[(prev_pos != NO_TOKEN) & (self.tokens[prev_pos] != rank)],
                ]
            )
        )

    def _index_pairs(self, left_pos: np.ndarray) -> None:
        left_pos = left_pos[self.after[left_pos] != NO_TOKEN]
        pair_indices = find_sorted(
            self.vocabulary.pairs,
            self.tokens[left_pos].astype(np.int64) << 32
            | self.tokens[self.after[left_pos]],
        )
        self.rank_at[left_pos] = NO_TOKEN
        left_pos = left_pos[pair_indices != NO_TOKEN]
        ranks = self.vocabulary.merged_ids[pair_indices[pair_indices != NO_TOKEN]]
        self.rank_at[left_pos] = ranks
        order = np.argsort(ranks)
        left_pos, ranks = left_pos[order], ranks[order]
        starts = run_starts(ranks)
        for rank, (start, stop) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(left_pos[start:stop])


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row into `doc_id`, `n_tokens` and `token_ids` (packed little-endian unsigned 32-bit integers).

    Texts are not truncated, and special token names are treated as ordinary text. Null or empty text
    produces no tokens. Duplicate rows and null document IDs are preserved, and empty input gives empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in split_into_blocks(batch["text"], MERGE_BLOCK_BYTES):
                yield from _encode_block(batch[block_slice], vocabulary)

    return select_texts(docs_df).mapInArrow(
        encode_batches, "doc_id long, n_tokens long, token_ids binary"
    )


def _encode_block(
    block: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    split_words = regex.compile(vocabulary.pattern).findall
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    word_ids, doc_word_offsets = array("i"), [0]
    for text in block["text"]:
        word_ids.extend(map(word_to_id.__getitem__, split_words(text.as_py())))
        doc_word_offsets.append(len(word_ids))
    token_ids, token_offsets = vocabulary.encode_words(
        [word.encode() for word in word_to_id]
    )
    token_counts = np.diff(token_offsets)
    for chunk in split_into_blocks(block["text"], OUTPUT_BLOCK_BYTES):
        chunk_offsets = np.array(doc_word_offsets[chunk.start : chunk.stop + 1])
        chunk_word_ids = np.asarray(word_ids[chunk_offsets[0] : chunk_offsets[-1]])
        chunk_token_ids = token_ids[
            concat_ranges(token_offsets[chunk_word_ids], token_counts[chunk_word_ids])
        ]
        doc_token_offsets = lengths_to_offsets(token_counts[chunk_word_ids])[
            chunk_offsets - chunk_offsets[0]
        ]
        packed_ids = pa.array(
            [
                chunk_token_ids[start:stop].tobytes()
                for start, stop in pairwise(doc_token_offsets)
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"][chunk],
                "n_tokens": np.diff(doc_token_offsets),
                "token_ids": packed_ids,
            }
        )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    Null `token_ids` decode to null.
    """
    ship_library(encoded_df.sparkSession)
    encoded_df = encoded_df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_blocks(
                batch["token_ids"].fill_null(b""), OUTPUT_BLOCK_BYTES
            ):
                texts = [
                    ids and vocabulary.decode(ids)
                    for ids in batch["token_ids"][chunk].to_pylist()
                ]
                yield batch[chunk].append_column(
                    "decoded", pa.array(texts, pa.binary())
                )

    return encoded_df.mapInArrow(
        decode_batches, encoded_df.withColumn("decoded", encoded_df["token_ids"]).schema
    )
