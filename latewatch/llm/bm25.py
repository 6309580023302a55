"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011), vectorised across queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from latewatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    unique_counts,
)

K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 16

_LOW_32_BITS_MASK = 0xFFFFFFFF


class Bm25Index:
    """An index that finds all entries (non-empty arrays of word hashes) scoring at least `threshold` for a query.

    BM25 scores are normalised by the entry's score against itself. They range from 0 to 1 regardless of
    entry length, so one threshold applies to all entries. An entry's most common words, up to a total weight
    of half the threshold, are pruned from the postings: its other words must supply the other half anyway.
    """

    def __init__(
        self,
        entries: list[np.ndarray],
        threshold: float,
        postings_per_block: int = POSTINGS_PER_BLOCK,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.size = len(entries)
        self.threshold = threshold
        lengths = np.array([len(entry) for entry in entries])
        vocabulary, token_word_ids = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        pairs, term_freqs = unique_counts(
            offsets_to_row_indices(lengths_to_offsets(lengths)) << 32 | token_word_ids
        )
        entry_ids = pairs >> 32
        word_ids = pairs & _LOW_32_BITS_MASK
        doc_freqs = np.bincount(word_ids)[word_ids]
        idf = np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        scores = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * lengths[entry_ids] / lengths.mean()))
        )

        doc_freq_order = np.lexsort((-doc_freqs, entry_ids))
        self.entry_bounds = lengths_to_offsets(np.bincount(entry_ids))
        self.entry_words = vocabulary[word_ids][doc_freq_order]
        self.entry_impacts = (scores / np.bincount(entry_ids, scores)[entry_ids])[
            doc_freq_order
        ]
        cumulative_impacts = np.append(0, np.cumsum(self.entry_impacts))
        is_indexed = (
            cumulative_impacts[1:] - cumulative_impacts[self.entry_bounds[entry_ids]]
            > threshold / 2 - 1e-6
        )
        self._post(
            self.entry_words[is_indexed],
            entry_ids[is_indexed],
            self.entry_impacts[is_indexed],
            postings_per_block,
        )

    def _post(
        self,
        word_hashes: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        postings_per_block: int,
    ) -> None:
        """Build the posting lists and their block maxima.

        A posting packs a term ID and an entry ID. Each list ends with a sentinel in its own block, whose
        entry ID is one past the last entry.
        """
        self.terms, term_ids = np.unique(word_hashes, return_inverse=True)
        postings = np.concatenate(
            [term_ids << 32 | entry_ids, np.arange(len(self.terms)) << 32 | self.size]
        )
        order = np.argsort(postings)
        self.postings, self.impacts = (
            postings[order],
            np.append(impacts, np.zeros(len(self.terms)))[order],
        )
        posting_terms = self.postings >> 32
        posting_entries = self.postings & _LOW_32_BITS_MASK
        positions = np.arange(len(postings))
        self.list_starts = run_starts(posting_terms)
        self.list_max = np.maximum.reduceat(self.impacts, self.list_starts)[
            posting_terms
        ] * (posting_entries < self.size)
        is_block_start = (
            (positions - self.list_starts[posting_terms]) % postings_per_block == 0
        ) | (posting_entries == self.size)
        self.block_max = np.maximum.reduceat(self.impacts, positions[is_block_start])
        self.block_ends = np.maximum.reduceat(self.postings, positions[is_block_start])
        # A cursor packs its current entry ID above its posting position, so cursors sort by entry.
        self.cursors = posting_entries << 32 | positions

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query ID, entry ID, score) whose score meets the threshold.

        Query `i` is the first `lengths[i]` word hashes of row `i`; duplicate words count once. `term_ids` has the
        same shape as `queries` and holds each word's index in `self.terms`, or -1 for unindexed words and padding.
        """
        for query_id, entry_id in self._wand(
            self._open_cursors(term_ids), self.threshold / 2
        ):
            entry_slice = slice(
                self.entry_bounds[entry_id], self.entry_bounds[entry_id + 1]
            )
            score = self.entry_impacts[entry_slice] @ np.isin(
                self.entry_words[entry_slice], queries[query_id, : lengths[query_id]]
            )
            if score >= self.threshold - 1e-12:
                yield query_id, entry_id, min(score, 1.0)

    def _open_cursors(self, term_ids: np.ndarray) -> np.ndarray:
        """Return a cursor at the start of each distinct term's list, plus at least one exhausted cursor per query."""
        term_ids = np.sort(
            np.pad(term_ids, ((0, 0), (0, 1)), constant_values=-1), axis=1
        )
        term_ids = term_ids[:, -1 - np.count_nonzero(term_ids.max(axis=0) >= 0) :]
        term_ids[:, 1:][term_ids[:, 1:] == term_ids[:, :-1]] = -1
        return self.cursors[np.where(term_ids >= 0, self.list_starts[term_ids], -1)]

    def _wand(self, cursors: np.ndarray, min_score: float) -> Iterator[tuple[int, int]]:
        """Yield the (query ID, entry ID) pairs whose posting impacts sum to at least `min_score`.

        In each iteration, every query finds its pivot: the first entry at which its list maxima could reach
        `min_score`. The pivot is scored only if the surrounding block maxima also reach it; otherwise those
        blocks are skipped.
        """
        query_ids = np.arange(len(cursors))
        while True:
            cursors.sort(axis=1)
            reaches_min_score = (
                np.cumsum(self.list_max[cursors & _LOW_32_BITS_MASK], axis=1)
                >= min_score
            )
            if not (is_active := reaches_min_score[:, -1]).any():
                return
            cursors = cursors[is_active]
            query_ids = query_ids[is_active]
            rows = np.arange(is_active.sum())
            pivots = cursors[rows, reaches_min_score[is_active].argmax(axis=1)] >> 32
            up_to_pivot = cursors < (pivots[:, None] + 1) << 32
            n_up_to_pivot = np.count_nonzero(up_to_pivot, axis=1)
            row_starts = lengths_to_offsets(n_up_to_pivot)[:-1]
            cursor_rows = np.repeat(rows, n_up_to_pivot)
            term_prefixes = (
                self.postings[cursors[up_to_pivot] & _LOW_32_BITS_MASK] >> 32 << 32
            )
            pivot_keys = term_prefixes | pivots[cursor_rows]

            block_ids = np.searchsorted(self.block_ends, pivot_keys)
            is_candidate = (
                np.add.reduceat(self.block_max[block_ids], row_starts) >= min_score
            )
            should_score = is_candidate[cursor_rows]
            positions = np.searchsorted(self.postings, pivot_keys[should_score])
            matched_impacts = self.impacts[positions] * (
                self.postings[positions] == pivot_keys[should_score]
            )
            is_hit = (
                np.bincount(cursor_rows[should_score], matched_impacts, len(rows))
                >= min_score
            )
            yield from zip(
                query_ids[is_hit].tolist(), pivots[is_hit].tolist(), strict=True
            )

            skip_targets = (
                np.minimum.reduceat(
                    self.block_ends[block_ids] & _LOW_32_BITS_MASK, row_starts
                )
                + 1
            )
            next_entries = np.where(
                is_candidate,
                pivots + 1,
                np.minimum(skip_targets, cursors[rows, n_up_to_pivot] >> 32),
            )
            cursors[up_to_pivot] = self.cursors[
                np.searchsorted(
                    self.postings, term_prefixes | next_entries[cursor_rows]
                )
            ]
