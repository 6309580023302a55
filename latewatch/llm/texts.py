"""Utilities for processing text in size-bounded blocks on Python workers and tokenizing blocks into word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import GOLDEN, mix_hash
from latewatch.sources.shipping import ship_library

BLOCK_BYTES = 4 << 20

# Lookup tables for word bytes: anything but ASCII whitespace, or only ASCII alphanumerics and non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, and ship the library to the Python workers."""
    ship_library(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def total_bytes(texts_df: DataFrame) -> int:
    """Return the total text size in bytes, including a 16-byte overhead per row."""
    return texts_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0


def split_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `block_bytes` bytes. An oversized text gets its own block and is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + block_bytes,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def map_text_blocks(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the sanitized text column as an Arrow UDF, one block at a time."""
    ship_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in split_into_blocks(texts):
                yield func(texts[block])

    return apply_to_blocks(sanitize_text(text))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by a space, and their offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Short spans are vectorized, eight bytes at a time."""
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix_hash(
        (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_hash(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span_idx in pending:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] : starts[span_idx] + lengths[span_idx]]
        )
    return hashes


@dataclass(frozen=True)
class TokenizedBlock:
    """A block of texts tokenized into words. Text `i` has the word indices `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE
    ) -> TokenizedBlock:
        """Tokenize the texts into maximal runs of the bytes allowed by `word_byte_mask`."""
        data, text_starts = flatten_to_bytes(texts)
        is_word_byte = np.frombuffer(
            data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = hash_spans(data, starts, ends - starts)
        return cls(
            hashes,
            np.searchsorted(starts, text_starts),
            data,
            text_starts,
            starts,
            ends,
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedBlock:
        """Tokenize into lowercase words without punctuation, preserving character offsets."""
        # Replace Latin-1, general and CJK punctuation, which the byte lookup table would treat as letters.
        cleaned = pc.replace_substring_regex(
            texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]", " "
        )
        return cls.of(pc.utf8_lower(cleaned), ALPHANUMERIC)

    def in_text(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at `text_idx`."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def character_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the block to code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        base_offsets = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        num_continuations = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, base_offsets)
        return byte_offsets - base_offsets - num_continuations
