"""Group a corpus's n-gram records by hash, shuffling about seven bytes per record.

One row per n-gram would shuffle several times the size of the corpus. Instead, each task sorts its records
by key and emits one compressed block per shard, where a shard is the set of keys with the same leading bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from latewatch.llm.arrays import run_starts

SHUFFLE_BLOCK_SCHEMA = "shard long, cell binary"

# Cap each task at 2 ** BITS_PER_ROUND blocks to keep them large. More shards require more shuffle rounds.
BITS_PER_ROUND = 10


def shard_bits(total_size: int, max_shard_size: int) -> int:
    """Return the number of prefix bits needed to split `total_size` into shards of at most `max_shard_size`."""
    return max(1, math.ceil(math.log2(max(total_size, 1) / max_shard_size)))


def shard_slices(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Return a (shard, slice) pair for each shard present in the sorted `keys`."""
    shards = keys >> (64 - bits)
    return [
        (int(shards[start]), slice(start, stop))
        for start, stop in pairwise([*run_starts(shards), len(keys)])
    ]


@dataclass(frozen=True)
class HashShuffle:
    """Shuffles records, each a 64-bit key and `width` values, into `2 ** bits` shards.

    If `summed` is set, values are pre-aggregated by key before each round, so a hot key costs one record per task.
    """

    bits: int
    width: int
    dtype: type
    summed: bool

    def deal(
        self, keys: np.ndarray, values: np.ndarray, bits: int = BITS_PER_ROUND
    ) -> pa.RecordBatch:
        """Partition unsorted records into one compressed block per shard."""
        keys, values = self._in_order(keys, values)
        compressor = zstandard.ZstdCompressor(level=1)
        shards = []
        blocks = []
        for shard, shard_slice in shard_slices(keys, min(bits, self.bits)):
            deltas = keys[shard_slice].copy()
            deltas[1:] -= keys[shard_slice][:-1]
            # Byte-transpose the deltas so their leading zeros are contiguous and compress well.
            blocks.append(
                compressor.compress(
                    deltas.view(np.uint8).reshape(-1, 8).T.tobytes()
                    + values[shard_slice].tobytes()
                )
            )
            shards.append(shard)
        return pa.record_batch(
            {
                "shard": pa.array(shards, pa.int64()),
                "cell": pa.array(blocks, pa.binary()),
            }
        )

    def routed(
        self, blocks_df: DataFrame, dealt_bits: int = BITS_PER_ROUND
    ) -> DataFrame:
        """Repartition blocks from `deal`, one shuffle round at a time, until each belongs to one final shard."""
        if dealt_bits >= self.bits:
            return blocks_df
        next_bits = dealt_bits + BITS_PER_ROUND

        def split_shard(group: pa.Table) -> pa.Table:
            return pa.table(self.deal(*self.gather(group), next_bits))

        return self.routed(
            blocks_df.groupBy("shard").applyInArrow(split_shard, SHUFFLE_BLOCK_SCHEMA),
            next_bits,
        )

    def gather(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode blocks into records sorted by key. Null blocks are treated as empty."""
        decompressor = zstandard.ZstdDecompressor()
        keys = [np.empty(0, np.uint64)]
        values = [np.empty((0, self.width), self.dtype)]
        for block in blocks["cell"].drop_null().to_pylist():
            payload = decompressor.decompress(block)
            num_records = len(payload) // (
                8 + self.width * np.dtype(self.dtype).itemsize
            )
            deltas = (
                np.frombuffer(payload, np.uint8, 8 * num_records)
                .reshape(8, num_records)
                .T.copy()
                .view(np.uint64)
            )
            keys.append(np.cumsum(deltas))
            values.append(
                np.frombuffer(payload, self.dtype, offset=8 * num_records).reshape(
                    num_records, self.width
                )
            )
        keys = np.concatenate(keys)
        values = np.concatenate(values)
        return self._in_order(keys, values)

    def _in_order(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        values = values.astype(self.dtype, copy=False).take(order, axis=0)
        if not self.summed or not len(keys):
            return keys, values
        starts = run_starts(keys)
        return keys[starts], np.add.reduceat(values, starts)
