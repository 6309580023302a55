"""Read-only lookup table from hashes to numeric rows, stored as sorted arrays that workers memory-map."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latewatch.llm import shared_files
from latewatch.llm.hash_shuffle import shard_slices

KEYS_PER_BUCKET = 16


@dataclass
class HashTable:
    """Sharded hash table with one Arrow file of sorted keys per shard.

    A key's leading bits select the shard and the next bits select a bucket in the shard's directory, so only
    the following `key_bytes` bytes are stored. With 8 bytes lookups are exact; with 4 the error rate is about
    four in a billion. Value rows are dictionary-encoded, so duplicates are stored once.
    """

    folder: str
    bits: int
    width: int
    key_bytes: int
    _mapped: dict[int, dict[str, np.ndarray]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write_shard(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write one shard from its sorted keys and their float64 value rows."""
        bucket_bits = max(1, (len(keys) // KEYS_PER_BUCKET).bit_length())
        buckets, remainders = self._split(keys, bucket_bits)
        rows = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(8 * self.width), len(keys), [None, pa.py_buffer(values)]
        )
        encoded = pc.dictionary_encode(rows)
        arrays = {
            "directory": np.searchsorted(
                buckets, np.arange((1 << bucket_bits) + 1)
            ).astype(np.uint32),
            "remainders": remainders,
            "codes": encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            "rows": np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.float64),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        with shared_files.create(self._path(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value row for each key, or zeros if it is missing. Only the required pages are read."""
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.zeros((len(keys), self.width))
        for shard, shard_slice in shard_slices(keys, self.bits):
            arrays = self._shard(shard)
            directory = arrays["directory"]
            remainders = arrays["remainders"]
            if not len(remainders):
                continue
            buckets, targets = self._split(
                keys[shard_slice], (len(directory) - 1).bit_length() - 1
            )
            pos = directory[buckets].astype(np.int64)
            end = directory[buckets + 1]
            for bit in reversed(range(int((end - pos).max()).bit_length())):
                probe = pos + (1 << bit)
                pos += (
                    (probe < end) & (remainders.take(probe, mode="clip") <= targets)
                ) << bit
            hits = np.flatnonzero(
                (pos < end) & (remainders.take(pos, mode="clip") == targets)
            )
            values[shard_slice][hits] = (
                arrays["rows"]
                .reshape(-1, self.width)
                .take(arrays["codes"][pos[hits]], axis=0)
            )
        return values.take(inverse, axis=0)

    def _split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = ((keys << self.bits) >> (64 - bucket_bits)).astype(np.int64)
        remainders = (keys << (self.bits + bucket_bits)) >> (64 - 8 * self.key_bytes)
        return buckets, remainders.astype(f"<u{self.key_bytes}")

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:08d}.arrow"

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= shared_files.MAX_MAPPED_FILES:
                self._mapped.popitem()
            batch = pa.ipc.open_file(
                shared_files.memory_map(self._path(shard))
            ).get_batch(0)
            self._mapped[shard] = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
        return self._mapped[shard]
