"""Improved consistent weighted sampling (Ioffe, 2010) with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from latewatch.llm.arrays import combine_hashes, mix_hash

ELEMENTS_PER_STEP = 512

# Scales the product of two signed 32-bit integers to just under 1 at most, so its logarithm is never 0.
_PRODUCT_SCALE = np.float32(2.0**-62 * (1 - 2.0**-20))
_DRAW_INDICES = np.arange(1, 6, dtype=np.uint64)[:, None]


@dataclass(frozen=True)
class WeightedSampler:
    """Computes weighted MinHash signatures of `bands * rows` samples. Sets with similarity s collide in some band
    with probability 1 - (1 - s ** rows) ** bands, which by default is 0.9996 at s = 0.8 and 0.05 at s = 0.3.
    """

    bands: int = 20
    rows: int = 5

    @cached_property
    def _multipliers(self) -> np.ndarray:
        hashes = mix_hash(
            np.arange(
                1, len(_DRAW_INDICES) * self.bands * self.rows + 1, dtype=np.uint64
            )
        )
        return (hashes.astype(np.int32) | 1).reshape(len(_DRAW_INDICES), -1, 1)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature of element hashes with positive weights: one (element, quantized weight) hash per sample."""
        n_samples = self.bands * self.rows
        min_log_a = np.full(n_samples, np.inf)
        signature = np.zeros(n_samples, np.uint64)
        sample_idx = np.arange(n_samples)
        seeds = combine_hashes(elements, _DRAW_INDICES).astype(np.int32) | 1
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(elements), ELEMENTS_PER_STEP):
            chunk = slice(start, start + ELEMENTS_PER_STEP)
            # Draw five uniform variates per (sample, element) pair, determined only by that pair.
            uniform = (self._multipliers * seeds[:, None, chunk]).astype(np.float32)
            r = _uniform_to_gamma(*uniform[:2])
            c = _uniform_to_gamma(*uniform[2:4])
            beta = uniform[4] * np.float32(2.0**-32)
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = np.log(c, out=c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            chunk_signature = combine_hashes(
                elements[chunk][min_idx],
                t[sample_idx, min_idx].astype(np.int64).view(np.uint64),
            )
            signature = np.where(
                log_a[sample_idx, min_idx] < min_log_a, chunk_signature, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return signature

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one LSH key per band."""
        banded = signatures.reshape(-1, self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = combine_hashes(keys, banded[:, :, row])
        return keys.view(np.int64)


def _uniform_to_gamma(u1: np.ndarray, u2: np.ndarray) -> np.ndarray:
    """Convert two arrays of uniform variates to Gamma(2, 1) variates, overwriting `u1` in place."""
    u1 *= u2
    np.abs(u1, out=u1)
    u1 *= _PRODUCT_SCALE
    return np.negative(np.log(u1, out=u1), out=u1)
