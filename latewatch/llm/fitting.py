"""Training utilities shared by the two text classifiers: bounded sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows of a narrow DataFrame by hash, independent of partitioning."""
    return df.distinct().orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def collect_bounded_sample(
    df: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic sample of distinct rows, each with its full `text`, within both limits.

    Rows are selected by hash and size only, so no task holds more text than the limits allow. Texts larger
    than a quarter of `max_bytes` are excluded, as they would dominate the sample. The input is scanned twice.
    """
    keyed_df = df.withColumn("row_key", F.xxhash64(*df.columns))
    sizes_df = keyed_df.select("row_key", F.octet_length("text").alias("size")).filter(
        F.col("size") <= max_bytes // 4
    )
    candidates = sample_by_hash(sizes_df, max_documents).toArrow()
    sampled_keys = candidates.select(["row_key"]).filter(
        pa.array(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
    )
    sampled_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(sampled_keys, "row_key long")
    )
    return (
        keyed_df.join(sampled_keys_df, "row_key")
        .distinct()
        .toArrow()
        .sort_by("row_key")
        .select(df.columns)
    )


def compact_feature_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique hashed feature indices and each input's position among them. Unused features keep weight 0."""
    is_used = np.zeros(indices.max() + 1, bool)
    is_used[indices] = True
    return (
        np.flatnonzero(is_used),
        (np.cumsum(is_used, dtype=indices.dtype) - 1)[indices],
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-5,
    max_iterations: int = 300,
) -> np.ndarray:
    """Minimize `objective` with L-BFGS, stopping when the relative improvement falls below `tolerance`.

    `objective` returns the loss and its gradient.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            next_loss, next_gradient = objective(x + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            if (step_size := step_size / 2) < 1e-10:
                return x
        step = step_size * direction
        grad_delta = next_gradient - gradient
        improvement = loss - next_loss
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        x = x + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
