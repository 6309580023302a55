"""Train, validation and test splits of orders, with exact sizes."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import constant_array, seeded_hash
from latewatch.operators.orders import LABEL
from latewatch.operators.ranking import with_row_numbers
from latewatch.sources.schemas import PURCHASED_AT

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col("split").isin(*splits))


def _to_fraction(ratio: float) -> Fraction:
    """Convert a ratio such as 0.2 to an exact fraction, removing floating-point error."""
    return Fraction(ratio).limit_denominator(100_000)


def chronological_split(orders: DataFrame, train_ratio: float = 0.8) -> DataFrame:
    """Add each order's `position` by purchase time and a `split` that assigns the earliest orders to training."""
    fraction = _to_fraction(train_ratio)
    is_train = (
        F.col("position") * fraction.denominator
        <= F.col("group_size") * fraction.numerator
    )
    numbered = with_row_numbers(orders, [PURCHASED_AT, "order_id"])
    return numbered.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST)).drop(
        "group_size"
    )


class ClassSizes(NamedTuple):
    """Counts of on-time and late orders, indexed by label."""

    on_time: int
    late: int

    @classmethod
    def count(cls, orders: DataFrame) -> ClassSizes:
        """Count both classes in one pass."""
        return cls(
            *orders.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    def hold_out(self, ratio: float) -> tuple[ClassSizes, ClassSizes]:
        """Return the remaining and held-out class sizes. The holdout is stratified and its size is rounded up."""
        size = math.ceil(sum(self) * _to_fraction(ratio))
        late = math.floor(
            Fraction(size * self.late, max(sum(self), 1)) + Fraction(1, 2)
        )
        return ClassSizes(self.on_time - (size - late), self.late - late), ClassSizes(
            size - late, late
        )

    @property
    def balanced_weights(self) -> list[float | None]:
        """Class weights that give each class half of the total weight, or None for an empty class."""
        return [sum(self) / (2 * size) if size else None for size in self]

    @property
    def boosting_weights(self) -> list[float]:
        """Class weights for boosting: 1 for on-time orders and the on-time to late ratio for late orders."""
        return [1.0, self.on_time / max(self.late, 1)]


def compute_split_sizes(
    orders: DataFrame, test_ratio: float = 0.2, validation_ratio: float = 0.2
) -> dict[str, ClassSizes]:
    """Compute the class sizes of each split. Test is taken from all orders, then validation from the remainder."""
    remaining, test = ClassSizes.count(orders).hold_out(test_ratio)
    train, validation = remaining.hold_out(validation_ratio)
    return {TRAIN: train, VALIDATION: validation, TEST: test}


def stratified_split(
    orders: DataFrame,
    test_ratio: float = 0.2,
    validation_ratio: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add a random, stratified `split` column with the exact sizes from `compute_split_sizes`.

    Each class is ordered by a seeded hash of the order id, so the result is independent of partitioning.
    """
    shuffled = with_row_numbers(
        orders, [seeded_hash("order_id", seed), "order_id"], by=[LABEL]
    )
    sizes = compute_split_sizes(shuffled, test_ratio, validation_ratio)
    test_size, validation_size = (
        constant_array(sizes[name], "bigint")[F.col(LABEL)]
        for name in (TEST, VALIDATION)
    )
    split = (
        F.when(F.col("position") <= test_size, TEST)
        .when(F.col("position") <= test_size + validation_size, VALIDATION)
        .otherwise(TRAIN)
    )
    return shuffled.withColumn("split", split).drop("position", "group_size")
