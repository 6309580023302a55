"""Numeric helpers for missing values, safe division and formatting."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs(`{col_name}`) < double('inf'), `{col_name}`, null)")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage from 0 to 100, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return a ratio from 0 to 1, or 0 if it is undefined, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format with fixed precision and half-even rounding, regardless of locale. -0.001 formats as '-0.00'."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def seeded_hash(col_name: str, seed: int) -> Column:
    """Return a deterministic 64-bit hash of the column value and the seed."""
    return F.xxhash64(F.lit(seed), col_name)


def constant_array(values: Sequence[float | str], element_type: str) -> Column:
    """Build a constant array of any length from a single JSON literal, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
