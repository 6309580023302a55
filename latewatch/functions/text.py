"""Normalization of manually entered place names and postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_city(city: Column | str) -> Column:
    """Trim and lowercase a city name for matching, preserving accents.

    Lowercasing uses the root collation so that the result does not depend on the executor locale.
    """
    return F.lower(F.collate(strip(city), "UNICODE")).cast("string")


def parse_zip(text: Column | str) -> Column:
    """Parse all ASCII digits in the string as one integer, returning null if there are none or on overflow."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
