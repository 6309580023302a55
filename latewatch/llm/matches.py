"""Extract regex matches with their offsets and surrounding context, using native column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
_SCAN_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate, such as a sum or maximum, over an integer array, starting from 0.

    Appending copies the array, so the scan runs in small chunks, each combined with the preceding chunks' result.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(last(acc), x)),
        )

    def last(values: Column) -> Column:
        return F.element_at(values, -1)

    def scan_chunks(values: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            chunk_starts,
            lambda start: scan(
                F.slice(values, start, F.lit(_SCAN_CHUNK_SIZE)), F.lit(0)
            ),
        )

    def merge_chunks(chunks: Column) -> Column:
        def apply_carry(chunk: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(chunk, 2, _SCAN_CHUNK_SIZE), lambda x: combine(carry, x)
            )

        carries = F.slice(
            scan(F.transform(chunks, last), F.lit(0)), F.lit(1), F.size(chunks)
        )
        return F.flatten(F.zip_with(chunks, carries, apply_carry))

    return let(let(numbers, scan_chunks), merge_chunks)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of `start` and `end` offsets in code points, its `value`, and the context `before`
    and `after` it, bounded by the adjacent matches. Offsets are cumulative sums of match and gap lengths, so
    the runtime is linear in the text length regardless of the number of matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)
