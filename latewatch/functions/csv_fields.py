"""Strict CSV line parsing. Spark's CSV reader silently repairs malformed quoting, which an audit must detect."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters not allowed in a field. Listed individually because Java regex matches ranges much more slowly.
_CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in (*range(0x20), 0x7F) if chr(code) not in "\t\r\n"
)

# RFC 4180, with tabs and non-ASCII text allowed. Possessive quantifiers avoid a stack overflow on long lines.
_FIELD_PATTERN = rf'"(?:[^"{_CONTROL_CHARS}]++|"")*+"|[^",\r\n{_CONTROL_CHARS}]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required string format for each SQL type.
_TYPE_PATTERNS = {
    "bigint": r"\A[0-9]{1,18}\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def split_record(line: Column | str) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it is a single non-empty, well-formed record."""
    text = F.col(line) if isinstance(line, str) else line
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = F.when(text.contains('"'), quote_aware_fields).otherwise(
        F.split(text, ",")
    )
    return F.when((text != "") & text.rlike(_RECORD_PATTERN), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_value(text: Column, sql_type: str) -> Column:
    """Cast a string to `sql_type`, returning null if it is malformed or out of range."""
    if sql_type == "string":
        return text
    value = text.try_cast(sql_type)
    is_valid_format = text.rlike(_TYPE_PATTERNS[sql_type])
    return F.when(
        (
            is_valid_format & (F.abs(value) < math.inf)
            if sql_type == "double"
            else is_valid_format
        ),
        value,
    )
