"""Assemble CSV export lines into records whose quoted fields contain line breaks.

Spark's multiLine reader processes each file in a single task, and one unbalanced quote can corrupt the valid
records after it. Here a multiline record can only span from a line with an odd quote count to the next such
line. These candidate spans are validated per line, in parallel, and only well-formed ones are concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.csv_fields import split_record
from latewatch.operators.joins import join_lookup
from latewatch.operators.ranking import with_row_numbers
from latewatch.sources.csv_exports import FILE_KEY_COLUMNS
from latewatch.sources.scratch import materialize_unless_scan, materialize

SPAN_KEY_COLUMNS = [*FILE_KEY_COLUMNS, "run"]
LINES_PER_CHUNK = 4096


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Combine numbered lines into records, returning the input columns plus `line_count`.

    In file order, a span of lines becomes one record if it is well-formed and has the same field count as
    the header. Every other line is a single-line record. If a file's header ends in a carriage return, the
    file is treated as CRLF and the trailing carriage return is stripped from each record.
    """
    lines_df = materialize_unless_scan(
        lines_df.fillna({"line_text": ""}), "export-lines"
    )
    headers_df = lines_df.filter("line_no = 1").withColumn(
        "crlf", F.col("line_text").endswith("\r")
    )
    field_count = F.array_size(split_record(_strip_trailing_cr())).alias("width")
    headers_df = materialize(
        headers_df.select(*FILE_KEY_COLUMNS, "crlf", field_count), "export-headers"
    )
    span_lines_df = materialize(
        _get_candidate_span_lines(lines_df, headers_df), "quoted-runs"
    )
    record_lines_df = materialize(
        join_lookup(
            span_lines_df,
            _select_record_spans(span_lines_df),
            SPAN_KEY_COLUMNS,
            "line_no",
            how="inner",
        ),
        "record-lines",
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_df = record_lines_df.groupBy(*SPAN_KEY_COLUMNS).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("line_text"),
        F.count("*").alias("line_count"),
    )
    single_line_df = lines_df.join(
        record_lines_df.select(*FILE_KEY_COLUMNS, "line_no"),
        [*FILE_KEY_COLUMNS, "line_no"],
        "left_anti",
    )
    records_df = single_line_df.withColumn(
        "line_count", F.lit(1).cast("long")
    ).unionByName(multiline_df.drop("run"))
    with_crlf_df = join_lookup(
        records_df, headers_df, FILE_KEY_COLUMNS, spread_by="line_no"
    )
    return with_crlf_df.withColumn("line_text", _strip_trailing_cr()).select(
        *lines_df.columns, "line_count"
    )


def _strip_trailing_cr() -> Column:
    """Return `line_text` with the trailing carriage return removed if the file uses CRLF."""
    return F.when(F.col("crlf"), F.regexp_replace("line_text", r"\r\z", "")).otherwise(
        F.col("line_text")
    )


def _count_fields(prefix: str, text: Column | str, suffix: str) -> Column:
    """Count a line's fields after balancing its quotes with `prefix` and `suffix`; null if still malformed."""
    return F.array_size(split_record(F.concat(F.lit(prefix), text, F.lit(suffix))))


def _get_candidate_span_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the lines of each span whose first and last lines could belong to the same record.

    The `lacks` column is the number of fields that the inner lines must add to match the header.
    """
    has_odd_quotes = (
        F.length("line_text") - F.length(F.replace("line_text", F.lit('"')))
    ) % 2 == 1
    boundaries_df = join_lookup(
        lines_df.filter((F.col("line_no") != 1) & has_odd_quotes),
        headers_df,
        FILE_KEY_COLUMNS,
        spread_by="line_no",
        how="inner",
    )
    field_counts = _count_fields("", "line_text", '"').alias("opening"), _count_fields(
        '"', _strip_trailing_cr(), ""
    ).alias("closing")
    boundaries_df = with_row_numbers(
        materialize(
            boundaries_df.select(*FILE_KEY_COLUMNS, "line_no", "width", *field_counts),
            "odd-lines",
        ),
        ["line_no"],
        by=FILE_KEY_COLUMNS,
    )
    starts_df = boundaries_df.select(
        *FILE_KEY_COLUMNS, "position", "line_no", "opening", "width"
    ).toDF(*SPAN_KEY_COLUMNS, "first", "opening", "width")
    ends_df = boundaries_df.select(
        *FILE_KEY_COLUMNS, F.col("position") - 1, "line_no", "closing"
    ).toDF(*SPAN_KEY_COLUMNS, "last", "closing")
    line_numbers_df = (
        starts_df.join(ends_df, SPAN_KEY_COLUMNS)
        .withColumn("lacks", F.expr("width - (opening + closing - 1)"))
        .filter("lacks >= 0")
        .withColumn(
            "stretch", F.expr(f"explode(sequence(first, last, {LINES_PER_CHUNK}))")
        )
        .withColumn(
            "line_no",
            F.expr(
                f"explode(sequence(stretch, least(stretch + {LINES_PER_CHUNK - 1}, last)))"
            ),
        )
        .select(
            *SPAN_KEY_COLUMNS,
            "lacks",
            "line_no",
            F.expr("line_no NOT IN (first, last) AS is_inner"),
        )
    )
    return line_numbers_df.join(lines_df, [*FILE_KEY_COLUMNS, "line_no"])


def _select_record_spans(span_lines_df: DataFrame) -> DataFrame:
    """Return the spans that form records. Adjacent spans share a line, so consecutive valid spans are kept alternately."""
    added_fields = F.when(
        F.col("is_inner"), _count_fields('"', "line_text", '"') - 1
    ).otherwise(0)
    is_valid = (F.count("added") == F.count("*")) & (F.sum("added") == F.min("lacks"))
    valid_df = (
        span_lines_df.withColumn("added", added_fields)
        .groupBy(*SPAN_KEY_COLUMNS)
        .agg(is_valid.alias("fits"))
        .filter("fits")
        .select(*SPAN_KEY_COLUMNS)
    )
    islands_df = with_row_numbers(valid_df, ["run"], by=FILE_KEY_COLUMNS).select(
        *SPAN_KEY_COLUMNS, (F.col("run") - F.col("position")).alias("chain")
    )
    return (
        with_row_numbers(islands_df, ["run"], by=[*FILE_KEY_COLUMNS, "chain"])
        .filter("position % 2 = 1")
        .select(*SPAN_KEY_COLUMNS)
    )
