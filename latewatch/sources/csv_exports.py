"""Parse raw CSV exports with varying column layouts and malformed lines into typed tables.

Parsing is done per line, so a single large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.csv_fields import parse_value, split_record, unquote
from latewatch.functions.numbers import constant_array
from latewatch.functions.text import null_if_empty
from latewatch.operators.joins import join_lookup
from latewatch.operators.ranking import with_row_numbers_from_slices
from latewatch.sources import files
from latewatch.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    GEOLOCATION,
    ORDERS,
    SELLERS,
)
from latewatch.sources.scratch import materialize

DATASETS = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}
FILE_KEY_COLUMNS = ("dataset", "file_name")
LOADED = "loaded"
CSV_FILE_GLOB = "*.{csv,csv.gz,csv.bz2}"


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_FILE_GLOB,
    ending: str | None = None,
) -> DataFrame:
    """Recursively read CSV files as numbered lines, using `ending` as the line separator (default: LF, CR or CRLF).

    A file's dataset is the last dataset name in its path relative to `folder`, as in `2024/orders_07.csv`.
    """
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"
    file_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    relative_path = F.substr(file_path, F.lit(len(prefix) + 1))
    lines_df = spark.read.text(
        folder, lineSep=ending, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("_slice"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    dataset = F.regexp_extract("file_name", f".*({'|'.join(DATASETS)})", 1)
    numbered_df = with_row_numbers_from_slices(lines_df, by=["file_name"]).withColumns(
        {"line_no": F.col("position"), "dataset": dataset}
    )
    return numbered_df.select(EXPORT_LINES.columns)


def _get_declared_columns() -> Column:
    declared_columns = F.array(
        *[constant_array(table.columns, "string") for table in DATASETS.values()]
    )
    return F.map_from_arrays(F.lit(list(DATASETS)), declared_columns)[F.col("dataset")]


def _parse_header_names(line_col: str) -> Column:
    return F.coalesce(
        F.transform(split_record(line_col), unquote), F.array().cast("array<string>")
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns and count its data lines."""
    is_header = F.col("line_no") == 1
    dataset_lines_df = lines_df.filter(F.col("dataset").isin(*DATASETS))
    line_counts_df = dataset_lines_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.count_if(~is_header).alias("data_lines")
    )
    headers_df = line_counts_df.join(
        lines_df.filter(is_header).select("file_name", "line_text"), "file_name", "left"
    )
    header_names = F.col("names")
    declared_columns = F.col("declared")
    return headers_df.withColumns(
        {"names": _parse_header_names("line_text"), "declared": _get_declared_columns()}
    ).select(
        *FILE_KEY_COLUMNS,
        F.array_except(declared_columns, header_names).alias("missing_columns"),
        F.filter(
            header_names, lambda name: ~F.array_contains(declared_columns, name)
        ).alias("extra_columns"),
        (header_names == declared_columns).alias("as_declared"),
        "data_lines",
    )


def resolve_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the field count and declared column positions for each file and each dataset its header satisfies."""
    headers_df = lines_df.filter(F.col("line_no") == 1).withColumn(
        "dataset", F.explode(F.lit(list(DATASETS)))
    )
    layouts_df = headers_df.withColumn(
        "names", _parse_header_names("line_text")
    ).select(
        *FILE_KEY_COLUMNS,
        F.size("names").alias("width"),
        F.transform(
            _get_declared_columns(),
            lambda name: F.array_position("names", name).cast("int"),
        ).alias("places"),
    )
    return materialize(layouts_df.filter(F.array_min("places") > 0), "file-layouts")


def parse_dataset(
    lines_df: DataFrame, layouts_df: DataFrame, dataset: str
) -> DataFrame:
    """Parse a dataset's data lines into typed columns and an `outcome`; values are valid only for `LOADED` rows."""
    table = DATASETS[dataset]
    data_lines_df = lines_df.filter(
        (F.col("dataset") == dataset) & (F.col("line_no") != 1)
    )
    fields_df = join_lookup(
        data_lines_df, layouts_df, FILE_KEY_COLUMNS, spread_by="line_no"
    ).withColumn("fields", split_record("line_text"))

    raw_columns = {
        f"{column}_text": null_if_empty(
            unquote(F.try_element_at("fields", F.col("places")[index]))
        )
        for index, column in enumerate(table.columns)
    }
    typed_columns = {
        column: parse_value(F.col(f"{column}_text"), data_type)
        for column, data_type in table.types.items()
    }
    parse_failures = [
        F.col(f"{column}_text").isNotNull() & F.col(column).isNull()
        for column in table.columns
    ]
    outcome = (
        F.when(null_if_empty(F.col("line_text")).isNull(), "blank")
        .when(F.col("width").isNull(), "missing_column")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "malformed")
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise(LOADED)
    )
    parsed_df = fields_df.withColumns(raw_columns).withColumns(typed_columns)
    return parsed_df.select(*lines_df.columns, outcome.alias("outcome"), *table.columns)
