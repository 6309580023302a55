"""Ingest raw CSV exports into the four typed source tables."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.session import run_concurrently
from latewatch.sources.csv_exports import (
    CSV_FILE_GLOB,
    DATASETS,
    FILE_KEY_COLUMNS,
    LOADED,
    check_headers,
    resolve_file_layouts,
    parse_dataset,
    read_csv_folder,
)
from latewatch.sources.csv_records import assemble_multiline_records
from latewatch.sources.scratch import materialize
from latewatch.sources.store import StoredTable

log = logging.getLogger(__name__)


def load_dataset(
    lines: DataFrame, layouts: DataFrame, dataset: str, output_folder: str
) -> DataFrame:
    """Write a dataset's valid records and quarantine the remaining lines. Return each line's outcome and city.

    Both tables include the source file name and line number for row-level lineage.
    """
    spark = lines.sparkSession
    table = DATASETS[dataset]
    parsed = materialize(parse_dataset(lines, layouts, dataset), f"parsed-{dataset}")
    valid = parsed.filter(F.col("outcome") == LOADED).select(
        "file_name", "line_no", *table.columns
    )
    rejected = parsed.filter(F.col("outcome") != LOADED).select(
        *lines.columns, "outcome"
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_folder}/{table.name}").write(valid),
        lambda: StoredTable(spark, f"{output_folder}/quarantine/{dataset}").write(
            rejected
        ),
    )
    city = next(
        (F.col(column) for column in table.columns if column.endswith("_city")),
        F.lit(None).cast("string"),
    )
    return parsed.select(
        *lines.columns,
        "outcome",
        F.when(F.col("outcome") == LOADED, city).alias("city"),
    )


def report_headers(lines: DataFrame, output_folder: str) -> None:
    """Write the header validation result for every file and log a warning for each missing schema column."""
    report = StoredTable(lines.sparkSession, f"{output_folder}/header_check")
    report.write(check_headers(lines))
    missing_columns = report.read().select(
        *FILE_KEY_COLUMNS, F.explode("missing_columns").alias("column")
    )
    by_column = missing_columns.groupBy("dataset", "column").agg(
        F.count("*"), F.min("file_name")
    )
    for dataset, column, file_count, example_file in by_column.collect():
        log.warning(
            "%s: column %s is missing from %d file(s), such as %s",
            dataset,
            column,
            file_count,
            example_file,
        )


def load_exports(lines: DataFrame, output_folder: str) -> DataFrame:
    """Load all four datasets into a folder for downstream jobs. Return line counts by file and outcome."""
    return (
        _load_datasets(lines, output_folder)
        .groupBy(*FILE_KEY_COLUMNS, "outcome")
        .agg(F.count("*").alias("line_count"))
    )


def load_multiline_folder(
    spark: SparkSession, folder: str, output_folder: str, pattern: str = CSV_FILE_GLOB
) -> DataFrame:
    """Load a folder of CSV exports whose quoted fields may contain line breaks.

    Return each record's `first_line`, `line_count` and `outcome`, plus `city` for successfully loaded records.
    """
    records = materialize(
        assemble_multiline_records(
            read_csv_folder(spark, folder, pattern, ending="\n")
        ),
        "export-records",
    )
    outcomes = _load_datasets(records, output_folder)
    return outcomes.select(
        *FILE_KEY_COLUMNS,
        F.col("line_no").alias("first_line"),
        "line_count",
        "outcome",
        "city",
    )


def _load_datasets(lines: DataFrame, output_folder: str) -> DataFrame:
    layouts = resolve_file_layouts(lines)
    load_tasks = [
        partial(load_dataset, lines, layouts, dataset, output_folder)
        for dataset in DATASETS
    ]
    _, *outcomes = run_concurrently(
        lines.sparkSession, partial(report_headers, lines, output_folder), *load_tasks
    )
    return reduce(DataFrame.unionByName, outcomes)
