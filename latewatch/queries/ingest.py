"""Queries that ingest raw exports and audit source data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators import audit, orders
from latewatch.plans.ingest import load_dataset, load_exports
from latewatch.queries.inputs import create_temp_run_folder
from latewatch.sources.catalog import Sources, read_table, read_tables
from latewatch.sources.csv_exports import DATASETS, check_headers, resolve_file_layouts
from latewatch.sources.schemas import CUSTOMERS, EXPORT_LINES, ORDERS


def load_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four CSV exports, quarantine invalid lines, and count each file's lines by outcome."""
    return load_exports(
        read_table(spark, data_dir, EXPORT_LINES), create_temp_run_folder(spark).folder
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined export lines with their raw text and rejection reason so they can be fixed."""
    run = create_temp_run_folder(spark)
    load_exports(read_table(spark, data_dir, EXPORT_LINES), run.folder)
    return reduce(
        DataFrame.unionByName,
        [run.table(f"quarantine/{dataset}").read() for dataset in DATASETS],
    )


def _load_dataset_records(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    lines_df = read_table(spark, data_dir, EXPORT_LINES)
    run = create_temp_run_folder(spark)
    load_dataset(lines_df, resolve_file_layouts(lines_df), dataset, run.folder)
    return run.table(DATASETS[dataset].name).read()


def parse_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the orders export into typed rows with five timezone-naive timestamps."""
    return _load_dataset_records(spark, data_dir, "orders")


def parse_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customers export into typed rows with numeric ZIP prefixes."""
    return _load_dataset_records(spark, data_dir, "customers")


def parse_sellers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sellers export into typed rows with numeric ZIP prefixes."""
    return _load_dataset_records(spark, data_dir, "sellers")


def parse_geolocation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the geolocation export into typed rows, preserving quoted free text."""
    return _load_dataset_records(spark, data_dir, "geolocation")


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check export file headers for missing, extra or reordered columns before loading."""
    return check_headers(read_table(spark, data_dir, EXPORT_LINES))


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, orphaned foreign keys and invalid values in each source column."""
    return audit.source_quality(Sources.read(spark, data_dir))


def order_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders excluded from modelling, with the exclusion reason."""
    return orders.order_exclusions(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and coverage at each stage from raw sources to model-ready orders."""
    return audit.cleaning_funnel(Sources.read(spark, data_dir))
