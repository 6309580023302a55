"""Shared input and run folder helpers for the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.features import feature_table
from latewatch.operators.orders import order_outcomes
from latewatch.plans.run_folder import RunFolder
from latewatch.sources.catalog import Sources, read_tables
from latewatch.sources.schemas import CUSTOMERS, ORDERS
from latewatch.sources.scratch import new_scratch_path


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid delivered orders. Much cheaper than `read_features`, as no geocoding is needed."""
    return order_outcomes(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def read_features(
    spark: SparkSession, data_dir: str, *detail_columns: str
) -> DataFrame:
    """Return the label and features of each valid order, plus the requested base table columns."""
    return feature_table(Sources.read(spark, data_dir), detail_columns)


def create_temp_run_folder(spark: SparkSession) -> RunFolder:
    """Return an empty temporary folder for a job's outputs."""
    return RunFolder(spark, new_scratch_path(spark, "run"))
