"""Locate input tables in a folder and validate them against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latewatch.session import run_concurrently
from latewatch.sources import files
from latewatch.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    HOLIDAYS,
    ORDERS,
    SELLERS,
    TableSchema,
)
from latewatch.sources.store import StoredTable


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns declared in its schema."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks the columns: {', '.join(columns)}")
        self.table = table
        self.columns = columns


def conform_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Select and cast the declared columns, raising `MissingColumnsError` if any are missing."""
    actual_columns = set(df.columns)
    if missing_columns := [
        column for column in table.columns if column not in actual_columns
    ]:
        raise MissingColumnsError(table.name, missing_columns)
    return df.selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        ]
    )


def table_exists(spark: SparkSession, folder: str, table: TableSchema) -> bool:
    """Return whether the table exists in either location supported by `read_table`."""
    path = f"{folder}/{table.name}"
    return files.exists(spark, f"{path}.parquet") or StoredTable(spark, path).exists()


def read_table(spark: SparkSession, folder: str, table: TableSchema) -> DataFrame:
    """Read `<folder>/<name>.parquet`, falling back to the stored table at `<folder>/<name>`."""
    path = f"{folder}/{table.name}"
    if files.exists(spark, f"{path}.parquet"):
        return conform_to_schema(spark.read.parquet(f"{path}.parquet"), table)
    return conform_to_schema(StoredTable(spark, path).read(), table)


def read_tables(
    spark: SparkSession, folder: str, *tables: TableSchema
) -> list[DataFrame]:
    """Read multiple tables from a folder concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, folder, table) for table in tables]
    )


@dataclass(frozen=True)
class Sources:
    """The four marketplace source tables and an optional holiday calendar."""

    orders: DataFrame
    customers: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    holidays: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Sources:
        """Read all sources up front so that a job fails fast on missing columns."""
        optional_tables = [HOLIDAYS] if table_exists(spark, folder, HOLIDAYS) else []
        return cls(
            *read_tables(
                spark, folder, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION, *optional_tables
            )
        )
