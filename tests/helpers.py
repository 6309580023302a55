"""Comparing Spark's results with those worked out another way."""

from __future__ import annotations

import math
import re
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from latewatch.queries import plain_sql

_QUERY_COLUMNS_TEXT = re.sub(
    r"\n +", " ", Path(__file__).with_name("query_columns.txt").read_text()
)
QUERY_COLUMNS = dict(re.findall(r"^(\w+): (.*)", _QUERY_COLUMNS_TEXT, re.MULTILINE))


def with_schema_check(query):
    """The query, made to assert the names and types of its columns."""

    @wraps(query)
    def checked(spark, data_dir):
        result = query(spark, data_dir)
        assert ", ".join(map(" ".join, result.dtypes)) == QUERY_COLUMNS[query.__name__]
        return result

    return checked


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in frame.toArrow().to_pylist()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(plain_sql.build_statement(name)).df()


def _alike(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(frame: DataFrame, expected: list[tuple]) -> None:
    """The same rows in any order, with doubles equal to nine digits."""
    exact = [index for index, (_, kind) in enumerate(frame.dtypes) if kind != "double"]

    def in_order(rows):
        return sorted(rows, key=lambda row: [repr(row[index]) for index in exact])

    actual = collect_rows(frame)
    assert len(actual) == len(expected)
    for found, wanted in zip(in_order(actual), in_order(expected), strict=True):
        assert len(found) == len(wanted) and all(
            map(_alike, found, wanted)
        ), f"{found} != {wanted}"


def assert_matches_sql(frame: DataFrame, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(plain_sql.build_statement(name))
    assert frame.columns == expected.columns
    assert_same_rows(frame, expected.fetchall())


def haversine_km(lat1, lng1, lat2, lng2):
    lat1, lng1, lat2, lng2 = map(np.radians, (lat1, lng1, lat2, lng2))
    half = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    late = int(labels.sum())
    return (scores.rank()[labels == 1].sum() - late * (late + 1) / 2) / (
        late * (len(labels) - late)
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def split_features_chronologically(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The earliest 80% of the feature table and the rest, according to SQL."""
    features = (
        run_reference_sql("feature_table", data_dir).set_index("order_id").sort_index()
    )
    split = (
        run_reference_sql("chronological_split", data_dir)
        .set_index("order_id")
        .sort_index()["split"]
    )
    return features[split == "train"], features[split == "test"]


def to_indexed_pandas(frame: DataFrame, key: str) -> pd.DataFrame:
    return frame.toPandas().set_index(key, verify_integrity=True).sort_index()
