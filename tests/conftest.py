"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import sys

import pytest
from latewatch.operators.geocoding import SellerProxy
from latewatch.operators.spatial import EXACT
from latewatch.operators.splits import chronological_split
from latewatch.queries.registry import get_named_queries
from latewatch.session import build_session
from tests import marketplace
from tests.helpers import setting, with_schema_check


def pytest_configure():
    """Wrap each named query so that every test that runs it also validates its output schema."""
    for name, query in get_named_queries().items():
        setattr(sys.modules[query.__module__], name, with_schema_check(query))


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "full_models" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample marketplace dataset with 5,000 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the sample marketplace dataset with 500 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small marketplace dataset in which nearly every row is an edge case, and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    marketplace.write_tables(data_dir, marketplace.make_edge_case_tables())
    return str(data_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session", autouse=True)
def seller_search_once_per_folder():
    """Cache the nearest-seller search by input files, since most queries start with the same search."""
    original_build, cache = SellerProxy.build, {}

    def cached_build(customers, sellers, geolocation, tolerance=EXACT):
        input_files = [
            tuple(df.inputFiles()) for df in (customers, sellers, geolocation)
        ]
        cache_key = (
            *input_files,
            tolerance,
            customers.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"),
        )
        if not all(input_files) or cache_key not in cache:
            cache[cache_key] = original_build(
                customers, sellers, geolocation, tolerance
            )
        return cache[cache_key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SellerProxy, "build", cached_build)
        yield
