"""End-to-end tests for the CLI commands, from CSV files to scores."""

import json

import pytest

from latewatch import cli
from latewatch.sources.schemas import ORDER_UPDATES
from latewatch.sources.store import StoredTable
from tests import marketplace
from tests.helpers import assert_matches_sql, connect_duckdb


@pytest.fixture
def latewatch(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [("follow-orders", ORDER_UPDATES, "merge_order_updates")],
)
def test_follow_command_merges_feed_into_table(
    spark, latewatch, awkward_dir, tmp_path, command, table, statement
):
    marketplace.write_parquet_file(
        tmp_path / "feed" / "0.parquet",
        table,
        marketplace.make_edge_case_tables()[table.name],
    )
    input_dirs, output_table = (
        ([awkward_dir], "shop_orders") if table is ORDER_UPDATES else ([], "zip_lookup")
    )
    latewatch(command, *input_dirs, tmp_path, "--feed", tmp_path / "feed")
    assert_matches_sql(
        StoredTable(spark, str(tmp_path / output_table)).read(), statement, awkward_dir
    )
