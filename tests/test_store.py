import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from latewatch.session import create_local_dataframe
from latewatch.sources import files, scratch, store
from latewatch.sources.catalog import MissingColumnsError, Sources
from latewatch.sources.schemas import TableSchema
from latewatch.sources.store import StoredDocument, StoredTable
from tests import marketplace
from tests.helpers import assert_same_rows


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, value int")


def test_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.write(pairs(spark, ("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))

    def fail_before_commit():
        with pytest.raises(InterruptedError), table.new_version() as path:
            pairs(spark, ("half", 0)).write.parquet(path)
            raise InterruptedError

    fail_before_commit()
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(pairs(spark, ("a", 1)))
    fail_before_commit()
    assert_same_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize("full_copy_share", [1000, 0], ids=["merged", "copied"])
def test_upserts_match_dict_semantics(spark, tmp_path, monkeypatch, full_copy_share):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 3)
    monkeypatch.setattr(store, "FULL_COPY_SHARE", full_copy_share)
    table, expected, rng = StoredTable(spark, str(tmp_path)), {}, random.Random(3)
    for step in range(8):
        deleted_key, *upserted_keys = rng.sample([*"abcdefgh", None], 4)
        table.upsert(
            pairs(spark, *[(key, step) for key in upserted_keys]),
            ["key"],
            removed=pairs(spark, (deleted_key, 0)),
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, step)
        assert_same_rows(table.read(), list(expected.items()))
    assert len(table.in_use()) == 2
    assert (table.in_use()[-1].name == "v000001") == bool(full_copy_share)
    keys_df = pairs(spark, ("a", 0), ("b", 0), ("c", 0)).select("key")
    assert_same_rows(
        table.read(only=keys_df),
        [(key, expected[key]) for key in "abc" if key in expected],
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", " ", '""', '"', "a,b", "a\nb", "a\r\nb", "\r", "end\r"]
    texts += [" pad\t", "\\", 'x\\"', "#c", "\0", "é", "null"]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1500, 1, 1), None]
    rows = [
        (text, index, timestamps[index % 3], index / 7e9, text)
        for index, text in enumerate(texts)
    ]
    table = StoredTable(spark, str(tmp_path))
    table.write(
        create_local_dataframe(
            spark, rows, "first string, id int, at timestamp_ntz, x double, last string"
        ),
        "csv",
    )
    assert_same_rows(table.read(), rows)
    assert_same_rows(
        table.read().select("id", "last"), [(row[1], row[4]) for row in rows]
    )


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}//a,b é/", "{}/x/../y"])
def test_document_write_overwrites_previous_content(spark, tmp_path, spelling):
    document = StoredDocument(spark, spelling.format(tmp_path), "facts.json")
    document.write({"a": 1})
    document.write(["é", 0.1])
    assert document.read() == ["é", 0.1]


def test_missing_columns_are_listed_in_error(spark, tmp_path):
    marketplace.write_tables(tmp_path, {})
    incomplete_schema = TableSchema(
        "shop_sellers", {"seller_id": "string", "seller_city": "string"}
    )
    marketplace.write_parquet_file(
        tmp_path / "shop_sellers.parquet", incomplete_schema, []
    )
    with pytest.raises(
        MissingColumnsError,
        match="shop_sellers lacks .*: seller_zip_code_prefix, seller_state",
    ):
        Sources.read(spark, str(tmp_path))


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.released_afterwards(spark):
        path, *_ = scratch.materialize(spark.range(3), "brief").inputFiles()
        assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in path
    assert not files.exists(spark, path)
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
