import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from latewatch.llm import queries
from latewatch.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    line_hashes,
    strip_repeated_lines,
)
from latewatch.sources.store import StoredDocument
from tests.helpers import assert_same_rows, connect_duckdb, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
)

RNG = random.Random(10)
LINES = [generate_text(RNG, 8) for _ in range(90)] + [
    "é" * 19,
    "é" * 20,
    "É" * 20,
    "",
    " ",
    "short",
]
LINE_FORMATTERS = [
    str,
    str,
    str.upper,
    " \t{}\r".format,
    "\x0b{}\f".format,
    "\xa0{}".format,
]
TEXTS = [
    "\n".join(
        RNG.choice(LINE_FORMATTERS)(RNG.choice(LINES)) for _ in range(RNG.randrange(12))
    )
    for _ in range(70)
]
ROWS = [*enumerate([*EDGE_CASE_TEXTS, "\n".join(LINES * 300), *TEXTS])]
ROWS += [ROWS[20], ROWS[20], (21, LINES[0]), (None, LINES[0])]


def reference_line_dedup(rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 3), (4, 3), (3, 1)])
def test_drops_repeated_lines_regardless_of_batch_count(spark, batches, min_documents):
    result = drop_repeated_lines(
        make_documents(spark, ROWS),
        min_documents=min_documents,
        batches=batches,
        counts=True,
    )
    expected = list(reference_line_dedup(ROWS, min_documents))
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_dropped"), expected)


def test_index_handles_interruptions_replays_and_out_of_order_batches(
    spark, tmp_path, monkeypatch, only_shuffles
):
    docs = make_documents(spark, ROWS)
    plans = []
    original_write_run = LineIndex._write_run
    lines = line_hashes(docs)
    monkeypatch.setattr(
        LineIndex,
        "_write_run",
        lambda *args: plans.append(get_physical_plan(args[1]))
        or original_write_run(*args),
    )

    def add_batch(batch_id):
        LineIndex(spark, str(tmp_path), runs_per_level=2).add(
            lines.where(f"doc_id % 5 = {batch_id}"), f"part {batch_id}"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    for batch_id in (3, 0, 0, 4):
        add_batch(batch_id)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredDocument, "write", raise_interrupted)
        add_batch(1)
    for batch_id in (1, 2):
        add_batch(batch_id)

    index = LineIndex(spark, str(tmp_path))
    assert list(map(len, index.state["levels"])) == [1, 0, 1]
    assert_extra_columns_unchanged(
        deduplicated_df := strip_repeated_lines(docs, lines, index)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row[:2] for row in reference_line_dedup(ROWS)],
    )

    (latest_run,) = index.state["levels"][0]
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in (tmp_path / latest_run).glob("*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert (
        sum(map(len, keys_per_file))
        < lines.where("doc_id % 5 = 2").select("key").distinct().count()
    )
    run_side_plan = plans[-1][plans[-1].rindex("Sort [known") :]
    assert (
        re.search("SortMergeJoin.*LeftAnti", plans[-1])
        and "Exchange" not in run_side_plan
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()


def test_line_removal_query_matches_reference_sql_without_python_udfs(
    spark, sample_dir
):
    result = queries.repeated_line_removal(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(
        queries.reference_sql("repeated_line_removal")
    )
    assert result.columns == expected.columns and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result)
    )
    assert_same_rows(result, expected.fetchall())
