"""Tests for CSV export ingestion, checked against a line-by-line reference parser in plain Python."""

import gzip
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from latewatch.plans.ingest import load_exports
from latewatch.queries import ingest
from latewatch.sources.catalog import Sources, read_table
from latewatch.sources.csv_exports import DATASETS, read_csv_folder
from latewatch.sources.schemas import EXPORT_LINES
from tests import marketplace
from tests.helpers import assert_same_rows, connect_duckdb, setting


def reference_split_record(line):
    """Split a CSV record into fields, or return None unless it is strictly well-formed."""
    fields, state = [""], "start"
    for char in line or "\0":
        is_unquoted_newline = char in "\r\n" and state != "quoted"
        if (
            is_unquoted_newline
            or char == "\x7f"
            or (char < " " and char not in "\t\r\n")
        ):
            return None
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "bare", fields[-1] + char
    return None if state == "quoted" else fields


def reference_parse_value(text, data_type):
    if text == "" or data_type == "string":
        return text or None
    digit_mask = re.sub("[0-9]", "9", text)
    if data_type == "bigint" and set(digit_mask) == {"9"} and len(digit_mask) <= 18:
        return int(text)
    if (
        data_type == "double"
        and re.fullmatch(r"-?9+(\.9+)?([eE][+-]?9+)?", digit_mask)
        and math.isfinite(float(text))
    ):
        return float(text)
    if data_type == "timestamp_ntz" and digit_mask == "9999-99-99 99:99:99":
        return datetime.fromisoformat(text)
    raise ValueError(text)


def reference_parse_record(dataset, header, text):
    """Return a record's parse outcome and its typed values (None if rejected)."""
    types = DATASETS[dataset].types
    fields = reference_split_record(text)
    if not text:
        return "blank", None
    if not set(types) <= set(header):
        return "missing_column", None
    if fields is None or len(fields) != len(header):
        return "malformed", None
    try:
        return "loaded", [
            reference_parse_value(fields[header.index(column)], types[column])
            for column in types
        ]
    except ValueError:
        return "bad_value", None


def reference_read_exports(data_dir):
    """Yield each data line with its parse outcome and its typed values (None if rejected)."""
    lines = connect_duckdb(data_dir).sql("FROM export_lines").fetchall()
    headers = {
        file_name: reference_split_record(text) or []
        for file_name, line_no, _, text in lines
        if line_no == 1
    }
    for line in lines:
        file_name, line_no, dataset, text = line
        if line_no != 1 and dataset in DATASETS:
            yield line, *reference_parse_record(
                dataset, headers.get(file_name, []), text
            )


SELLER_HEADER = ",".join(DATASETS["sellers"].columns)
EDGE_CASE_HEADERS = {
    "twice.csv": f"seller_state,,{SELLER_HEADER},x,x",
    "short.csv": "seller_id, seller_city,seller_state",
    "broken.csv": f'"{SELLER_HEADER}',
    "empty.csv": "",
    "null.csv": None,
}


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    """Write synthetic exports with deliberately malformed headers and records."""
    rng = random.Random(5)
    valid_strings = [
        "x",
        " a\tb ",
        '"a,""b"""',
        '""',
        '"a\nb"',
        "é\u2028",
        "y" * 20_000,
    ]
    raw_values_by_type = {
        "string": [*valid_strings, 'a"b', '"a"b', "a\nb", "\x01", '"'],
        "bigint": ["01042", '"7"', "9" * 18, "9" * 19, "-1", "1a", " 1", '"1\n"', "١"],
        "double": [
            "-23.5",
            "999",
            "1.",
            ".5",
            "+1",
            "1e3",
            "-2.5E-05",
            "1e999",
            "1e",
            "1d",
            "NaN",
            '"1,5"',
            "1,5",
        ],
        "timestamp_ntz": [
            "2024-03-10 02:30:00",
            "2024-02-29 23:59:59",
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:01",
            "2024-01-01 00:00:60",
            "0000-01-01 00:00:00",
            "2024-1-1 00:00:00",
            "2024-01-01",
        ],
    }
    lines = [
        ("other.csv", 2, "payments", "a,b"),
        ("headless.csv", 2, "sellers", "a,1,b,c"),
    ]
    for dataset, table in DATASETS.items():
        columns = rng.sample(table.columns, len(table.columns))
        lines.append(
            (
                f"{dataset}.csv",
                1,
                dataset,
                ",".join(f'"{column}"' for column in columns),
            )
        )
        for line_no in range(2, 500):
            choices = [raw_values_by_type[table.types[column]] for column in columns]
            text = ",".join(
                rng.choice([*raw_values, ""]) if rng.random() < 0.25 else raw_values[0]
                for raw_values in choices
            )
            lines.append(
                (
                    f"{dataset}.csv",
                    line_no,
                    dataset,
                    rng.choice([text] * 20 + [text + ",", " ", "", None]),
                )
            )
    for file_name, header in EDGE_CASE_HEADERS.items():
        lines += [
            (file_name, 1, "sellers", header),
            (file_name, 2, "sellers", "AA,,s,1,c,BB,,"),
            (file_name, 3, "sellers", ""),
        ]
    lines.append(("only_header.csv", 1, "sellers", SELLER_HEADER))
    lines += [
        ("mislabelled.csv", 1, "payments", SELLER_HEADER),
        ("mislabelled.csv", 2, "sellers", "s,1,c,AA"),
    ]
    return marketplace.write_tables(
        tmp_path_factory.mktemp("damaged"), {"export_lines": lines}
    )


@pytest.mark.parametrize("folder", ["sample_dir", "damaged_dir"])
def test_outcome_counts_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(
        (line[2], line[0], outcome)
        for line, outcome, _ in reference_read_exports(data_dir)
    )
    assert len({outcome for _, _, outcome in expected}) == 5
    assert_same_rows(
        ingest.load_raw_exports(spark, data_dir),
        [(*key, count) for key, count in expected.items()],
    )


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("folder", ["sample_dir", "damaged_dir"])
def test_loaded_records_are_cast_to_schema_types(spark, request, folder, dataset):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (*line[:2], *values)
        for line, _, values in reference_read_exports(data_dir)
        if values and line[2] == dataset
    ]
    assert_same_rows(getattr(ingest, f"parse_{dataset}_csv")(spark, data_dir), expected)


def test_rejected_lines_are_quarantined(spark, damaged_dir):
    expected = [
        (*line, outcome)
        for line, outcome, values in reference_read_exports(damaged_dir)
        if not values
    ]
    assert_same_rows(ingest.quarantined_lines(spark, damaged_dir), expected)


def test_header_check_reports_schema_drift(spark, damaged_dir):
    declared_columns = DATASETS["sellers"].columns
    actual = ingest.export_header_check(spark, damaged_dir).filter(
        "dataset IN ('sellers', 'payments')"
    )
    expected = [
        ("sellers.csv", [], [], False, 498),
        ("only_header.csv", [], [], True, 0),
        ("mislabelled.csv", [], [], True, 1),
        ("twice.csv", [], ["", "x", "x"], False, 2),
        (
            "short.csv",
            ["seller_zip_code_prefix", "seller_city"],
            [" seller_city"],
            False,
            2,
        ),
        ("headless.csv", declared_columns, [], False, 1),
        *[
            (file_name, declared_columns, [], False, 2)
            for file_name in ("broken.csv", "empty.csv", "null.csv")
        ],
    ]
    assert_same_rows(actual.drop("dataset"), expected)


def test_reload_overwrites_previous_load_and_logs_missing_columns(
    spark, tiny_dir, tmp_path, caplog
):
    for _ in range(2):
        load_exports(read_table(spark, tiny_dir, EXPORT_LINES), str(tmp_path))
    expected_counts = Counter(
        line[2] for line, _, values in reference_read_exports(tiny_dir) if values
    )
    sources = Sources.read(spark, str(tmp_path))
    assert {
        dataset: getattr(sources, dataset).count() for dataset in DATASETS
    } == expected_counts
    assert "sellers: column seller_city is missing" in caplog.text


def test_read_csv_folder_numbers_lines_across_input_splits(spark, tmp_path):
    input_dir = tmp_path / "all orders+more"
    (input_dir / "2024").mkdir(parents=True)
    seller_lines = [
        SELLER_HEADER,
        *[f"s{index},1,é,AA" if index % 9 else "" for index in range(900)],
    ]
    (input_dir / "2024" / "new sellers+.csv").write_text(
        "\ufeff" + "\r\n".join(seller_lines), encoding="utf-8", newline=""
    )
    (input_dir / "customers.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (input_dir / "notes.txt").write_text("not an export")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines_df = read_csv_folder(spark, str(input_dir))
    expected = [
        ("2024/new sellers+.csv", line_no, "sellers", text)
        for line_no, text in enumerate(seller_lines, 1)
    ]
    expected += [
        ("customers.csv.gz", 1, "customers", "a"),
        ("customers.csv.gz", 2, "customers", "b"),
    ]
    assert_same_rows(lines_df, expected)
