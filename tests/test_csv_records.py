"""Tests for multiline CSV records, checked against a sequential reference parser. All files are synthetic."""

import random

from latewatch.plans.ingest import load_multiline_folder
from latewatch.sources.store import StoredTable
from tests.helpers import assert_same_rows, setting
from tests.test_csv_exports import (
    SELLER_HEADER,
    reference_parse_record,
    reference_split_record,
)


def reference_parse_records(dataset, content):
    """Yield each record's starting line number, line count, parse outcome, city and raw text."""
    header, *lines = content.removesuffix("\n").split("\n")
    columns = reference_split_record(header) or []
    start = 0
    while start < len(lines):
        quote_count = lines[start].count('"')
        end = start + 1
        while quote_count % 2 and end < len(lines):
            quote_count = quote_count + lines[end].count('"')
            end = end + 1
        if not columns or len(
            reference_split_record("\n".join(lines[start:end])) or []
        ) != len(columns):
            end = start + 1
        outcome, values = reference_parse_record(
            dataset, columns, text := "\n".join(lines[start:end])
        )
        yield start + 2, end - start, outcome, (
            values[-2] if values and dataset != "orders" else None
        ), text
        start = end


def test_reassembles_multiline_records_and_isolates_malformed_lines(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "s,1,c,AA",
        's,2,"top',
        'end",BB',
        "",
        "middle",
        's,x,"two\nlines",AA',
        '",3,"a",",',
        'a""b',
    ]
    fragments += ['","', 'x"y', '"', '",,,', ',,,"']
    body = "\n".join(
        ['"one', '",1,c,"', '",1,c,"', '"', '",,,', *rng.choices(fragments, k=900)]
    )
    contents = {
        "sellers.csv": f"{SELLER_HEADER}\n{body}\n",
        "short_sellers.csv": 'a,b\n"x\ny",z\n"x\n',
    }
    contents |= {
        "one_column_sellers.csv": 'a\n"\n"\n"\n"\n"\n',
        "bad_sellers.csv": '"a\n"x\ny"\n',
    }
    (tmp_path / "in").mkdir()
    for file_name, content in (
        contents | {"crlf_sellers.csv": f'{SELLER_HEADER}\r\ns,1,"a\r\nb",AA\r\n'}
    ).items():
        (tmp_path / "in" / file_name).write_text(content, newline="")

    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        actual = load_multiline_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    expected = [
        (file_name, *record)
        for file_name, content in contents.items()
        for record in reference_parse_records("sellers", content)
    ]
    expected.append(("crlf_sellers.csv", 2, 2, "loaded", "a\r\nb", None))
    assert_same_rows(actual, [("sellers", *record[:-1]) for record in expected])
    quarantined_df = StoredTable(
        spark, str(tmp_path / "out" / "quarantine" / "sellers")
    ).read()
    expected_rejected = [
        (file_name, line_no, text)
        for file_name, line_no, _, outcome, _, text in expected
        if outcome != "loaded"
    ]
    assert_same_rows(
        quarantined_df.select("file_name", "line_no", "line_text"), expected_rejected
    )
