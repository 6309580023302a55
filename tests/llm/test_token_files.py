import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from latewatch.llm import queries, seekable, token_files
from latewatch.llm.token_files import TokenStore
from latewatch.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)

RNG = random.Random(5)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|> b",
    generate_text(RNG, 20_000),
    *(generate_text(RNG, 40) for _ in range(60)),
]
ROWS = (
    [(7 * index - 20, text) for index, text in enumerate(TEXTS)]
    + [(1, "twin " * 600)] * 3
    + [(None, "no id")]
)
CONTENTS = [(5, b"first" * 40), (6, b""), (9, bytes(range(200)))]


def reference_token_records(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


def build_token_file() -> bytes:
    stream = io.BytesIO()
    seekable.write(stream, CONTENTS, level=3)
    return stream.getvalue()


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_documents_round_trip_via_full_scan_and_id_lookup(
    spark, tmp_path, name, by_word, end_id
):
    tokenizer_path = queries.tokenizer_path(name)
    TokenStore.write(
        make_documents(spark, ROWS),
        str(tmp_path),
        tokenizer_path,
        end_id,
        by_word,
        file_bytes=1000,
    )
    store = TokenStore.open(spark, str(tmp_path))
    expected = list(reference_token_records(ROWS, name, end_id))
    assert store.manifest.count() > 5
    assert_same_rows(store.read(), expected)
    requested_ids = [-20, 1, 1, 2, 400, 10_000, -99, None]
    requested_df = store.read(
        create_local_dataframe(
            spark, [(doc_id,) for doc_id in requested_ids], "doc_id long"
        )
    )
    assert_same_rows(requested_df, [row for row in expected if row[0] in requested_ids])


def test_reads_only_requested_frames_and_write_overwrites_store(spark, tmp_path):
    tokenizer_path = queries.tokenizer_path("word_bpe_49k.json")
    store = TokenStore.write(
        make_documents(spark, [(1, "first text"), (2, "second")]),
        str(tmp_path),
        tokenizer_path,
        1,
    )
    (path,) = tmp_path.glob("frames/*.zst")
    # Deliberately corrupt the first frame.
    path.write_bytes(path.read_bytes()[:10] + b"??" + path.read_bytes()[12:])
    assert [
        row.doc_id for row in store.read(spark.sql("SELECT 2 AS doc_id")).collect()
    ] == [2]
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        store.read().collect()
    assert (
        TokenStore.write(make_documents(spark, []), str(tmp_path), tokenizer_path, 1)
        .read()
        .isEmpty()
    )


def test_standard_zstd_reader_returns_only_payloads():
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(build_token_file()), read_across_frames=True
    )
    assert reader.read() == b"".join(content for _, content in CONTENTS)
    assert build_token_file()[-9:] == bytes.fromhex("04000000 80 b1ea928f")


def test_detects_corrupted_file():
    for corrupted in (
        build_token_file()[:-1],
        build_token_file()[1:],
        b"",
        build_token_file().replace(b"ab", b"ba"),
    ):
        with pytest.raises(seekable.CorruptTokenFile):
            seekable.SeekableReader(pa.BufferReader(corrupted)).read(2)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 50)
    path = queries.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = token_files._WordEncoder(Tokenizer.from_file(path))
    for text in TEXTS[10:30]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert 50 <= len(encoder.words) < 90


def test_round_trip_query_checksums_every_document(spark, tiny_dir):
    expected = reference_token_records(
        read_sample_column(tiny_dir, "documents", "text").items(),
        "word_bpe_49k.json",
        1,
    )
    assert_same_rows(
        queries.token_file_round_trip(spark, tiny_dir),
        [(*r[:3], zlib.crc32(r[3])) for r in expected],
    )
