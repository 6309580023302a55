import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from latewatch.llm import shared_files
from latewatch.llm.arrays import mix_hash
from latewatch.llm.hash_shuffle import SHUFFLE_BLOCK_SCHEMA, HashShuffle, shard_slices
from latewatch.llm.hash_table import HashTable
from latewatch.llm.texts import TokenizedBlock, split_into_blocks, select_texts
from latewatch.sources.shipping import ship_library


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab é\n\0\xa0", max_size=90) | st.text("a", max_size=50), max_size=8
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedBlock.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_normalized_words_preserve_character_offsets():
    texts = ["İ «ÉCOLE», Ⱥ—x", "😀 it’s"]
    words = TokenizedBlock.plain(pa.array(texts))
    spans = zip(
        words.character_offsets(words.starts),
        words.character_offsets(words.ends),
        strict=True,
    )
    actual = [
        texts[word_index >= words.bounds[1].item()][start:end]
        for word_index, (start, end) in enumerate(spans)
    ]
    assert actual == ["İ", "ÉCOLE", "Ⱥ", "x", "😀", "it", "s"]


def test_blocks_are_size_limited_but_never_split_a_text():
    texts = pa.array(["aa", "bb", "c" * 9, "", "d"])
    assert [texts[block].to_pylist() for block in split_into_blocks(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "d"],
    ]


def test_invalid_utf8_is_replaced(spark):
    assert (
        select_texts(spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text"))
        .first()
        .text
        == "a\ufffd"
    )


def test_multi_stage_shuffle_preserves_sums(spark):
    ship_library(spark)
    shuffle = HashShuffle(bits=4, width=1, dtype=np.int64, summed=True)
    keys = mix_hash(np.arange(900, dtype=np.uint64) % 70)
    batches = [
        shuffle.deal(batch_keys, np.ones((300, 1)), bits=1)
        for batch_keys in np.split(keys, 3)
    ]
    shuffled = shuffle.routed(
        spark.createDataFrame(pa.Table.from_batches(batches), SHUFFLE_BLOCK_SCHEMA),
        dealt_bits=1,
    ).toArrow()
    actual = {}
    for row_index in range(len(shuffled)):
        shard_keys, sums = shuffle.gather(shuffled.slice(row_index, 1))
        assert (shard_keys >> 60 == shuffled["shard"][row_index].as_py()).all()
        actual |= dict(zip(shard_keys, sums[:, 0], strict=True))
    assert actual == Counter(keys)


@pytest.mark.parametrize("key_bytes", [4, 8])
@pytest.mark.parametrize("remote", [False, True])
def test_hash_table_lookup_matches_only_stored_keys(
    tmp_path, monkeypatch, key_bytes, remote
):
    if remote:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            shared_files,
            "_locate",
            lambda path: (remote_fs, path.removeprefix("file:/")),
        )
    keys = np.sort(mix_hash(np.arange(5000, dtype=np.uint64)))
    keys = keys[keys >> 62 != 1]
    values = np.column_stack([np.arange(len(keys)) + 1.0, np.ones(len(keys))])
    table = HashTable(f"file:{tmp_path}", bits=2, width=2, key_bytes=key_bytes)
    for shard, shard_slice in [*shard_slices(keys, 2), (1, slice(0))]:
        table.write_shard(shard, keys[shard_slice], values[shard_slice])
    assert (table.lookup(np.tile(keys[::-1], 2)) == np.tile(values[::-1], (2, 1))).all()
    assert not table.lookup(mix_hash(np.arange(5000, 9000, dtype=np.uint64))).any()
