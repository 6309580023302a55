import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from latewatch.llm import byte_bpe, queries
from latewatch.llm.byte_bpe import SPLIT_PATTERN, Vocabulary
from latewatch.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_bpe_ranks(name):
    lines = map(
        bytes.split, Path(queries.tokenizer_path(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_with_tiktoken(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [np.array(encoding.encode_ordinary(text or ""), "<u4") for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(4)
    random_texts = [
        "".join(
            rng.choices("aaab  ..=='s\n\t09é中😀\xa0\x1f\u3000", k=rng.randrange(80))
        )
        for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        "ab" * 4000,
        " " * 999,
        generate_text(rng, 300_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    vocabulary = Vocabulary.read(queries.tokenizer_path(name))
    expected_ids = encode_with_tiktoken(
        load_bpe_ranks(name), [text for _, text in rows]
    )
    expected = [
        (row[0], len(ids), ids.tobytes(), (row[1] or "").encode())
        for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, rows), vocabulary), vocabulary
        ),
        expected,
    )


def test_every_vocabulary_token_encodes_to_its_rank():
    ranks = load_bpe_ranks("byte_bpe_50k.tiktoken")
    assert Vocabulary.from_ranks(ranks).encode_words(list(ranks))[0].tolist() == list(
        ranks.values()
    )


def test_overlapping_pairs_merge_left_to_right():
    ids, offsets = Vocabulary.from_ranks(
        SINGLE_BYTE_RANKS | {b"aa": 256, b"aaaa": 257}
    ).encode_words([b"aaa", b"aaaaaaa", b"a"])
    assert (ids.tolist(), offsets.tolist()) == (
        [256, 97, 257, 256, 97, 97],
        [0, 2, 5, 6],
    )


def test_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="not in merge order"):
        Vocabulary.from_ranks(
            SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257}
        ).encode_words([b"abc"])


def test_handles_empty_input_null_text_and_null_token_ids(spark):
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTE_RANKS)
    assert byte_bpe.encode(make_documents(spark, []), vocabulary).isEmpty()
    assert_same_rows(
        byte_bpe.encode(make_documents(spark, [(1, None)]), vocabulary), [(1, 0, b"")]
    )
    encoded_df = create_local_dataframe(
        spark, [("old", None), ("old", b"a\0\0\0")], "decoded string, token_ids binary"
    )
    assert_same_rows(
        byte_bpe.decode(encoded_df, vocabulary), [(None, None), (b"a\0\0\0", b"a")]
    )


def test_round_trip_query_returns_expected_hashes_for_every_document(spark, tiny_dir):
    texts = read_sample_column(tiny_dir, "documents", "text")
    encoded = zip(
        texts.items(),
        encode_with_tiktoken(load_bpe_ranks("byte_bpe_50k.tiktoken"), texts.values()),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in encoded
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, tiny_dir), expected)
