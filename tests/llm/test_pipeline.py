import random

import pytest

import corpus_pipeline
from latewatch.llm import queries
from latewatch.llm.byte_bpe import Vocabulary
from latewatch.session import create_local_dataframe
from tests.llm.corpus import make_documents, generate_text

RNG = random.Random(14)
FOOTER = generate_text(RNG, 9)
ITEM = generate_text(RNG, 30)
HIGH_QUALITY_TEXTS = {doc_id: generate_text(RNG, 120) for doc_id in range(60)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(RNG, 120).replace(" ", " ### ") for doc_id in range(60, 90)
}
TEXTS = (
    HIGH_QUALITY_TEXTS
    | LOW_QUALITY_TEXTS
    | {doc_id: f"{HIGH_QUALITY_TEXTS[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)}
)
TEXTS |= {
    4: f"{HIGH_QUALITY_TEXTS[4]} {ITEM}",
    89: f"{LOW_QUALITY_TEXTS[89]}\n{FOOTER}",
    90: HIGH_QUALITY_TEXTS[5],
    91: f"{HIGH_QUALITY_TEXTS[6]} de",
    92: None,
    93: "",
}


def write_corpus(spark, data_dir, texts):
    docs = make_documents(spark, texts.items())
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in HIGH_QUALITY_TEXTS))
        for doc_id in [*range(20, 80), 93]
        if doc_id in texts
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    outputs = {}
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: outputs.setdefault(name, original_store(df, name)),
    )
    data_dir = write_corpus(spark, tmp_path, TEXTS)
    encoded = corpus_pipeline.run(spark, data_dir).collect()

    remaining_ids, removed_by_stage = set(TEXTS), {
        "quality": {*LOW_QUALITY_TEXTS, 92, 93},
        "line_dedup": set(),
        "near_dedup": {90, 91},
    }
    for stage, removed_ids in (removed_by_stage | {"decontamination": {4}}).items():
        rows, remaining_ids = outputs[stage].collect(), remaining_ids - removed_ids
        assert (
            outputs[stage].dtypes == queries.read(spark, data_dir, "documents").dtypes
        )
        assert {row.doc_id for row in rows} == remaining_ids and all(
            row.n_chars == len(row.text) for row in rows
        )
    vocabulary = Vocabulary.read(queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    expected = {doc_id: HIGH_QUALITY_TEXTS[doc_id] for doc_id in remaining_ids} | {
        3: TEXTS[3]
    }
    assert {
        row.doc_id: vocabulary.decode(row.token_ids).decode() for row in encoded
    } == expected


@pytest.mark.parametrize(
    ("texts", "kept"), [({}, []), ({1: None, 2: ""}, [1])], ids=["no rows", "no words"]
)
def test_empty_input_passes_through(spark, tmp_path, texts, kept):
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, texts)
        ).collect()
    ] == kept
