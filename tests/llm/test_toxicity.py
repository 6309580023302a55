"""Tests for the toxicity model. The insults are nonsense words invented for these tests."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm import queries
from latewatch.llm.chain_crf import forward_backward
from latewatch.llm.toxicity import SPANS_SCHEMA, ToxicityModel, derive_span_labels
from latewatch.session import create_local_dataframe
from tests.helpers import compute_roc_auc, to_indexed_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)

INSULTS = ["zorp", "blërgh", "you wet SNARF"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_annotated_text(rng, insult):
    """Return a text and its toxic spans. The words `you` and `wet` also appear in non-toxic contexts."""
    prefix = f"é😀 {generate_text(rng, rng.randrange(20))} {rng.choice(['you', 'wet'])} {generate_text(rng, 3)}, "
    spans = [{"start": len(prefix), "end": len(prefix + insult)}] if insult else []
    return f"{prefix}{insult}! {generate_text(rng, 10)}", spans


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, *generate_annotated_text(rng, [*INSULTS, "", ""][doc_id % 5]))
        for doc_id in range(400)
    ]
    rows += [(None, None, None), (1, "x", [None, {"start": None, "end": 3}]), rows[0]]
    return ToxicityModel.fit(
        create_local_dataframe(
            spark, rows, f"doc_id long, text string, spans {SPANS_SCHEMA}"
        )
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    bounds = np.cumsum([0, 0, 7, 1, 0, *[9] * 12, 0])
    emissions = np.random.default_rng(0).normal(0, 4, bounds[-1])
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for start, stop in pairwise(bounds):
        tag_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        adjacent_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            tag_sequences @ emissions[start:stop] + coupling * adjacent_pairs
        )
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pairs = expected_pairs + weights @ adjacent_pairs / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    actual = forward_backward(emissions, coupling, bounds)
    assert actual.marginals == pytest.approx(marginals)
    assert (actual.expected_pairs, actual.log_partition) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_reloaded_model_predicts_held_out_spans(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "toxicity.json"))
    rng = random.Random(12)
    cases = [generate_annotated_text(rng, insult) for insult in [*INSULTS, ""] * 10]
    long_clean_text = generate_text(rng, 200_000)
    cases += [
        (long_clean_text, []),
        (
            f"{long_clean_text} zorp",
            [{"start": len(long_clean_text) + 1, "end": len(long_clean_text) + 5}],
        ),
    ]
    cases += [(text, []) for text in EDGE_CASE_TEXTS]
    docs = make_documents(spark, enumerate(text for text, _ in cases))
    predictions = dict(
        docs.select("doc_id", ToxicityModel.load(spark, path).tag("text")).collect()
    )
    assert model.coupling > 0
    for doc_id, (text, spans) in enumerate(cases):
        assert [span.asDict() for span in predictions[doc_id].spans] == spans
        assert (predictions[doc_id].score >= 0.5) == bool(spans) and (
            predictions[doc_id].score > 0
        ) == bool((text or "").strip())


def test_derives_span_labels_from_document_labels(spark, only_shuffles):
    rng = random.Random(13)
    cases = [
        generate_annotated_text(rng, ["zorp", "blërgh", *[""] * 6][doc_id % 8])
        for doc_id in range(400)
    ]
    docs = make_documents(
        spark,
        [(doc_id, cases[doc_id % 400][0]) for doc_id in [*range(400), 400, 800, 800]]
        + [(-1, None)],
    )
    labels = [(doc_id, int(bool(spans))) for doc_id, (_, spans) in enumerate(cases)]
    labels += [(400, 0), (800, 1), (-1, 0), (5, None), (6, 7), (None, 1), (999, 1)]
    labeled_rows = (
        derive_span_labels(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    assert {row["doc_id"]: row["spans"] for row in labeled_rows} == {-1: []} | {
        doc_id: case[1] for doc_id, case in enumerate(cases)
    }


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents(spark, [(1, "zorp zorp")])
    degenerate_model = ToxicityModel.fit(
        derive_span_labels(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    )
    assert docs.select(degenerate_model.tag("text")).first()[0].score < 1e-20
    assert make_documents(spark, []).select(degenerate_model.tag("text")).isEmpty()


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = read_sample_column(sample_dir, "labels", "toxic")
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    queries.read(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predictions = to_indexed_pandas(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id"
    )
    test_set = predictions.loc[held_out_ids].assign(
        toxic=[true_labels[doc_id] for doc_id in held_out_ids]
    )
    assert (
        len(predictions) == 1000
        and test_set.held_out.all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    assert (test_set.predicted == test_set.toxic).mean() > 0.9
    assert compute_roc_auc(test_set.toxic, test_set.score) > 0.8
