"""Named queries that apply each corpus operator to a full table and return a compact summary of the result."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import byte_bpe
from latewatch.llm.decontamination import find_leaked_items
from latewatch.llm.language_model import KneserNeyModel
from latewatch.llm.line_dedup import drop_repeated_lines
from latewatch.llm.near_duplicates import cluster_near_duplicates
from latewatch.llm.personal_data import SEED_RULES, find_personal_data
from latewatch.llm.quality import QualityModel
from latewatch.llm.texts import sanitize_text
from latewatch.llm.token_files import TokenStore
from latewatch.llm.toxicity import ToxicityModel, derive_span_labels
from latewatch.llm.vector_duplicates import cluster_duplicate_vectors
from latewatch.sources.scratch import new_scratch_path

MIN_QUALITY_GRADE = 1


def reference_sql(name: str) -> str:
    """Return a query's DuckDB SQL reference implementation, which the tests compare against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each document with a model trained on the quality labels, and flag those that pass the quality filter."""
    docs = read(spark, data_dir, "documents")
    model = QualityModel.fit(docs, read(spark, data_dir, "labels"))
    rated = docs.select(
        "doc_id", model.rate("text", MIN_QUALITY_GRADE).alias("rating")
    ).select("doc_id", "rating.*")
    return rated.withColumn("kept", F.col("tail_probability") >= 0.5)


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram Kneser-Ney model trained on 90% of the documents."""
    docs = read(spark, data_dir, "documents")
    model = KneserNeyModel.fit(docs.filter(~_is_held_out(10)))
    scored = docs.select(
        "doc_id", _is_held_out(10), model.score("text").alias("scores")
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    count_cols = ["scores.n_tokens", "scores.n_known"]
    score_cols = ["scores.base_score", "scores.score", "scores.perplexity"]
    return scored.select("doc_id", "held_out", *count_cols, train_tokens, *score_cols)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(
        byte_bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to seekable Zstandard files, then read them back and return their checksums."""
    docs = read(spark, data_dir, "documents")
    tokenizer = tokenizer_path("word_bpe_49k.json")
    token_store = TokenStore.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer, end_id=1, by_word=True
    )
    return token_store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum overlaps."""
    leaks = find_leaked_items("text", read(spark, data_dir, "benchmark")).alias("leaks")
    metrics = ("overlap", "question_overlap", "answer_overlap")
    max_overlaps = (
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in metrics
    )
    n_items = F.size("leaks").cast("long")
    doc_leaks = read(spark, data_dir, "documents").select("doc_id", leaks)
    return doc_leaks.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *max_overlaps,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, marking the first in each cluster as kept."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95, marking the first in each connected component as kept."""
    return cluster_duplicate_vectors(read(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the well-formed (seed) spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    counts = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SEED_RULES
    )
    digest = F.sha2(format_spans(filter_by_kind(*SEED_RULES)), 256).alias("base_sha256")
    doc_spans = find_personal_data(read(spark, data_dir, "documents"))
    return doc_spans.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, returning line counts and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read(spark, data_dir, "documents"), counts=True)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate toxic spans, using a model trained on 80% of the labels."""
    docs = read(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        derive_span_labels(
            docs, read(spark, data_dir, "labels").filter(~_is_held_out(5))
        )
    )
    tagged = docs.select("doc_id", _is_held_out(5), model.tag("text").alias("tags"))
    predicted = (F.col("tags.score") >= 0.5).cast("int").alias("predicted")
    spans = F.array_join(
        F.transform("tags.spans", lambda span: F.concat_ws(":", span.start, span.end)),
        ",",
    )
    return tagged.select(
        "doc_id", "held_out", "tags.score", predicted, spans.alias("spans")
    )
