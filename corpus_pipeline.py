"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, then tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Results are written to Parquet between stages, so executor loss never recomputes a completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import byte_bpe
from latewatch.llm.cluster import store
from latewatch.llm.decontamination import decontaminate
from latewatch.llm.line_dedup import drop_repeated_lines
from latewatch.llm.near_duplicates import drop_near_duplicates
from latewatch.llm.quality import QualityModel
from latewatch.llm.queries import MIN_QUALITY_GRADE, read, tokenizer_path
from latewatch.session import build_session
from latewatch.sources.store import StoredTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a model trained on the quality labels; keep all documents if there are no labels.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    return QualityModel.fit(docs, read(spark, sf_dir, "labels")).select(
        docs, MIN_QUALITY_GRADE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and recompute `n_chars`.

    Rows are kept even if all their lines are removed. Null text stays null and has a null length.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, and all rows with a null `doc_id` are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and byte-level BPE `token_ids` per row. Null and empty texts produce no tokens."""
    return byte_bpe.encode(
        docs, byte_bpe.Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns pass through, and empty input yields empty output."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the tokenized documents."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder to write")
    options = parser.parse_args()
    spark = build_session()
    StoredTable(spark, options.output).write(run(spark, options.input))


if __name__ == "__main__":
    main()
