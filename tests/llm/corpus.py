"""Helpers for building small test corpora. All texts, names and numbers in this package's tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "One",
    "İstanbul ÉCOLE école e\u0301cole ΟΔΟΣ ß",
    "no\xa0break\u2028line\x85next\x1cfile \0 \ufeff",
    "😀 日本語のテキスト 👩\u200d👩\u200d👧 it's they'll  \n\n  x ",
    "a" * 5001,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "key",
    "root",
    "shard",
    "text_hash",
    "numbers",
    "spans",
    "grade",
    "toxic",
    "odd.name",
)


def make_documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns likely to cause name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(
        row[2:] == tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
        for row in df.collect()
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bdfgklmnrt"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(r))
        for r in ranks
    )


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table.column(0).to_pylist(), table[column].to_pylist(), strict=True)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}
