"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents by its marginals.

The tagger is trained on span-annotated texts. If only document-level labels are available, `derive_span_labels`
infers spans from the words that distinguish toxic documents. Tokens are lowercased alphanumeric runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_row_indices,
    unique_counts,
)
from latewatch.llm.chain_crf import fit_crf, forward_backward
from latewatch.llm.cluster import with_join_hint, broadcast_or_salted_join, store
from latewatch.llm.fitting import collect_bounded_sample
from latewatch.llm.texts import (
    TokenizedBlock,
    split_into_blocks,
    hash_spans,
    map_text_blocks,
    make_struct_array,
    select_texts,
    sanitize_text,
)
from latewatch.sources import files

FEATURE_BITS = 19
STEM_BYTES = 5

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF with `weights` for hashed token features and a `coupling` weight that favors adjacent toxic tokens."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_documents: int = 4000,
        max_bytes: int = 8 << 20,
        penalty: float = 0.1,
    ) -> ToxicityModel:
        """Train on `doc_id`, `text` and toxic `spans` (`start` and exclusive `end`, in code points).

        A token is toxic if it overlaps a span. Training uses a deterministic sample of untruncated texts, capped
        at `max_documents` and `max_bytes`, with half of each budget reserved for texts with spans. Null spans are
        treated as empty. If the sample has no toxic tokens, the model scores every text 0, to 20 decimal places.
        """
        training_df = labeled_df.select(
            "doc_id", sanitize_text("text").alias("text"), "spans"
        )
        has_spans = F.coalesce(F.size("spans") > 0, F.lit(False))
        strata = training_df.filter(has_spans), training_df.filter(~has_spans)
        sample = pa.concat_tables(
            collect_bounded_sample(stratum, max_documents // 2, max_bytes // 2)
            for stratum in strata
        )
        tokens = TokenizedBlock.plain(sample["text"].combine_chunks())
        tags = _spans_to_tags(tokens, sample["spans"].to_pylist())
        if not tags.any():
            return cls(np.full(1 << FEATURE_BITS, -10.0), 0.0)
        return cls(
            *fit_crf(
                _extract_features(tokens),
                tags,
                tokens.bounds,
                1 << FEATURE_BITS,
                penalty,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        files.write_json(
            spark, path, {"weights": self.weights.tolist(), "coupling": self.coupling}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model from a JSON file."""
        params = files.read_json(spark, path)
        return cls(np.array(params["weights"]), params["coupling"])

    def tag(self, text: Column | str, min_probability: float = 0.5) -> Column:
        """Return a struct column with each text's `score`, `expected_toxic_tokens` and toxic `spans`.

        The score is the maximum token marginal, so it does not grow with the length of a clean text. Spans are
        runs of tokens with a marginal of at least `min_probability`. Null, empty and tokenless texts score 0.
        """

        def tag_block(texts: pa.Array) -> pa.StructArray:
            tokens = TokenizedBlock.plain(texts)
            emissions = sum(
                self.weights[feature_indices]
                for feature_indices in _extract_features(tokens)
            )
            marginals = forward_backward(
                emissions, self.coupling, tokens.bounds
            ).marginals
            text_indices = offsets_to_row_indices(tokens.bounds)
            scores = np.zeros(len(texts))
            np.maximum.at(scores, text_indices, marginals)
            expected_counts = np.bincount(text_indices, marginals, len(texts)).astype(
                float
            )
            spans = _tags_to_spans(tokens, marginals >= min_probability)
            return make_struct_array(
                score=scores, expected_toxic_tokens=expected_counts, spans=spans
            )

        return map_text_blocks(
            text,
            tag_block,
            f"score double, expected_toxic_tokens double, spans {SPANS_SCHEMA}",
        )


def derive_span_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    min_texts: int = 3,
    min_precision: float = 0.9,
) -> DataFrame:
    """Derive training rows of `doc_id`, `text` and toxic `spans` from document labels (1 toxic, 0 clean).

    A word is a candidate if it occurs in at least `min_texts` toxic texts and at least `min_precision` of the
    labeled texts containing it are toxic. Its evidence is the log-likelihood ratio against the base toxic rate.
    In each toxic text, only candidates with at least half that text's maximum evidence are tagged, which filters
    out rare words that merely co-occur with an insult.

    Identical texts are deduplicated and count as toxic if any copy is. Null or invalid labels and labels for
    unknown documents are ignored. No spans are produced unless both classes are present.
    """
    label = F.col(label_column).cast("int")
    valid_labels_df = labels.filter(label.isin(0, 1)).select(
        F.col("doc_id").cast("long"), label.alias("toxic")
    )
    joined_df = select_texts(docs).join(with_join_hint(valid_labels_df), "doc_id")
    deduplicated_df = joined_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    labeled_df = store(deduplicated_df, "labelled-texts")
    toxic_rate = labeled_df.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return labeled_df.select(
            "doc_id", "text", F.array().cast(SPANS_SCHEMA).alias("spans")
        )

    word = F.explode(
        map_text_blocks("text", _distinct_word_hashes, "array<long>")
    ).alias("word")
    word_counts_df = (
        labeled_df.select("toxic", word)
        .groupBy("word")
        .agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    )
    n_toxic = F.col("hits")
    n_clean = F.col("n") - F.col("hits")
    evidence = n_toxic * (F.log(n_toxic / F.col("n")) - math.log(toxic_rate))
    evidence += F.when(
        n_clean > 0, n_clean * (F.log(n_clean / F.col("n")) - math.log1p(-toxic_rate))
    ).otherwise(0)
    candidates_df = word_counts_df.filter(
        (n_toxic >= min_texts)
        & (n_toxic >= max(min_precision, toxic_rate) * F.col("n"))
    )
    candidates_df = store(
        candidates_df.select("word", evidence.alias("evidence")), "suspect-words"
    )

    toxic_df = labeled_df.filter("toxic = 1")
    doc_candidates = broadcast_or_salted_join(
        toxic_df.select("doc_id", word), candidates_df, "word", "doc_id"
    ).groupBy("doc_id")
    doc_candidates = doc_candidates.agg(
        F.collect_list(F.struct("word", "evidence")).alias("held"),
        F.max("evidence").alias("strongest"),
    )
    toxic_words = F.filter(
        "held", lambda candidate: 2 * candidate.evidence >= F.col("strongest")
    )["word"].alias("blamed")
    matched_df = toxic_df.join(doc_candidates.select("doc_id", toxic_words), "doc_id")
    spans_df = matched_df.mapInArrow(
        _label_batches, f"doc_id long, text string, spans {SPANS_SCHEMA}"
    )
    return store(spans_df, "marked-texts").union(
        labeled_df.filter("toxic = 0").select("doc_id", "text", F.array())
    )


def _distinct_word_hashes(texts: pa.Array) -> pa.ListArray:
    tokens = TokenizedBlock.plain(texts)
    distinct_hashes = [
        unique_counts(tokens.in_text(text_idx))[0] for text_idx in range(len(texts))
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, distinct_hashes))),
        np.concatenate(distinct_hashes).view(np.int64),
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[block] for block in split_into_blocks(batch["text"])):
            tokens = TokenizedBlock.plain(rows["text"])
            tags = [
                np.isin(tokens.in_text(i).view(np.int64), toxic_words)
                for i, toxic_words in enumerate(rows["blamed"].to_pylist())
            ]
            yield rows.select(["doc_id", "text"]).append_column(
                "spans", _tags_to_spans(tokens, np.concatenate(tags))
            )


def _extract_features(tokens: TokenizedBlock) -> np.ndarray:
    """Return hashed feature indices for each token: bias, word, stem, previous word and next word."""
    first_indices, last_indices = (
        offsets[np.diff(tokens.bounds) > 0]
        for offsets in (tokens.bounds[:-1], tokens.bounds[1:] - 1)
    )
    prev_hashes = np.roll(tokens.hashes, 1)
    next_hashes = np.roll(tokens.hashes, -1)
    prev_hashes[first_indices] = next_hashes[last_indices] = 0
    stems = hash_spans(
        tokens.data, tokens.starts, np.minimum(tokens.ends - tokens.starts, STEM_BYTES)
    )
    # Hash each word into two buckets so a clean word that collides with an insult gets only part of its weight.
    features = [
        np.zeros_like(stems),
        tokens.hashes,
        tokens.hashes,
        stems,
        prev_hashes,
        next_hashes,
    ]
    return np.array(
        [
            combine_hashes(hashes, feature_id) >> (64 - FEATURE_BITS)
            for feature_id, hashes in enumerate(features)
        ],
        np.int32,
    )


def _spans_to_tags(
    tokens: TokenizedBlock, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span."""
    starts = tokens.character_offsets(tokens.starts)
    ends = tokens.character_offsets(tokens.ends)
    tags = np.zeros(len(starts), bool)
    for text_idx, spans in enumerate(spans_by_text):
        text_slice = slice(tokens.bounds[text_idx], tokens.bounds[text_idx + 1])
        for span in spans or []:
            if span and None not in (span["start"], span["end"]):
                tags[text_slice][
                    ends[text_slice]
                    .searchsorted(span["start"], "right") : starts[text_slice]
                    .searchsorted(span["end"])
                ] = True
    return tags


def _tags_to_spans(tokens: TokenizedBlock, tags: np.ndarray) -> pa.ListArray:
    """Merge consecutive tagged tokens in each text into spans with code point offsets."""
    continues_span = np.r_[False, tags[:-1] & tags[1:], False][: len(tags) + 1]
    continues_span[tokens.bounds] = False
    first_indices = np.flatnonzero(tags & ~continues_span[:-1])
    last_indices = np.flatnonzero(tags & ~continues_span[1:])
    spans = make_struct_array(
        start=tokens.character_offsets(tokens.starts[first_indices]),
        end=tokens.character_offsets(tokens.ends[last_indices]),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, tokens.bounds), spans
    )
