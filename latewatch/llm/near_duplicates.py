"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF word shingles.

1. Compute each shingle's document frequency over the whole corpus and shuffle it back to its documents.
2. Sketch each document with consistent weighted sampling. Documents with a matching LSH band share a bucket.
3. Verify each bucket member against a single pivot, which is enough to connect most duplicate groups.
4. If a bucket still contains multiple groups, verify them against each other in bounded-size tiles.

Every pair that shares a bucket is either verified or already connected, without materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    ngram_hashes,
    concat_ranges,
    unique_counts,
)
from latewatch.llm.cluster import (
    with_join_hint,
    broadcast_or_salted_join,
    store,
    exclude_doc_ids,
)
from latewatch.llm.hash_shuffle import SHUFFLE_BLOCK_SCHEMA, HashShuffle, shard_bits
from latewatch.llm.texts import (
    BLOCK_BYTES,
    TokenizedBlock,
    split_into_blocks,
    select_texts,
    sanitize_text,
)
from latewatch.llm.weighted_sampling import WeightedSampler
from latewatch.operators.components import EDGE_SCHEMA, connected_components
from latewatch.operators.joins import join_lookup

SKETCH_SCHEMA = "doc_id long, text_hash long, size int, mass double, digest binary, bands array<long>, frequencies binary"
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class WeightedJaccard:
    """Weighted Jaccard similarity over a corpus of `n_documents`. Texts match at or above `threshold`.

    Texts are lowercased and split on whitespace. A shingle with term frequency tf and document frequency df
    has weight tf * (1 + log(n / df)). The logarithm is base n, so the IDF factor stays between 1 and 2 for
    any corpus size, and a text duplicated a million times still outweighs a small edit.
    """

    n_documents: int
    shingle_words: int
    threshold: float

    def shingles(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return sorted shingle hashes and counts per text. A text that is too short or empty yields one shingle."""
        words = TokenizedBlock.of(pc.utf8_lower(texts))
        ngrams = ngram_hashes(words.hashes, self.shingle_words)
        shingle_counts = []
        for start, stop in pairwise(words.bounds):
            if stop - start >= self.shingle_words:
                shingle_counts.append(
                    unique_counts(ngrams[start : stop - self.shingle_words + 1])
                )
            else:
                shingle_counts.append(
                    unique_counts(
                        ngram_hashes(
                            np.append(words.hashes[start:stop], np.uint64(1)),
                            stop - start + 1,
                        )
                    )
                )
        return shingle_counts

    def weights(self, counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Compute TF-IDF weights from term counts and document frequencies."""
        return counts * (2 - np.log(frequencies) / np.log(max(self.n_documents, 2)))

    def vectors(
        self, texts: pa.Array, frequencies: pa.Array
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's shingles and weights, given the compressed document frequencies from its sketch."""
        decompress = zstandard.ZstdDecompressor().decompress
        return [
            (
                shingles,
                self.weights(counts, np.frombuffer(decompress(compressed), np.uint64)),
            )
            for (shingles, counts), compressed in zip(
                self.shingles(texts), frequencies.to_pylist(), strict=True
            )
        ]

    def links(
        self, intersection: np.ndarray | float, total_weight: np.ndarray | float
    ) -> np.ndarray | bool:
        """Return whether two texts match, given the sum of their element-wise minimum weights and their total weight."""
        return intersection / (total_weight - intersection) >= self.threshold - 1e-12


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sampler: WeightedSampler | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in its connected component) and `kept` for each input row.

    Texts shorter than a shingle match only if they have the same words, so null, empty and blank texts
    form one cluster. Rows that share a `doc_id` are treated as one document, which can match on any of its
    texts. A row with a null `doc_id` never matches: it is kept with a null `class_id`. Empty input returns
    an empty DataFrame.
    """
    texts = (
        select_texts(docs)
        .dropna(subset="doc_id")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    n_documents, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 64)
    ).first()
    similarity = WeightedJaccard(n_documents, shingle_words, threshold)
    raw_sketches = _compute_sketches(
        texts,
        shard_bits(total_bytes or 0, BLOCK_BYTES),
        similarity,
        sampler or WeightedSampler(),
    )
    sketches = store(raw_sketches, "sketches")

    by_digest = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("rows")
    )
    with_original = broadcast_or_salted_join(
        sketches,
        store(by_digest.filter("rows > 1"), "copied-texts"),
        "digest",
        "doc_id",
        "left",
    )
    exact_edges = with_original.filter("doc_id != original").select(
        "doc_id", "original"
    )
    unique_sketches = with_original.filter("original IS NULL OR doc_id = original")

    members = _bucket_members(unique_sketches)
    candidate_ids = with_join_hint(
        store(
            members.select(
                F.explode(F.array("doc_id", "pivot")).alias("doc_id")
            ).distinct(),
            "ids",
        )
    )
    candidate_sketches = unique_sketches.join(candidate_ids, "doc_id").select(
        "doc_id", "text_hash", "bands", "frequencies"
    )
    candidates = (
        texts.join(candidate_ids, "doc_id")
        .join(candidate_sketches, ["doc_id", "text_hash"])
        .drop("text_hash")
    )
    candidates = store(candidates, "candidate-texts")

    components = connected_components(
        store(
            exact_edges.union(_find_pivot_edges(members, candidates, similarity)),
            "pivot-links",
        )
    )
    slices = _split_buckets(members, components, slice_bytes)
    if not slices.isEmpty():
        components = connected_components(
            store(
                components.union(_find_remaining_edges(slices, candidates, similarity)),
                "all-links",
            )
        )

    clusters = with_join_hint(components.withColumnRenamed("node", "doc_id"))
    clustered = select_texts(docs).join(clusters, "doc_id", "left")
    return clustered.select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster, preserving all columns.

    Rows with the same `doc_id` and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    return _drop_duplicate_rows(
        exclude_doc_ids(
            docs,
            cluster_near_duplicates(docs, threshold, shingle_words).filter("NOT kept"),
        )
    )


def _drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by `doc_id` and text. Only texts whose id occurs more than once are shuffled."""
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = store(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    hinted_ids = with_join_hint(duplicate_ids)
    row = F.struct("*")
    unique, duplicates = (
        docs.join(hinted_ids, docs["doc_id"] == hinted_ids["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    by_text = duplicates.select(
        "doc_id", sanitize_text("text").alias("text"), row.alias("row")
    ).groupBy("doc_id", "text")
    return unique.union(
        by_text.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, bits: int, similarity: WeightedJaccard, sampler: WeightedSampler
) -> DataFrame:
    """Sketch every text. Each shard emits local shingle counts and receives the global frequencies greater than 1."""
    count_shuffle = HashShuffle(bits, width=2, dtype=np.uint32, summed=False)
    frequency_shuffle = HashShuffle(bits, width=2, dtype=np.uint64, summed=False)

    def count_shingles(block: pa.Table) -> pa.Table:
        doc_shingles = [
            shingles
            for shingles, _ in similarity.shingles(block["text"].combine_chunks())
        ]
        shingles, doc_counts = unique_counts(np.concatenate(doc_shingles))
        source_shard = np.full(len(doc_counts), block["shard"][0].as_py())
        return pa.table(
            count_shuffle.deal(shingles, np.column_stack([source_shard, doc_counts]))
        )

    def sum_counts(shuffle_blocks: pa.Table) -> pa.Table:
        shingles, values = count_shuffle.gather(shuffle_blocks)
        _, shard_counts = unique_counts(shingles)
        totals = np.repeat(
            np.add.reduceat(
                values[:, 1], lengths_to_offsets(shard_counts)[:-1], dtype=np.uint64
            ),
            shard_counts,
        )
        routing_keys = values[totals > 1, 0].astype(np.uint64) << (64 - bits)
        return pa.table(
            frequency_shuffle.deal(
                routing_keys, np.column_stack([shingles, totals])[totals > 1]
            )
        )

    def sketch_shard(block: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        shared_shingles, doc_freqs = frequency_shuffle.gather(shuffle_blocks)[1].T
        order = np.argsort(shared_shingles)
        return _sketch_block(
            block, shared_shingles[order], doc_freqs[order], similarity, sampler
        )

    by_shard = texts.withColumn(
        "shard", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)
    ).groupBy("shard")
    local_counts = count_shuffle.routed(
        by_shard.applyInArrow(count_shingles, SHUFFLE_BLOCK_SCHEMA)
    )
    global_counts = frequency_shuffle.routed(
        local_counts.groupBy("shard").applyInArrow(sum_counts, SHUFFLE_BLOCK_SCHEMA)
    )
    return by_shard.cogroup(global_counts.groupBy("shard")).applyInArrow(
        sketch_shard, SKETCH_SCHEMA
    )


def _sketch_block(
    block: pa.Table,
    shared_shingles: np.ndarray,
    doc_freqs: np.ndarray,
    similarity: WeightedJaccard,
    sampler: WeightedSampler,
) -> pa.Table:
    freqs_with_default = np.append(doc_freqs, np.uint64(1))
    compress = zstandard.ZstdCompressor(level=1).compress
    weight_sums = []
    digests = []
    samples = []
    compressed_freqs = []
    for shingles, counts in similarity.shingles(block["text"].combine_chunks()):
        frequencies = freqs_with_default[find_sorted(shared_shingles, shingles)]
        weights = similarity.weights(counts, frequencies)
        weight_sums.append(weights.sum())
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes() + counts.tobytes()))
        samples.append(sampler.samples(shingles, weights))
        compressed_freqs.append(compress(frequencies.tobytes()))
    metadata = {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "size": pc.binary_length(block["text"]),
    }
    bands = list(sampler.band_keys(np.array(samples)))
    return pa.table(
        metadata
        | {
            "mass": weight_sums,
            "digest": digests,
            "bands": bands,
            "frequencies": compressed_freqs,
        }
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the non-pivot members of each bucket. The pivot is the lowest-weight text, since edits add rare shingles."""
    bucketed = sketches.select(
        "doc_id", "size", "mass", F.posexplode("bands").alias("band", "bucket")
    )
    pivot_id = F.min_by("doc_id", F.struct("mass", "doc_id"))
    buckets = bucketed.groupBy("bucket").agg(
        F.count("*").alias("members"), pivot_id.alias("pivot")
    )
    shared = store(buckets.filter("members > 1"), "shared-buckets")
    return store(
        broadcast_or_salted_join(bucketed, shared, "bucket", "doc_id")
        .filter("doc_id != pivot")
        .drop("mass"),
        "bucket-members",
    )


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: WeightedJaccard
) -> DataFrame:
    """Return an edge for each member-pivot pair that meets the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in (batch[block] for block in split_into_blocks(batch["text"])):
                member_vectors = similarity.vectors(pairs["text"], pairs["frequencies"])
                pivot_vectors = similarity.vectors(
                    pairs["pivot_text"], pairs["pivot_frequencies"]
                )
                is_match = []
                for (shingles, weights), (pivot_shingles, pivot_weights) in zip(
                    member_vectors, pivot_vectors, strict=True
                ):
                    min_weights = np.minimum(
                        weights,
                        np.append(pivot_weights, 0)[
                            find_sorted(pivot_shingles, shingles)
                        ],
                    )
                    is_match.append(
                        similarity.links(
                            min_weights.sum(), weights.sum() + pivot_weights.sum()
                        )
                    )
                yield pairs.select(["doc_id", "pivot"]).filter(is_match).rename_columns(
                    ["node", "root"]
                )

    pivots = candidates.select("doc_id", "text", "frequencies").toDF(
        "pivot", "pivot_text", "pivot_frequencies"
    )
    pairs = join_lookup(
        members.select("doc_id", "pivot").distinct(),
        pivots,
        ["pivot"],
        "doc_id",
        how="inner",
    )
    return pairs.join(candidates.drop("bands"), "doc_id").mapInArrow(
        verify_pairs, EDGE_SCHEMA
    )


def _split_buckets(
    members: DataFrame, components: DataFrame, slice_bytes: int
) -> DataFrame:
    """Hash-partition the members of buckets that still contain multiple groups into bounded-size slices.

    Members outside the pivot's group go to slices numbered below `outer_slices`; the others go to the remaining slices.
    """
    grouped = (
        broadcast_or_salted_join(
            members.filter("members > 2"),
            components.toDF("pivot", "pivot_root"),
            "pivot",
            "doc_id",
            "left",
        )
        .join(with_join_hint(components.toDF("doc_id", "root")), "doc_id", "left")
        .withColumn("group", F.coalesce("root", "doc_id"))
        .withColumn("outside", F.col("group") != F.coalesce("pivot_root", "pivot"))
    )
    grouped = store(
        grouped.select("bucket", "band", "doc_id", "size", "group", "outside"),
        "grouped-members",
    )
    row_bytes = F.col("size") + 64
    is_outside = F.col("outside")
    buckets = grouped.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed"),
        F.ceil(F.sum(F.when(is_outside, row_bytes).otherwise(0)) / slice_bytes).alias(
            "outer_slices"
        ),
        F.ceil(F.sum(F.when(is_outside, 0).otherwise(row_bytes)) / slice_bytes).alias(
            "inner_slices"
        ),
    )
    mixed = broadcast_or_salted_join(
        grouped, store(buckets.filter("mixed"), "mixed-buckets"), "bucket", "doc_id"
    )
    outer_slice = F.pmod(F.xxhash64("doc_id"), "outer_slices")
    inner_slice = F.pmod(F.xxhash64("doc_id"), "inner_slices")
    return store(
        mixed.withColumn(
            "slice",
            F.when(is_outside, outer_slice).otherwise(
                inner_slice + F.col("outer_slices")
            ),
        ),
        "slices",
    )


def _find_remaining_edges(
    slices: DataFrame, candidates: DataFrame, similarity: WeightedJaccard
) -> DataFrame:
    """Find edges between the groups in each bucket. Two slices of the pivot's group never need to be compared."""
    n_partners = F.col("outer_slices") + F.when(
        F.col("outside"), F.col("inner_slices")
    ).otherwise(0)
    replicated = slices.join(candidates, "doc_id").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    )
    return tiles.groupBy("bucket", "band", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), EDGE_SCHEMA
    )


def _find_tile_edges(tile: pa.Table, similarity: WeightedJaccard) -> pa.Table:
    """Find edges between the groups in two slices of a bucket. A pair is verified only in its first matching band."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    groups = tile["group"].to_numpy().copy()
    slices = tile["slice"].to_numpy()
    earlier_bands = (
        pc.list_flatten(tile["bands"]).to_numpy().reshape(len(groups), -1)[:, :band]
    )
    vectors = similarity.vectors(
        tile["text"].combine_chunks(), tile["frequencies"].combine_chunks()
    )
    vocabulary, columns = np.unique(
        np.concatenate([shingles for shingles, _ in vectors]), return_inverse=True
    )
    weights = np.concatenate([values for _, values in vectors])
    lengths = np.array([len(values) for _, values in vectors])
    offsets = lengths_to_offsets(lengths)
    weight_sums = np.add.reduceat(weights, offsets[:-1])
    dense = np.zeros(len(vocabulary))
    pending = slices == high
    edges = []
    for member in np.flatnonzero(slices == low):
        pending[member] = False
        others = np.flatnonzero(pending & (groups != groups[member]))
        others = others[(earlier_bands[others] != earlier_bands[member]).all(axis=1)]
        if not len(others):
            continue
        member_idx = slice(offsets[member], offsets[member + 1])
        other_idx = concat_ranges(offsets[others], lengths[others])
        dense[columns[member_idx]] = weights[member_idx]
        intersection = np.add.reduceat(
            np.minimum(dense[columns[other_idx]], weights[other_idx]),
            lengths_to_offsets(lengths[others])[:-1],
        )
        dense[columns[member_idx]] = 0
        for group in np.unique(
            groups[
                others[
                    similarity.links(
                        intersection, weight_sums[others] + weight_sums[member]
                    )
                ]
            ]
        ):
            edges.append((group, groups[member]))
            groups[groups == group] = groups[member]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])
