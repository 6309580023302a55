"""Tokenize a corpus into compressed files that support random access by document.

Tasks write uniquely named files (see `seekable`). A file becomes visible only once it is listed in the
manifest, which is committed last, so task retries and aborted jobs never expose partial output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from latewatch.llm import seekable, shared_files
from latewatch.llm.arrays import lengths_to_offsets, concat_ranges
from latewatch.llm.cluster import store
from latewatch.llm.texts import BLOCK_BYTES, split_into_blocks, select_texts
from latewatch.sources.shipping import ship_library
from latewatch.sources.store import StoredTable

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 500
FILE_BYTES = 1 << 30

MANIFEST_SCHEMA = "file string, part long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files. The `manifest` has one row per file, with its global token offset in `start`."""

    folder: str
    id_bytes: int
    manifest: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        by_word: bool = False,
        level: int = 3,
        file_bytes: int = FILE_BYTES,
    ) -> TokenStore:
        """Tokenize each text without truncation, append `end_id`, and write the token ids sorted by `doc_id`.

        `tokenizer_path` is a local JSON file for the `tokenizers` library. Set `by_word` if the tokenizer
        discards whitespace, so that each distinct word is encoded only once. Files roll over after the document
        that brings their uncompressed size to `file_bytes`. Writing to the same folder replaces its visible data.

        Null and empty texts are stored as just `end_id`. Rows with a duplicate `doc_id` are all stored, sorted
        by text. Rows with a null `doc_id` cannot be looked up and are dropped.
        """
        spark = docs.sparkSession
        folder = shared_files.qualify_path(spark, folder)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        id_dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )

        def encode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            encoder = _get_encoder(definition, by_word)
            end_bytes = np.array([end_id], id_dtype).tobytes()
            for batch in batches:
                for block in split_into_blocks(batch["text"]):
                    ids, offsets = encoder.encode(batch["text"][block])
                    payloads = (
                        ids[start:stop].astype(id_dtype).tobytes() + end_bytes
                        for start, stop in pairwise(offsets)
                    )
                    yield from zip(
                        batch["doc_id"][block].to_pylist(), payloads, strict=True
                    )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = encode_documents(batches)
            for part, first_doc in enumerate(documents):
                file_name = f"{uuid.uuid4().hex}.zst"
                with shared_files.create(f"{folder}/frames/{file_name}") as stream:
                    doc_ids, size = seekable.write(
                        stream,
                        _take_up_to_bytes(file_bytes, chain([first_doc], documents)),
                        level,
                    )
                entry = {
                    "file": file_name,
                    "part": part,
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                }
                counts = {"n_docs": len(doc_ids), "n_tokens": size // id_dtype.itemsize}
                yield pa.RecordBatch.from_pylist([entry | counts])

        partitioned_df = (
            select_texts(docs).dropna(subset="doc_id").repartitionByRange("doc_id")
        )
        files_df = store(
            partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_files, MANIFEST_SCHEMA
            ),
            "token-files",
        )
        cumulative_tokens = F.sum("n_tokens").over(
            Window.orderBy("first_doc_id", "part")
        )
        manifest_df = files_df.withColumn(
            "start", cumulative_tokens - F.col("n_tokens")
        ).drop("part")
        StoredTable(spark, f"{folder}/manifest").write(
            manifest_df, id_bytes=id_dtype.itemsize
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open the latest committed version of the store in `folder`."""
        ship_library(spark)
        manifest_table = StoredTable(spark, f"{folder}/manifest")
        return cls(
            shared_files.qualify_path(spark, folder),
            manifest_table.latest().notes["id_bytes"],
            manifest_table.read(),
        )

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all documents, or only the frames of those whose `doc_id` is in `doc_ids_df`.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens`, and `token_ids` as
        little-endian unsigned 32-bit integers. Unknown, null and duplicate ids in `doc_ids_df` are ignored.
        A corrupt frame raises `CorruptTokenFile`.
        """
        folder = self.folder
        id_dtype = np.dtype(f"<u{self.id_bytes}")

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    path = f"{folder}/frames/{entry['file']}"
                    yield from _read_file(
                        path, id_dtype, entry["start"], entry.get("wanted")
                    )

        requests_df = (
            self.manifest if doc_ids_df is None else self._requests(doc_ids_df)
        )
        return requests_df.repartition(max(self.manifest.count(), 1)).mapInArrow(
            read_files, DOCUMENT_SCHEMA
        )

    def _requests(self, doc_ids_df: DataFrame) -> DataFrame:
        """Prune the manifest by `doc_id` range, listing the requested ids that each remaining file may contain."""
        file_ranges = (
            self.manifest.select("first_doc_id", "last_doc_id", "start")
            .toArrow()
            .sort_by("start")
        )
        first_ids, last_ids, starts = (
            column.to_numpy() for column in file_ranges.columns
        )

        def assign_to_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                first_file_idx = np.searchsorted(last_ids, doc_ids)
                n_files = np.searchsorted(first_ids, doc_ids, "right") - first_file_idx
                pairs = pa.table(
                    {
                        "start": starts[concat_ranges(first_file_idx, n_files)],
                        "doc_id": np.repeat(doc_ids, n_files),
                    }
                )
                ids_by_file = pairs.group_by("start").aggregate([("doc_id", "list")])
                yield from ids_by_file.rename_columns(["start", "wanted"]).to_batches()

        distinct_ids_df = (
            doc_ids_df.select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .orderBy("doc_id")
        )
        return distinct_ids_df.mapInArrow(
            assign_to_files, "start long, wanted array<long>"
        ).join(self.manifest, "start")


def _take_up_to_bytes(
    size: int, documents: Iterator[tuple[int, bytes]]
) -> Iterator[tuple[int, bytes]]:
    for document in documents:
        yield document
        if (size := size - len(document[1])) <= 0:
            return


def _read_file(
    path: str, id_dtype: np.dtype, start: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    with shared_files.open_file(path) as file:
        reader = seekable.SeekableReader(file)
        frames = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
        )
        token_offsets = reader.content_bounds // id_dtype.itemsize
        for chunk in np.split(
            frames,
            np.flatnonzero(np.diff(reader.content_bounds[frames] // BLOCK_BYTES)) + 1,
        ):
            token_ids = [
                np.frombuffer(reader.read(frame), id_dtype).astype("<u4").tobytes()
                for frame in chunk
            ]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[chunk],
                    "start": start + token_offsets[chunk],
                    "n_tokens": token_offsets[chunk + 1] - token_offsets[chunk],
                    "token_ids": pa.array(token_ids, pa.binary()),
                }
            )


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        # Encode one text per call so the tokenizer does not use more cores than the task was allocated.
        encode = self.tokenizer.encode_batch_fast
        encoded = [
            np.array(encode([text.as_py()], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )


class _WordEncoder:
    """Splits on ASCII whitespace and encodes each word separately, caching the first million distinct words."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so a newline token can delimit each word's token ids.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.separator = tokenizer.token_to_id("\n")
        self.whole = _TextEncoder(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = pc.dictionary_encode(word_lists.flatten())
        cache_to_dict = (
            pc.index_in(self.words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[cache_to_dict[cache_to_dict >= 0]] = np.flatnonzero(
            cache_to_dict >= 0
        )
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        new_ids, new_ends = self._encode_words(new_words.to_pylist())
        ids = np.concatenate([self.ids, new_ids])
        offsets = np.concatenate([self.bounds, len(self.ids) + new_ends])
        if len(self.words) < REMEMBERED_WORDS and len(self.ids) < 8 * REMEMBERED_WORDS:
            self.words, self.ids, self.bounds = (
                pa.concat_arrays([self.words, new_words]),
                ids,
                offsets,
            )

        dict_indices = dict_array.indices.to_numpy()
        starts = offsets[cache_indices][dict_indices]
        lengths = (offsets[cache_indices + 1] - offsets[cache_indices])[dict_indices]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()],
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks = [
            "\n".join(words[i : i + WORDS_PER_CALL]) + "\n"
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        ids, _ = self.whole.encode(pa.array(chunks, pa.string()))
        separator_indices = np.flatnonzero(ids == self.separator)
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(separator_indices)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> _TextEncoder | _WordEncoder:
    """Return an encoder, cached per worker so that it is reused across tasks."""
    return (_WordEncoder if by_word else _TextEncoder)(Tokenizer.from_str(definition))
