"""Versioned job outputs with atomic commits.

Each write goes to a new numbered folder (`v000001`, `v000002`, ...) and becomes visible once its
`_commit.json` exists. A rerun therefore replaces an output atomically, an interrupted run leaves the
previous version in place, and nothing is ever deleted. Concurrent writers to one output are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.session import (
    estimate_size_bytes,
    estimate_input_bytes,
    create_local_dataframe,
)
from latewatch.sources import files
from latewatch.sources.scratch import materialize_unless_scan

COMMIT_FILE = "_commit.json"

# Compact change sets at this count, and rewrite the base snapshot if they reach this fraction of its size.
MAX_CHANGE_SETS = 16
FULL_COPY_SHARE = 0.25

# Approximate maximum bucket size for an indexed table.
PART_BYTES = 32 << 20
BUCKET_COLUMN = "key_part"

# CSV options that preserve quotes, line breaks, leading and trailing whitespace, and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Version:
    """A committed version folder and its commit metadata (`notes`)."""

    name: str
    path: str
    notes: dict[str, Any]


class VersionedOutput:
    """An output stored as a sequence of numbered versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last_written = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_name() is not None

    def latest(self) -> Version:
        """Return the latest committed version."""
        name = self._latest_name()
        if name is None:
            raise FileNotFoundError(f"nothing complete is stored in {self.folder}")
        return self._version(name)

    def note(self, name: str) -> Any:
        """Return a value from the latest commit's metadata, or None if the key or version does not exist."""
        latest_name = self._latest_name()
        return latest_name and self._version(latest_name).notes.get(name)

    def in_use(self) -> list[Version]:
        """Return the latest version and those it depends on, newest first. All others are safe to delete."""
        latest = self.latest()
        return [latest, *map(self._version, latest.notes.get("builds_on", []))]

    @contextmanager
    def new_version(self, **notes: Any) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        version_number = max(self._names_by_number(), default=0) + 1
        path = f"{self.folder}/v{version_number:06d}"
        yield path
        files.write_json(self.spark, f"{path}/{COMMIT_FILE}", notes)
        self._last_written = version_number

    def _names_by_number(self) -> dict[int, str]:
        """Map version numbers to candidate folders, skipping the listing if this writer's last commit is still the latest."""
        last_written_name, next_name = (
            f"v{self._last_written + offset:06d}" for offset in (0, 1)
        )
        is_committed = self._last_written and files.exists(
            self.spark, f"{self.folder}/{last_written_name}/{COMMIT_FILE}"
        )
        if is_committed and not files.exists(self.spark, f"{self.folder}/{next_name}"):
            return {self._last_written: last_written_name}
        names = files.list_names(self.spark, self.folder)
        return {
            int(name[1:]): name for name in names if re.fullmatch(r"v[0-9]{6,}", name)
        }

    def _latest_name(self) -> str | None:
        for _, name in sorted(self._names_by_number().items(), reverse=True):
            if files.exists(self.spark, f"{self.folder}/{name}/{COMMIT_FILE}"):
                return name
        return None

    def _version(self, name: str) -> Version:
        path = f"{self.folder}/{name}"
        return Version(name, path, files.read_json(self.spark, f"{path}/{COMMIT_FILE}"))


class StoredDocument(VersionedOutput):
    """A versioned output consisting of a single JSON file."""

    def __init__(self, spark: SparkSession, folder: str, file_name: str):
        super().__init__(spark, folder)
        self.file_name = file_name

    def write(self, document: Any, **notes: Any) -> None:
        """Replace the document."""
        with self.new_version(**notes) as path:
            files.write_json(self.spark, f"{path}/{self.file_name}", document)

    def read(self) -> Any:
        """Return the current document."""
        return files.read_json(self.spark, f"{self.latest().path}/{self.file_name}")


class StoredTable(VersionedOutput):
    """A versioned merge-on-read table: a base snapshot plus the change sets upserted since.

    If `schema` is given, a table that was never written reads as empty instead of failing. `indexed_by`
    hash-buckets and sorts the table by a column, so key lookups read only the matching buckets.
    `partitioned_by` enables partition pruning for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        indexed_by: str | None = None,
        partitioned_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self.indexed_by = indexed_by
        self.partitioned_by = list(partitioned_by)

    def write(
        self, rows: DataFrame, file_format: str = "parquet", **notes: Any
    ) -> None:
        """Replace the table."""
        layout = {"format": file_format, "schema": rows.schema.jsonValue()}
        partition_columns = self.partitioned_by
        if self.indexed_by and estimate_input_bytes(rows) > PART_BYTES:
            rows = materialize_unless_scan(rows, "rows-to-index")
            num_buckets = 1 << math.ceil(
                math.log2(max(estimate_size_bytes(rows) / PART_BYTES, 1))
            )
            layout = layout | {"index": self.indexed_by, "parts": num_buckets}
            partition_columns = [BUCKET_COLUMN, *partition_columns]
            rows = rows.withColumn(
                BUCKET_COLUMN, _compute_bucket(self.indexed_by, num_buckets)
            ).repartition(num_buckets, BUCKET_COLUMN)
            rows = rows.sortWithinPartitions(*partition_columns, self.indexed_by)
        options = CSV_OPTIONS if file_format == "csv" else {}
        with self.new_version(**layout, **notes) as path:
            rows.write.save(
                path, format=file_format, partitionBy=partition_columns, **options
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Atomically upsert `rows` and delete the `removed` keys. Keys must be unique across both inputs.

        Only the changes are written. Once `MAX_CHANGE_SETS` change sets accumulate they are compacted into one,
        or into a new base snapshot if they have reached `FULL_COPY_SHARE` of the current snapshot's size.
        """
        if not self.exists():
            self.write(rows, **notes)
            return
        changes_df = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        *prior_change_sets, base_version = active_versions = self.in_use()
        self.write(
            changes_df,
            keys=list(keys),
            builds_on=[version.name for version in active_versions],
            **notes,
        )
        if len(prior_change_sets) + 1 < MAX_CHANGE_SETS:
            return
        compacted_df = _get_latest_changes(self._stack(self.in_use()[:-1]), keys)
        if estimate_size_bytes(compacted_df) < FULL_COPY_SHARE * estimate_size_bytes(
            self._scan(base_version)
        ):
            self.write(
                compacted_df, keys=list(keys), builds_on=[base_version.name], **notes
            )
        else:
            self.write(self.read(), **notes)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `only`."""
        if self.schema is not None and not self.exists():
            return create_local_dataframe(self.spark, [], self.schema)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if only is None
                else rows.join(only, only.columns, "left_semi").select(rows.columns)
            )

        *change_sets, base_version = active_versions = self.in_use()
        buckets = (
            None if only is None else _find_matching_buckets(only, active_versions)
        )
        base_df = filter_by_keys(self._scan(base_version, buckets))
        if not change_sets:
            return base_df
        keys = change_sets[0].notes["keys"]
        changes_df = filter_by_keys(self._stack(change_sets, buckets))
        changed_keys_df = changes_df.select(
            *[F.col(key).alias(f"_{key}") for key in keys]
        )
        unchanged_df = base_df.join(
            changed_keys_df,
            [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys],
            "left_anti",
        )
        return unchanged_df.unionByName(
            _get_latest_changes(changes_df, keys)
            .filter("NOT _removed")
            .select(base_df.columns)
        )

    def _stack(
        self, change_sets: Sequence[Version], parts: list[int] | None = None
    ) -> DataFrame:
        change_dfs = [
            self._scan(version, parts).withColumn("_age", F.lit(age))
            for age, version in enumerate(change_sets)
        ]
        return reduce(DataFrame.unionByName, change_dfs)

    def _scan(self, version: Version, parts: list[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        paths = [version.path]
        if parts is not None and "parts" in version.notes:
            bucket_folders = {
                f"{BUCKET_COLUMN}={bucket % version.notes['parts']}" for bucket in parts
            }
            paths = [
                f"{version.path}/{name}"
                for name in files.list_names(self.spark, version.path)
                if name in bucket_folders
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", version.path)
        if version.notes["format"] == "csv":
            # Use a nullValue that matches no data, so an unquoted empty field reads as null and "" as an empty string.
            reader = reader.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
        return reader.load(paths, format=version.notes["format"]).select(schema.names)


def _compute_bucket(column: str, parts: int) -> Column:
    """Hash a column into `parts` buckets. Counts are powers of two, so a bucket ID maps to any smaller count by modulo."""
    return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(parts))


def _find_matching_buckets(
    keys: DataFrame, versions: Sequence[Version]
) -> list[int] | None:
    """Return the keys' bucket IDs in the version with the most buckets, or None if no index applies."""
    finest_layout = max(
        versions, key=lambda version: version.notes.get("parts", 0)
    ).notes
    if finest_layout.get("index") not in keys.columns:
        return None
    return [
        bucket
        for (bucket,) in keys.select(
            _compute_bucket(finest_layout["index"], finest_layout["parts"])
        )
        .distinct()
        .collect()
    ]


def _get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Assumes keys are unique within each change set."""
    ranked_df = changes_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    )
    return ranked_df.filter("_rank = 1").drop("_rank", "_age")
