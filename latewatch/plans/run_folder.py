"""Directory layout of a training run's artifacts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from latewatch.sources.store import VersionedOutput, StoredDocument, StoredTable


class RunFolder:
    """The artifacts of a training run, read by the reporting and scoring jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.feature_table = StoredTable(
            spark, f"{folder}/feature_table", partitioned_by=["month"]
        )
        self.leaderboard = self.table("leaderboard")
        self.leaderboard_records = StoredDocument(
            spark, f"{folder}/leaderboard_json", "leaderboard.json"
        )
        self.importance = self.table("importance")
        self.model_bundle = VersionedOutput(spark, f"{folder}/model_bundle")
        self.metadata = StoredDocument(spark, f"{folder}/metadata", "metadata.json")

    def table(self, name: str) -> StoredTable:
        """Return a table by its path within the run, such as 'reports/weekday' or 'support/zip_lookup'."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def readiness(self) -> dict[str, bool]:
        """Return whether each artifact required for scoring and reporting is complete and from the current build."""
        required = {
            "feature_table": self.feature_table,
            "leaderboard": self.leaderboard,
            "importance": self.importance,
            "model_bundle": self.model_bundle,
        }
        return {name: self._is_current(artifact) for name, artifact in required.items()}

    def read_metadata(self) -> dict[str, Any]:
        """Return the run metadata, or an empty dict if it is missing or stale."""
        return self.metadata.read() if self._is_current(self.metadata) else {}

    def _is_current(self, artifact: VersionedOutput) -> bool:
        """Check that the artifact exists and its recorded `build` matches the current feature table's."""
        return artifact.exists() and artifact.note("build") == self.feature_table.note(
            "build"
        )
