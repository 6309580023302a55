"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Materializing truncates lineage, survives executor loss, gives every reader identical values and
provides the optimizer with accurate size statistics. All scratch data is written to a per-process
folder that is deleted on exit.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latewatch.session import is_scan_only
from latewatch.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_managed_folders: dict[str, str] = {}
_pending_cleanup: ContextVar[list[str] | None] = ContextVar(
    "scratch_to_release", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = _create_temp_folder(
                spark, f"file:{tempfile.mkdtemp(prefix='latewatch-')}"
            )
        if folder not in _managed_folders:
            scratch_folder = _create_temp_folder(
                spark, f"{folder}/latewatch-{uuid.uuid4().hex}"
            )
            if scratch_folder.startswith("file:") and not sc.master.startswith("local"):
                require_shared_storage(spark, scratch_folder)
            _managed_folders[folder] = scratch_folder
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is on node-local disk. Network mounts are accepted.

    Tasks across the cluster each write a one-row probe file, and the driver must be able to list them all.
    """
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    probe_path = f"{folder}/probe-{uuid.uuid4().hex}"
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(probe_path)
    if (
        sum(name.endswith(".parquet") for name in files.list_names(spark, probe_path))
        != num_tasks
    ):
        raise RuntimeError(
            f"{folder} is local to each machine; set {CHECKPOINT_DIR_KEY} to a shared folder"
        )


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose name starts with `prefix`."""
    path = (
        f"{_managed_folders[get_checkpoint_folder(spark)]}/{prefix}-{uuid.uuid4().hex}"
    )
    if (cleanup_paths := _pending_cleanup.get()) is not None:
        cleanup_paths.append(path)
    return path


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to scratch Parquet and read it back using `spark`, which defaults to the DataFrame's session."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_unless_scan(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df`, or return it unchanged if its plan is only a scan."""
    return df if is_scan_only(df) else materialize(df, prefix)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so long-running streams don't accumulate them."""
    cleanup_paths: list[str] = []
    token = _pending_cleanup.set(cleanup_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for path in cleanup_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
