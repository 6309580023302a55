"""Binary file I/O for tasks, using storage shared by all executors."""

from __future__ import annotations

import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from latewatch.sources import files

# Maximum number of memory-mapped files cached per worker; Linux allows about 65,000 mappings per process.
MAX_MAPPED_FILES = 8192


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its filesystem scheme, so it resolves identically in every process."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` once complete, so tasks can be retried safely."""
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def memory_map(path: str) -> pa.Buffer:
    """Memory-map a file without keeping a file descriptor open.

    Files on a local mount are mapped in place; remote files are mapped from an unlinked temporary copy.
    A worker reuses that copy across tasks until the file changes. The copy is only a cache of the shared
    file, so losing the worker loses no data.
    """
    filesystem, fs_path = _locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return _mmap_local_file(fs_path)
    file_info = filesystem.get_file_info(fs_path)
    return _mmap_remote_copy(path, version=(file_info.size, file_info.mtime_ns))


def _mmap_local_file(local_path: str) -> pa.Buffer:
    with pa.memory_map(local_path) as mapped_file:
        return mapped_file.read_buffer()


@lru_cache(maxsize=MAX_MAPPED_FILES)
def _mmap_remote_copy(path: str, version: tuple[int, int]) -> pa.Buffer:
    with open_file(path) as remote_file, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(remote_file, local_copy)
        local_copy.flush()
        return _mmap_local_file(local_copy.name)
