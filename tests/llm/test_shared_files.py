"""Tests for shared files. HDFS or an object store is simulated by a directory that PyArrow does not treat as local."""

import os

import numpy as np
import pytest
from pyarrow import fs

from latewatch.llm import shared_files
from latewatch.llm.arrays import mix_hash
from latewatch.llm.hash_shuffle import shard_slices
from latewatch.llm.hash_table import HashTable


@pytest.fixture
def downloads(monkeypatch):
    """Treat every path as remote and return a list that records each opened path."""
    remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    opened_paths = []
    original_open_file = shared_files.open_file
    monkeypatch.setattr(
        shared_files, "_locate", lambda path: (remote_fs, path.lstrip("/"))
    )
    monkeypatch.setattr(
        shared_files,
        "open_file",
        lambda path: opened_paths.append(path) or original_open_file(path),
    )
    return opened_paths


def test_worker_downloads_each_shard_once_without_leaking_file_descriptors(
    downloads, tmp_path
):
    def create_table_for_task():
        return HashTable(str(tmp_path), bits=5, width=1, key_bytes=8)

    keys = np.sort(mix_hash(np.arange(1, 2001, dtype=np.uint64)))
    values = np.arange(1.0, 2001)[:, None]
    for shard, shard_slice in shard_slices(keys, 5):
        create_table_for_task().write_shard(
            shard, keys[shard_slice], values[shard_slice]
        )
    initial_fd_count = len(os.listdir("/dev/fd"))
    for _ in range(3):
        assert (create_table_for_task().lookup(keys) == values).all()
    assert len(downloads) == len(set(downloads)) == 32
    assert len(os.listdir("/dev/fd")) < initial_fd_count + 32


def test_local_file_is_memory_mapped_without_copying(tmp_path):
    (tmp_path / "shard").write_bytes(b"before")
    mapped = shared_files.memory_map(f"file:{tmp_path}/shard")
    with open(tmp_path / "shard", "r+b") as file:
        file.write(b"BE")
    assert mapped.to_pybytes() == b"BEfore"


def test_overwritten_file_is_downloaded_again(downloads, tmp_path):
    for content in (b"first", b"the second"):
        with shared_files.create(path := str(tmp_path / "shard")) as stream:
            stream.write(content)
        assert shared_files.memory_map(path).to_pybytes() == content


def test_interrupted_write_leaves_file_unchanged(downloads, tmp_path):
    with shared_files.create(path := str(tmp_path / "shard")) as stream:
        stream.write(b"whole")
    with pytest.raises(InterruptedError), shared_files.create(path) as stream:
        stream.write(b"ha")
        raise InterruptedError
    assert shared_files.memory_map(path).to_pybytes() == b"whole"
