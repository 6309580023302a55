"""Distribute this package to executors for jobs that use Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from importlib.resources import files as package_files

from pyspark.sql import SparkSession

from latewatch.sources import files
from latewatch.sources.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Make latewatch importable in the session's Python workers, whether or not it is installed there."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("latewatch", package_files("latewatch"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
