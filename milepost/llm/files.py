"""Task-side file I/O on shared storage, for formats that Spark does not support."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.storage import Location, OwnedLocation

_MAX_TASKS = 100_000


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves to the same location in every task."""
    return Location(spark, path).uri


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. The directory must not already exist."""
    OwnedLocation(spark, path).make_folder()
    return to_qualified_uri(spark, path)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    Readers never see partial output from a lost executor, and a retried task overwrites its file.
    If the write fails, the temporary file is deleted.
    """
    file_system, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream as file:
            yield file
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def repartition_work_items(work_items_df: DataFrame) -> DataFrame:
    """Repartition files or byte ranges into one partition per row, capped at ``_MAX_TASKS``."""
    return work_items_df.repartition(min(max(work_items_df.count(), 1), _MAX_TASKS))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe="/:@"))
