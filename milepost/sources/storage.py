"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUPERSEDED_MARKER = "_superseded"

_PUBLISHED_MARKER = "_published_by_milepost"


class Location:
    """A path on a Hadoop file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob pattern."""
        return bool(self._file_system.globStatus(self._path.suffix(f"/{pattern}")))

    def files(self) -> list[str]:
        """Return the sorted file names in this folder, or an empty list if it does not exist."""
        return self._children(folders=False)

    def folders(self) -> list[str]:
        """Return the sorted subfolder names, excluding those that Spark treats as hidden."""
        return [
            name
            for name in self._children(folders=True)
            if not name.startswith(("_", "."))
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file. This is atomic on every storage backend."""
        self._file_system.create(self._path, False).close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _children(self, folders: bool) -> list[str]:
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            e.getPath().getName() for e in entries if e.isDirectory() == folders
        )


class OwnedLocation(Location):
    """A new path that this run will create. Only owned locations support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule the path for deletion on application exit. The path must already exist."""
        self._file_system.deleteOnExit(self._path)


@contextmanager
def published(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``root/name`` if the block succeeds.

    Readers that rely on file listing never see a mix of two writes. Previously published output
    is archived under ``root/_superseded``. Any other existing target raises ``FileExistsError``.
    """
    target = Location(spark, f"{root}/{name}")
    if target.exists() and _PUBLISHED_MARKER not in target.files():
        raise FileExistsError(f"{target.uri} was not published by this library")
    write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{root}/_unfinished-{name}-{write_id}"
    staging = OwnedLocation(spark, staging_path)
    try:
        yield staging_path
    except BaseException:
        staging.remove()
        raise
    Location(spark, f"{staging_path}/{_PUBLISHED_MARKER}").make_marker()
    if target.exists():
        target.move_to(Location(spark, f"{root}/{SUPERSEDED_MARKER}/{name}-{write_id}"))
    staging.move_to(target)
