"""Versioned Parquet tables, where each commit adds a folder instead of overwriting data.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table, and
its append mode duplicates the rows of a replayed micro-batch. Here each commit is written to its
own folder and becomes visible only once an empty marker of the same name exists in ``_commits``.
A table supports only one writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.frames import create_literal_df
from milepost.sources.storage import Location, OwnedLocation

_ADDS_ROWS = "rows"
_REPLACES_PARTITIONS = "partitions"
_REPLACES_ALL = "all"
# Prefix for compactions: a ``since<N>`` commit also contains all commits from version N onward.
_MERGES_SINCE = "since"
_MERGED_AT_ONCE = 16


def _commits(spark: SparkSession, root: str) -> list[str]:
    """List completed commits, oldest first, named ``<version>-<operation>-<random>``."""
    return Location(spark, f"{root}/_commits").files()


def list_current_folders(
    spark: SparkSession, root: str, min_version: int = 0
) -> list[str]:
    """List the folders in the current snapshot. Empty if ``root`` is not a versioned table."""
    folders: list[str] = []
    replaced_partitions: dict[str, str] = {}
    compacted_from = math.inf
    for commit in reversed(_commits(spark, root)):
        folder, (version, operation, _) = f"{root}/version={commit}", commit.split("-")
        if not min_version <= int(version) < compacted_from:
            continue
        if operation.startswith(_MERGES_SINCE):
            compacted_from = int(operation.removeprefix(_MERGES_SINCE))
        if operation == _REPLACES_PARTITIONS:
            for name in Location(spark, folder).folders():
                replaced_partitions.setdefault(name, f"{folder}/{name}")
        elif replaced_partitions:
            names = Location(spark, folder).folders()
            folders += [
                f"{folder}/{name}" for name in names if name not in replaced_partitions
            ]
        else:
            folders.append(folder)
        if operation == _REPLACES_ALL:
            break
    return [*folders, *replaced_partitions.values()]


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Return whether a folder is a versioned table, even if its first write is uncommitted."""
    return Location(spark, root).holds("version=" + "[0-9]" * 12 + "-*")


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, or the current snapshot of a versioned table."""
    reader = spark.read.schema(schema) if schema else spark.read
    if not is_versioned(spark, path):
        df = reader.parquet(path)
    elif folders := list_current_folders(spark, path):
        df = reader.option("basePath", path).parquet(*folders).drop("version")
    else:
        df = reader.parquet(path).drop("version").limit(0)
    return df.select(schema.names) if schema and df.columns != schema.names else df


class VersionedTable:
    """A table with atomic commits that are idempotent per ``batch_id``.

    Superseded folders are deleted only by the instance that wrote them, one commit after they
    were superseded, so that in-flight reads can finish. Folders from earlier runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str = "",
    ):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._written: dict[str, list[OwnedLocation]] = {}
        commits = _commits(spark, root)
        self._last_number = int(commits[-1].split("-")[0]) if commits else -1

    def folders(self) -> list[str]:
        """List the plain Parquet folders that make up the current snapshot."""
        return list_current_folders(self._spark, self._root)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        if not self.folders():
            return create_literal_df(self._spark, self._schema)
        return read_current(self._spark, self._root, self._schema)

    def holds(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Streams replay only the last batch."""
        if batch_id < self._last_number:
            raise ValueError(
                f"{self._root} is at batch {self._last_number}, ahead of the stream at batch "
                f"{batch_id}; it belongs to another checkpoint"
            )
        return batch_id == self._last_number

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` to the table.

        Unpartitioned tables use tiered compaction: every 16th commit merges the previous 15, every
        256th the previous 255, and so on. This keeps both the folder count and the rewrites per
        row logarithmic. ``condense`` may drop rows that compaction makes redundant.
        """
        num_commits = (self._last_number + 1 if batch_id is None else batch_id) + 1
        span = 1
        while num_commits % (span * _MERGED_AT_ONCE) == 0:
            span *= _MERGED_AT_ONCE
        operation = _ADDS_ROWS
        self._remove_own_superseded()
        if span > 1 and not self._partition_by:
            folders_to_compact = list_current_folders(
                self._spark, self._root, num_commits - span
            )
            existing_df = self._spark.read.schema(self._schema).parquet(
                *folders_to_compact
            )
            df = condense(df.select(*self._schema.names).unionByName(existing_df))
            compacts_all = folders_to_compact == self.folders()
            operation = (
                _REPLACES_ALL
                if compacts_all
                else f"{_MERGES_SINCE}{num_commits - span}"
            )
        self._commit(df, operation, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``, which may derive from the table itself."""
        self._remove_own_superseded()
        self._commit(df, _REPLACES_ALL, batch_id)

    def replace_partitions(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self._partition_by:
            raise ValueError(f"{self._root} is not partitioned")
        self._remove_own_superseded()
        self._commit(df, _REPLACES_PARTITIONS, batch_id)

    def _commit(self, df: DataFrame, operation: str, batch_id: int | None) -> None:
        if batch_id is not None and self.holds(batch_id):
            return
        version = self._last_number + 1 if batch_id is None else batch_id
        commit_name = f"{version:012d}-{operation}-{uuid.uuid4().hex[:12]}"
        folder = f"{self._root}/version={commit_name}"
        data_location = OwnedLocation(self._spark, folder)
        marker = OwnedLocation(self._spark, f"{self._root}/_commits/{commit_name}")

        df = df.select(*self._schema.names)
        if self._partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rebalanced_df = df.hint("rebalance", self._partition_by)
            rebalanced_df.write.partitionBy(self._partition_by).parquet(folder)
        else:
            df.write.parquet(folder)
        marker.make_marker()
        self._last_number = version
        self._written[folder] = [marker, data_location]

    def _remove_own_superseded(self) -> None:
        current_folders = self.folders() if self._written else []
        for folder in list(self._written):
            if not any(path.startswith(folder) for path in current_folders):
                for location in self._written.pop(folder):
                    location.remove()
