"""Scratch storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, truncate the lineage of iterative jobs and give the optimizer accurate size statistics,
which it uses to decide whether to broadcast them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from milepost.session import on_one_machine
from milepost.sources.storage import OwnedLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        _create_temp_folder(spark, tempfile.gettempdir(), "scratch").uri
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its URI."""
    return _create_temp_folder(spark, get_checkpoint_root(spark), label).uri


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> OwnedLocation:
    folder = OwnedLocation(
        spark, f"{parent.rstrip('/')}/milepost-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, avoiding recomputation.

    Setting ``partition_by`` enables partition pruning for later filters on that column.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, label), partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute a ``rows`` count and ``aggregates`` in one pass."""
    return _write_with_metrics(
        rows, create_scratch_folder(rows.sparkSession, label), aggregates
    )


class RollingCheckpoint:
    """A checkpoint that retains only the latest scratch table, e.g. for iterative jobs.

    The previous table is deleted once the next is written, so at most two exist at a time.
    """

    def __init__(self, partition_by: str | None = None) -> None:
        self._partition_by = partition_by
        self._latest: OwnedLocation | None = None

    def advance(
        self, rows: DataFrame, label: str, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``. ``rows`` may derive from the latest checkpoint."""
        folder = _create_temp_folder(
            rows.sparkSession, get_checkpoint_root(rows.sparkSession), label
        )
        result = _write_with_metrics(rows, folder.uri, aggregates, self._partition_by)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    rows.write.mode("append").parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame,
    path: str,
    aggregates: Mapping[str, Column],
    partition_by: str | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = rows.observe(observation, count("*").alias("rows"), *metrics)
    materialized_df = _write_and_reload(observed_df, path, partition_by)
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block, keeping lineage to recover from executor loss.

    Use this for micro-batches, where scratch tables would accumulate while the stream runs.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
