"""Start and supervise streaming queries, and manage their table and checkpoint locations."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost.feeds import WATERMARK_SECONDS
from milepost.functions import clock
from milepost.session import on_one_machine, temporary_setting
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.storage import Location
from milepost.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.2
_LOG_SECONDS = 10
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_JOIN_STATE_SETTINGS = {
    # Tracking the total state row count costs a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join opens and commits one database per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# 2,000 years, a whole number of Gregorian calendar cycles.
_EVENT_TIME_SHIFT_SECONDS = 730_485 * clock.DAY


def with_watermark(df: DataFrame) -> DataFrame:
    """Apply the library's watermark to ``ts``. The watermark alone does not drop any rows."""
    return df.withWatermark("ts", f"{WATERMARK_SECONDS} seconds")


def shift_event_time(df: DataFrame) -> DataFrame:
    """Shift ``ts`` forward by 2,000 years and apply the watermark, for use by stateful operators.

    Spark's watermark starts at the Unix epoch, so these operators would otherwise drop rows at or
    before it, such as those from a reset clock. Use ``restore_event_time`` to undo the shift.
    """
    return with_watermark(
        df.withColumn("ts", clock.add_seconds("ts", _EVENT_TIME_SHIFT_SECONDS))
    )


def restore_event_time(df: DataFrame) -> DataFrame:
    """Undo ``shift_event_time`` in every timestamp column."""
    ts_columns = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    return df.withColumns(
        {
            name: clock.add_seconds(name, -_EVENT_TIME_SHIFT_SECONDS)
            for name in ts_columns
        }
    )


@dataclass(frozen=True)
class Job:
    """A started streaming query and a callable that reads its output so far."""

    stream: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the stream to terminate and return its output."""
        supervise([self])
        return self.read()


@dataclass(frozen=True)
class Store:
    """Storage for streaming tables (``data/<name>``) and checkpoints (``checkpoints/<name>``).

    With a trigger ``interval`` such as ``1 minute``, a stream runs until stopped. Without one, it
    processes the available data and terminates. Either way, a restart resumes from the checkpoint.
    """

    root: str
    checkpoint_root: str | None = None
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(create_scratch_folder(spark, label))

    @property
    def data_root(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    def folder(self, name: str) -> str:
        return f"{self.data_root}/{name}"

    def checkpoint(self, name: str) -> str:
        root = self.checkpoint_root or f"{self.root.rstrip('/')}/checkpoints"
        return f"{root.rstrip('/')}/{name}"

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partition_by: str = "",
    ) -> VersionedTable:
        """Return a table that commits each batch exactly once, for ``each_batch`` handlers."""
        return VersionedTable(spark, self.folder(name), schema, partition_by)

    def append(self, df: DataFrame, name: str) -> Job:
        """Append a stream to a Parquet table with exactly-once semantics."""
        path, spark = self.folder(name), df.sparkSession
        stream = self._start(
            spark, df.writeStream.format("parquet").option("path", path), name
        )
        return Job(stream, lambda: spark.read.schema(df.schema).parquet(path))

    def each_batch(
        self, df: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler(batch, batch_id)`` per micro-batch. A failed batch is replayed on restart."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self._start(df.sparkSession, writer, name)

    def check_shared(self, spark: SparkSession) -> None:
        """Reject node-local paths on a cluster. Explicit ``file:`` URIs count as shared mounts."""
        for path in filter(None, (self.root, self.checkpoint_root)):
            is_local = Location(spark, path).uri.startswith("file:")
            if is_local and not path.startswith("file:") and not on_one_machine(spark):
                raise ValueError(
                    f"{path} is on a local disk; name a shared mount as file:///..."
                )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        self.check_shared(spark)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(self.folder(name)).trigger(**trigger)
        with ExitStack() as settings:
            key, value = _choose_state_setting(spark)
            if spark.conf.get(key, None) is None:
                settings.enter_context(temporary_setting(spark, key, value))
            return writer.start(checkpointLocation=self.checkpoint(name))


def _choose_state_setting(spark: SparkSession) -> tuple[str, str]:
    """Return the config key and value to use for streaming state if the session has not set it.

    A single machine uses one shuffle partition per core, since Spark never coalesces state
    partitions and each commits files in every batch. A cluster uses RocksDB, so that state does
    not have to fit in the heap.
    """
    if on_one_machine(spark):
        return _SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    return _STATE_STORE_SETTING, _ROCKSDB_PROVIDER


@contextmanager
def lean_join_state(spark: SparkSession) -> Iterator[None]:
    """Reduce state store overhead for RocksDB-backed stream joins started in this context.

    Their progress reports then show ``numRowsTotal`` as 0. Explicit session settings take
    precedence, and an existing checkpoint keeps its original state format.
    """
    default_provider = None if on_one_machine(spark) else _ROCKSDB_PROVIDER
    uses_rocksdb = (
        spark.conf.get(_STATE_STORE_SETTING, default_provider) == _ROCKSDB_PROVIDER
    )
    with ExitStack() as settings:
        for key, value in _JOIN_STATE_SETTINGS.items():
            if uses_rocksdb and spark.conf.get(key, None) is None:
                settings.enter_context(temporary_setting(spark, key, value))
        yield


def supervise(
    jobs: Iterable[Job], tolerated: type[Exception] | None = None
) -> list[Job]:
    """Wait for all jobs. If one fails, or fails to start, stop the others and raise its error.

    Awaiting a single stream would miss failures in the others. A stream whose batch handler
    raises the ``tolerated`` exception terminates without stopping the rest.
    """
    with ExitStack() as cleanup:
        started_jobs = []
        for job in jobs:
            cleanup.callback(job.stream.stop)
            started_jobs.append(job)
        active_monitors = [
            _ProgressMonitor(job.stream, tolerated) for job in started_jobs
        ]
        while active_monitors:
            active_monitors = [
                monitor for monitor in active_monitors if not monitor.has_ended()
            ]
    return started_jobs


class _ProgressMonitor:
    """Monitors one stream and logs each non-empty batch once."""

    def __init__(self, stream: StreamingQuery, tolerated: type[Exception] | None):
        self._stream = stream
        self._tolerated = tolerated
        self._logged_batch = -1
        self._logged_at = time.monotonic()

    def has_ended(self) -> bool:
        """Poll the stream for termination, re-raising any failure that is not tolerated."""
        try:
            terminated = self._stream.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException as error:
            # A batch handler's exception comes back from the JVM only as traceback text.
            error_type = self._tolerated
            if (
                not error_type
                or f"{error_type.__module__}.{error_type.__name__}:" not in str(error)
            ):
                raise
            log.warning("%s: stopped by a %s", self._stream.name, error_type.__name__)
            terminated = True
        should_log = terminated or time.monotonic() - self._logged_at > _LOG_SECONDS
        if should_log and log.isEnabledFor(logging.INFO):
            self._log_new_batches()
        return terminated

    def _log_new_batches(self) -> None:
        for progress in self._stream.recentProgress:
            if progress.batchId > self._logged_batch and progress.numInputRows:
                counts = {"read": progress.numInputRows}
                for metrics in progress.observedMetrics.values():
                    counts.update(metrics.asDict())
                log.info("%s: batch %d: %s", progress.name, progress.batchId, counts)
                self._logged_batch = progress.batchId
        self._logged_at = time.monotonic()
