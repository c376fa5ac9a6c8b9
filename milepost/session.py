"""SparkSession helpers: session creation, temporary config overrides and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyspark
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

HOT_KEY_SETTING = "spark.milepost.hotKeyRows"
TASK_ROWS_SETTING = "spark.milepost.taskRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_DEFAULT_TASK_ROWS = 500_000
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, is deprecated and poorly supported by other SQL engines.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.log.level": "WARN",
    "spark.app.name": "milepost",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get the active session or create one with the library defaults, and apply ``settings``.

    The defaults are only a convenience; jobs produce the same results in any session.
    """
    defaults = {} if SparkSession.getActiveSession() else _DEFAULTS
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def connector_packages(kafka: bool, paths: Iterable[str]) -> dict[str, str]:
    """Return the config for a new session to fetch the Kafka and S3 connectors, if needed.

    Connector versions must match the installed Spark and its bundled Hadoop. Under
    ``spark-submit`` this config is applied too late; pass them with ``--packages`` instead.
    """
    packages = []
    if kafka:
        packages.append(
            f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
        )
    if any(path.startswith("s3a://") for path in paths):
        for jar in (
            Path(pyspark.__file__).with_name("jars").glob("hadoop-client-api-*.jar")
        ):
            packages.append(
                f"org.apache.hadoop:hadoop-aws:{jar.stem.rpartition('-')[2]}"
            )
    return {"spark.jars.packages": ",".join(packages)} if packages else {}


def on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key threshold: the maximum rows per key to send to a single task."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate number of rows per input an operator may buffer in a Python task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Streams started in the block keep the override."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Wrap the action per item: each thread needs its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
