"""Batch and streaming readers for Parquet tables in a data folder.

A table ``name`` resolves to the file or folder ``name.parquet``, falling back to the folder
``name`` that this library writes. Ingestion and compaction output can thus be queried directly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from milepost.feeds import FEEDS, Feed
from milepost.frames import union_by_name
from milepost.sources.storage import Location
from milepost.sources.versioned import list_current_folders, read_current

# Overrides the folder name when it differs from the table name, e.g. for a renamed topic.
FOLDER_SETTING = "spark.milepost.folder.{table}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of the table ``name`` in ``data_dir``."""
    root = data_dir.rstrip("/")
    for entry in (
        f"{name}.parquet",
        spark.conf.get(FOLDER_SETTING.format(table=name), None),
    ):
        if entry and Location(spark, f"{root}/{entry}").exists():
            return f"{root}/{entry}"
    return f"{root}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return read_current(spark, table_path(spark, data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a stored feed with its declared schema."""
    return read_current(spark, table_path(spark, data_dir, feed.name), feed.schema)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the given stored feeds, by default all five."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_feeds_union(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Union all five feeds, selecting ``feed`` and ``columns`` (null where a feed lacks them)."""
    feeds = read_feeds(spark, data_dir).items()
    union_df = union_by_name(
        df.withColumn("feed", lit(feed.name)) for feed, df in feeds
    )
    return union_df.select("feed", *columns)


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with an explicit schema and an optional per-batch file limit."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or an append-only folder, starting with all existing data."""
    if Location(spark, path).is_file():
        # The file source accepts only folders and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream(spark, schema, files_per_batch).parquet(path)


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a stored feed as a stream."""
    path = table_path(spark, data_dir, feed.name)
    if list_current_folders(spark, path):
        raise ValueError(
            f"{path} gets replaced, not appended to, so it cannot be streamed"
        )
    return stream_parquet(spark, path, feed.schema)
