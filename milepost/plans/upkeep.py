"""Table maintenance: compaction, replay merges, summaries and record ids.

Each table update is atomic, and an interrupted job can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    unix_date,
    uuid,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from milepost.feeds import (
    DEVICE_ID,
    EMERGENCY,
    GPS,
    SPEED,
    EVENT_KEY,
    TS,
    VEHICLE,
    Feed,
)
from milepost.frames import union_by_name
from milepost.functions import clock
from milepost.functions.values import any_of, finite_or_null, present
from milepost.operators import codec
from milepost.operators.skew import find_hot_keys, is_small_table, num_parts_for_key
from milepost.registry import query
from milepost.session import run_concurrently
from milepost.sources.broker import message_log
from milepost.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from milepost.sources.storage import published
from milepost.sources.tables import read_feed, read_feeds, read_feeds_union
from milepost.sources.versioned import VersionedTable

_ARRIVAL_ORDER = ("broker_ts", "partition_no", "msg_offset")
_RECORD_KEY = ("id", "ts")


def compact(
    spark: SparkSession, tables: Mapping[Feed, DataFrame], root: str
) -> dict[Feed, DataFrame]:
    """Overwrite ``root/<feed>`` with each feed's rows, dropping duplicates and all-null rows.

    The output is a plain Parquet directory, partitioned by event date, with no metadata log.
    A streaming sink, by contrast, can hold files from failed batches that only Spark knows to skip.
    """

    def compact_feed(feed: Feed) -> DataFrame:
        sorted_df = deduplicate_and_sort(tables[feed].select(feed.columns))
        with published(spark, root, feed.name) as output_dir:
            sorted_df.write.partitionBy("event_date").parquet(output_dir)
        return spark.read.schema(sorted_df.schema).parquet(f"{root}/{feed.name}")

    return dict(zip(tables, run_concurrently(spark, compact_feed, tables)))


def deduplicate_and_sort(feed_df: DataFrame) -> DataFrame:
    """Drop duplicates and all-null rows, then sort by ``event_date`` and timestamp.

    A single range shuffle both co-locates duplicates and gives each task few dates to write.
    Only rows with hot keys are deduplicated beforehand, to avoid skew.
    """
    hot_keys = {} if is_small_table(feed_df) else find_hot_keys(feed_df, _RECORD_KEY)
    df = feed_df.filter(any_of(map(present, feed_df.columns)))
    if hot_keys:
        is_hot_key = num_parts_for_key(_RECORD_KEY, hot_keys) > 1
        df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())
    sort_cols = "event_date", "ts", "_tie"
    df = df.withColumns(
        {"event_date": clock.utc_date("ts"), "_tie": xxhash64(*df.columns)}
    )
    return (
        df.repartitionByRange(*sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
        .drop("_tie")
    )


@query
def compact_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all five feeds, and count each date's rows before and after."""
    compacted_tables = compact(
        spark, read_feeds(spark, data_dir), create_scratch_folder(spark, "compacted")
    )
    input_df = read_feeds_union(spark, data_dir, "ts").select(
        "feed", clock.utc_date("ts").alias("event_date"), lit(True).alias("is_input")
    )
    output_dfs = [
        df.withColumn("feed", lit(feed.name)) for feed, df in compacted_tables.items()
    ]
    return (
        union_by_name([input_df, *output_dfs])
        .groupBy("feed", "event_date")
        .agg(
            count("is_input").alias("rows_in"),
            count_if(isnull("is_input")).alias("rows_out"),
        )
    )


def merge_replay(
    stored_df: DataFrame, messages_df: DataFrame, feed: Feed, root: str
) -> VersionedTable:
    """Insert the records from ``messages_df`` whose id is not yet in the table at ``root``.

    The table is initialized from ``stored_df``; ``origin`` marks rows as stored or inserted.
    Messages are deduplicated by id, keeping the first to reach the broker. A merge reads only the
    table's ids and writes only the new rows.
    """
    table = VersionedTable(
        stored_df.sparkSession, root, feed.schema.add("origin", StringType())
    )
    if not table.folders():
        table.append(stored_df.withColumn("origin", lit("stored")))

    first_record = min_by(struct(*feed.columns), struct(*_ARRIVAL_ORDER)).alias(
        "record"
    )
    new_records_df = (
        codec.decode(messages_df, feed.fields, keep=_ARRIVAL_ORDER)
        .filter(present("id"))
        .groupBy("id")
        .agg(first_record)
        .join(table.read().select("id").distinct(), "id", "left_anti")
    )
    table.append(new_records_df.select("record.*", lit("inserted").alias("origin")))
    return table


@query
def merge_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replay of the GPS topic into its stored table without inserting duplicates."""
    replay_df = message_log(spark, data_dir).read(spark, [GPS.name])
    root = create_scratch_folder(spark, "merged")
    return merge_replay(read_feed(spark, data_dir, GPS), replay_df, GPS, root).read()


class DailySummary:
    """Incrementally maintained tick counts and speed statistics per device and day.

    Aggregates alone cannot distinguish replayed records from new ones, so the underlying ticks are
    stored as well. Both tables are partitioned by date, and only affected partitions are rewritten.
    """

    _TICKS = "event_date date, device_id string, ts timestamp, speed double"
    _DAYS = (
        "device_id string, event_date date, ticks bigint, first_ts timestamp, "
        "last_ts timestamp, mean_speed double, max_speed double"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.ticks = VersionedTable(spark, f"{root}/ticks", self._TICKS, "event_date")
        self.days = VersionedTable(spark, f"{root}/days", self._DAYS, "event_date")

    def fold_in(self, records_df: DataFrame) -> None:
        """Merge new, late or replayed (``device_id``, ``ts``, ``speed``) rows into the summary."""
        ticks_df = records_df.filter(present(*EVENT_KEY)).select(
            clock.utc_date("ts").alias("event_date"),
            *EVENT_KEY,
            finite_or_null("speed").alias("speed"),
        )
        partition_filter = lit(True)
        if self.days.folders():
            epoch_day = unix_date("event_date")
            ticks_df, metrics = materialize_with_metrics(
                ticks_df, "ticks", days=collect_set(epoch_day)
            )
            partition_filter = epoch_day.isin(metrics["days"])

        self.ticks.replace_partitions(
            union_by_name([self.ticks.read().filter(partition_filter), ticks_df])
            .groupBy("event_date", *EVENT_KEY)
            .agg(F.max("speed").alias("speed"))
        )
        self.days.replace_partitions(
            self.ticks.read()
            .filter(partition_filter)
            .groupBy("device_id", "event_date")
            .agg(
                count("*").alias("ticks"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                avg("speed").alias("mean_speed"),
                F.max("speed").alias("max_speed"),
            )
        )

    def fold_in_messages(self, messages_df: DataFrame) -> None:
        """Decode raw vehicle messages and merge them into the summary with ``fold_in``."""
        self.fold_in(codec.decode(messages_df, [DEVICE_ID, TS, SPEED]))


@query
def refresh_daily_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vehicle table per device and day, then merge in the vehicle topic's backlog."""
    summary = DailySummary(spark, create_scratch_folder(spark, "daily-summary"))
    summary.fold_in(read_feed(spark, data_dir, VEHICLE))
    summary.fold_in_messages(message_log(spark, data_dir).read(spark, [VEHICLE.name]))
    return summary.days.read()


def stable_id() -> Column:
    """Hash ``device_id``, ``ts`` and ``feed`` into an id that is deterministic across replays."""
    formatted_ts = clock.format_utc("ts", clock.ISO_MICROS_FORMAT)
    return sha2(concat_ws("|", "device_id", formatted_ts, "feed"), 256)


@query
def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable and random ids to each feed's ticks, plus an incident id to emergency ticks.

    The result is materialized so that the random ids are generated only once.
    """
    records_df = (
        read_feeds_union(spark, data_dir, "device_id", "ts")
        .filter(present(*EVENT_KEY))
        .distinct()
    )
    id_cols = {
        "stable_id": stable_id(),
        "fresh_id": uuid(),
        "fresh_incident_id": when(col("feed") == EMERGENCY.name, uuid()),
    }
    return materialize(records_df.withColumns(id_cols), "record-ids")
