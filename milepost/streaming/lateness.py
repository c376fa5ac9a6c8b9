"""Route late messages to a separate table instead of dropping them.

Spark's watermark drops late rows silently, and which rows it drops depends on micro-batch
boundaries. Here lateness is measured against a message's *high-water mark*: the maximum event
time at any lower offset in its partition. That depends only on the topic's contents, so a
replay flags the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, shiftright, when
from pyspark.sql.types import StructType

from milepost.feeds import TS, WATERMARK_SECONDS
from milepost.frames import union_by_name
from milepost.functions import clock
from milepost.functions.values import present
from milepost.operators import codec, ordered
from milepost.registry import query
from milepost.sources.broker import PARTITION, POSITION_COLUMNS, message_log
from milepost.sources.scratch import cached
from milepost.streaming.runner import Job, Store

ON_TIME_MESSAGES = "on_time_messages"
LATE_MESSAGES = "late_messages"
HIGH_WATER_MARKS = "high_marks"

_HIGH_WATER_MARK_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, ts timestamp"
)
# Each partition is processed in slices of 2^16 offsets.
_SLICE_BITS = 16


def with_timeliness(messages: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add a ``timeliness`` column based on ``ts``: ``on_time``, ``late`` or ``no_time``.

    ``high_water_marks`` holds each partition's last offset and maximum event time from earlier
    batches. Each mark enters the running maximum as an extra row in its partition and is
    filtered out afterwards. Messages from a source without offsets have no high-water mark.
    """
    by_offset = ordered.Ordering(
        PARTITION, "msg_offset", shiftright("msg_offset", _SLICE_BITS)
    )
    df = union_by_name([messages, high_water_marks.withColumn("is_mark", lit(True))])
    df = ordered.with_running_aggregate(
        df, by_offset, ordered.MAX, {"high_mark": col("ts")}
    )
    df = union_by_name([df, messages.filter(~present(*POSITION_COLUMNS))])
    timeliness = (
        when(isnull("ts"), "no_time")
        .when(clock.seconds_between("ts", "high_mark") > WATERMARK_SECONDS, "late")
        .otherwise("on_time")
        .alias("timeliness")
    )
    return df.filter(isnull("is_mark")).select(*messages.columns, timeliness)


def start_late_split(messages: DataFrame, store: Store) -> Job:
    """Write on-time messages to one table and the rest to another, preserving their payloads."""
    spark = messages.sparkSession
    decoded = codec.decode(messages, [TS], keep=messages.columns)
    schema = StructType(list(decoded.schema)).add("timeliness", "string")
    on_time_table, late_table = (
        store.table(spark, name, schema) for name in (ON_TIME_MESSAGES, LATE_MESSAGES)
    )
    marks_table = store.table(spark, HIGH_WATER_MARKS, _HIGH_WATER_MARK_SCHEMA)

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        # High-water marks are committed last, so a retry reads the same marks as the first attempt.
        if marks_table.holds(batch_id):
            return
        previous_marks = marks_table.read()
        with cached(batch), cached(
            with_timeliness(batch, previous_marks)
        ) as classified:
            on_time_table.append(classified.filter("timeliness = 'on_time'"), batch_id)
            late_table.append(classified.filter("timeliness != 'on_time'"), batch_id)
            max_exprs = [F.max(name).alias(name) for name in ("msg_offset", "ts")]
            marks_table.replace(
                union_by_name([batch, previous_marks])
                .groupBy(*PARTITION)
                .agg(*max_exprs),
                batch_id,
            )

    stream = store.each_batch(decoded, LATE_MESSAGES, split_batch)
    return Job(stream, lambda: union_by_name([on_time_table.read(), late_table.read()]))


@query
def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages over two minutes behind their partition's high-water mark to a late table."""
    messages = message_log(spark, data_dir).stream(spark)
    stored = start_late_split(messages, Store.scratch(spark, "late-split")).result()
    return stored.select(*POSITION_COLUMNS, "ts", "timeliness")
