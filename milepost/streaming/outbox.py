"""Publish feeds incrementally, with one checkpoint per topic and a delivery report.

Restarting after a clean stop or a rejected batch sends no duplicates. A batch is resent if the
job crashes between sending and recording it, or if the broker accepted part of it before
failing; consumers can deduplicate those messages by key.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    encode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from milepost.config import Settings
from milepost.feeds import Feed
from milepost.frames import create_literal_df, union_by_name
from milepost.plans.publishing import to_messages
from milepost.sources.broker import PARTITION
from milepost.streaming.runner import Job, supervise

DEFAULT_PARTITIONS = 4

_OUTCOME_SCHEMA = (
    "run_id string, batch_id bigint, topic string, partition_no bigint, messages bigint, "
    "error string"
)
# Observed counts test each message against every partition, so they only scale to a few partitions.
_MAX_OBSERVED_PARTITIONS = 64


class PublishError(Exception):
    """Raised when a batch fails to publish. Stops the stream before the batch is committed."""


def partition_for_key(
    key: Column | str, partitions: int = DEFAULT_PARTITIONS
) -> Column:
    """Return a message's partition: the CRC-32 of its key modulo the partition count."""
    return crc32(encode(key, "UTF-8")) % partitions


def publish_streams(
    spark: SparkSession,
    feeds: Mapping[Feed, DataFrame],
    settings: Settings,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish rows not sent by earlier runs and return a delivery report per topic and partition.

    ``delivered`` counts the messages the broker accepted in this run. If it rejects a batch, that
    topic stops while the others continue; the batch is reported as ``undelivered`` with its
    ``error`` and is retried first on the next run. The ``<topic>_delivered`` and
    ``<topic>_refused`` tables record the outcome of every batch.
    """
    run_id = uuid.uuid4().hex
    topics = [settings.topics[feed] for feed in feeds]

    def start_publisher(feed: Feed) -> Job:
        return _start_topic(feeds[feed], feed, settings, partitions, run_id)

    jobs = supervise(map(start_publisher, feeds), tolerated=PublishError)

    topic_partitions = (
        (topic, partition) for topic in topics for partition in range(partitions)
    )
    outcomes = [job.read().filter(col("run_id") == run_id) for job in jobs]

    def sum_messages_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("messages"))))

    return (
        union_by_name(
            [
                create_literal_df(
                    spark, "topic string, partition_no bigint", *topic_partitions
                ),
                *outcomes,
            ]
        )
        .groupBy(*PARTITION)
        .agg(
            sum_messages_if(isnull("error")).alias("delivered"),
            sum_messages_if(isnotnull("error")).alias("undelivered"),
            F.max("error").alias("error"),
        )
    )


def _start_topic(
    rows: DataFrame, feed: Feed, settings: Settings, partitions: int, run_id: str
) -> Job:
    """Publish each batch, counting its messages in the same pass if the broker supports it.

    Otherwise, or after a failed publish, a second pass counts the keys. Values are encoded per
    batch rather than in the streaming query so that the second pass can skip encoding them.
    """
    spark = rows.sparkSession
    store = settings.store
    topic = settings.topics[feed]
    deliveries = store.table(spark, f"{topic}_delivered", _OUTCOME_SCHEMA)
    failures = store.table(spark, f"{topic}_refused", _OUTCOME_SCHEMA)
    reports_metrics = getattr(settings.broker, "reports_metrics", False)
    use_observation = reports_metrics and partitions <= _MAX_OBSERVED_PARTITIONS

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        def build_outcome(counts: DataFrame, error: str | None) -> DataFrame:
            return counts.select(
                lit(run_id).alias("run_id"),
                lit(batch_id).cast("long").alias("batch_id"),
                lit(topic).alias("topic"),
                col("to_partition").alias("partition_no"),
                col("count").alias("messages"),
                lit(error).cast("string").alias("error"),
            )

        if deliveries.holds(batch_id):
            return
        messages = to_messages(batch, feed)
        messages = messages.withColumn(
            "to_partition", partition_for_key("msg_key", partitions)
        )
        counts, observation = messages.groupBy("to_partition").count(), Observation()
        if use_observation:
            count_exprs = (
                count_if(col("to_partition") == n).alias(str(n))
                for n in range(partitions)
            )
            messages = messages.observe(observation, *count_exprs)
        try:
            settings.broker.publish(topic, messages)
        except Exception as error:
            failures.append(build_outcome(counts, f"{type(error).__name__}: {error}"))
            raise PublishError(f"{topic}: {error}") from error
        if use_observation:
            nonzero_counts = (
                (int(partition), count)
                for partition, count in observation.get.items()
                if count
            )
            counts = create_literal_df(
                batch.sparkSession, counts.schema, *nonzero_counts
            )
        deliveries.append(build_outcome(counts, None), batch_id)

    stream = store.each_batch(rows, f"{topic}_delivered", publish_batch)
    return Job(stream, lambda: deliveries.read().union(failures.read()))
