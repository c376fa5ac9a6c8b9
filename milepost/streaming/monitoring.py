"""Ingestion metrics: counts of delivered, rejected and missing messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, zeroifnull

from milepost.feeds import ID, TS
from milepost.functions.values import present
from milepost.operators import codec
from milepost.registry import query
from milepost.sources.broker import PARTITION, POSITION_COLUMNS, message_log
from milepost.streaming.runner import Job, Store

DELIVERY_METRICS = "delivery"
DELIVERY_BATCHES = "delivery_batches"
DELIVERY_BATCH_SCHEMA = (
    "batch_id bigint, topic string, partition_no bigint, messages bigint, rejected bigint, "
    "value_bytes bigint, first_offset bigint, last_offset bigint"
)


def _delivery_counts() -> list[Column]:
    """Return aggregates counting all decoded messages and rejected ones (no ``id`` or ``ts``)."""
    return [
        count("*").alias("messages"),
        count_if(~present("id", "ts")).alias("rejected"),
    ]


def observe_delivery(records: DataFrame) -> DataFrame:
    """Add per-batch delivery counts to a stream's progress reports, so they are also logged."""
    return records.observe(DELIVERY_METRICS, *_delivery_counts())


def start_delivery_report(messages: DataFrame, store: Store) -> Job:
    """Record each batch's counts per topic and partition. Reading the job returns the totals."""
    metrics_table = store.table(
        messages.sparkSession, DELIVERY_BATCHES, DELIVERY_BATCH_SCHEMA
    )

    def record_batch_metrics(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*PARTITION).agg(
            lit(batch_id).cast("long").alias("batch_id"),
            *_delivery_counts(),
            zeroifnull(F.sum(length("msg_value"))).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        metrics_table.append(counts, batch_id)

    def read_totals() -> DataFrame:
        # Offsets are unique within a partition, so any in the range that were not counted are missing.
        missing_offsets = (
            col("last_offset") - col("first_offset") - (col("messages") - 1)
        )
        totals = (
            metrics_table.read()
            .groupBy(*PARTITION)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("messages", "rejected", "value_bytes")
                ],
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )
        return totals.withColumn("missing_offsets", missing_offsets)

    decoded = codec.decode(messages, [ID, TS], keep=[*POSITION_COLUMNS, "msg_value"])
    return Job(
        store.each_batch(decoded, DELIVERY_BATCHES, record_batch_metrics), read_totals
    )


@query
def ingest_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, rejected and missing messages for each topic and partition."""
    messages = message_log(spark, data_dir).stream(spark)
    return start_delivery_report(messages, Store.scratch(spark, "delivery")).result()
