"""Message brokers backed by Kafka, a Parquet message log or JSON Lines files.

All brokers return ``MESSAGE_SCHEMA`` rows and accept ``(msg_key, msg_value)`` rows, so every job
runs unchanged on live topics and on files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    now,
    spark_partition_id,
    translate,
)
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from milepost.sources.storage import Location
from milepost.sources.tables import file_stream, stream_parquet, table_path

MESSAGE_SCHEMA = StructType(
    [
        StructField("partition_no", LongType()),
        StructField("msg_offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", BinaryType()),
        StructField("topic", StringType()),
    ]
)
PARTITION = ("topic", "partition_no")
POSITION_COLUMNS = (*PARTITION, "msg_offset")

_LINE_SCHEMA = "value string, topic string"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


class Broker(Protocol):
    """A source and sink for keyed messages. Empty ``topics`` selects all topics."""

    # Whether ``publish`` completes an ``Observation`` on its messages, as file writes do.
    reports_metrics: ClassVar[bool]

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        """Stream the topics, starting from the earliest message."""

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        """Read all messages currently in the topics as a batch."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append the messages to a topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``options`` (e.g. ``maxOffsetsPerTrigger``) configure Spark's connector."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    # The connector writes through an RDD, so waiting on an observation would block forever.
    reports_metrics: ClassVar[bool] = False

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        options = self._subscription(topics)
        return _kafka_records_to_messages(
            spark.readStream.load(format="kafka", **options)
        )

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        return _kafka_records_to_messages(
            spark.read.load(format="kafka", **self._subscription(topics))
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish messages. Kafka assigns partitions unless a ``to_partition`` column is given."""
        partition_exprs = (
            ["int(to_partition) AS partition"]
            if "to_partition" in messages.columns
            else []
        )
        records = messages.selectExpr(
            "msg_key AS key", "msg_value AS value", *partition_exprs
        )
        records.write.save(
            format="kafka", mode="append", topic=topic, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        # The pattern excludes Kafka's internal topics, which start with two underscores.
        topic_option = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "(?!__).*"}
        )
        return {"startingOffsets": "earliest", **topic_option, **self._connection()}


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
    )


@dataclass(frozen=True)
class FileBroker:
    """A Parquet message log. ``publish`` writes one subfolder per topic."""

    path: str
    files_per_batch: int | None = None
    reports_metrics: ClassVar[bool] = True

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch),
            topics,
        )

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append messages as one new partition per task, assigning offsets without a shuffle."""
        spark = messages.sparkSession
        folder = f"{self.path}/topic={topic}"
        next_partition = None
        if Location(spark, folder).exists():
            next_partition = (
                self.read(spark, [topic]).agg(F.max("partition_no") + 1).first()[0]
            )
        messages.select(
            (spark_partition_id().cast("long") + (next_partition or 0)).alias(
                "partition_no"
            ),
            (monotonically_increasing_id() % _IDS_PER_TASK).alias("msg_offset"),
            now().alias("broker_ts"),
            "msg_key",
            "msg_value",
        ).write.parquet(folder, mode="append")


@dataclass(frozen=True)
class JsonLinesBroker:
    """Text files with one message per line, in ``topic=<name>`` subfolders.

    Messages have no key, partition or offset. ``broker_ts`` is the file modification time.
    """

    path: str
    files_per_batch: int | None = None
    reports_metrics: ClassVar[bool] = True

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        reader = file_stream(spark, _LINE_SCHEMA, self.files_per_batch)
        return _filter_topics(_lines_to_messages(reader.text(self.path)), topics)

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            _lines_to_messages(spark.read.schema(_LINE_SCHEMA).text(self.path)), topics
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        # Unescaped line breaks in JSON can only be whitespace, so they are safe to replace.
        lines = messages.select(
            translate(col("msg_value").cast("string"), "\r\n", "  ")
        )
        lines.write.mode("append").text(f"{self.path}/topic={topic}")


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "CAST(NULL AS BIGINT) AS partition_no",
        "CAST(NULL AS BIGINT) AS msg_offset",
        "_metadata.file_modification_time AS broker_ts",
        "CAST(NULL AS STRING) AS msg_key",
        "CAST(value AS BINARY) AS msg_value",
        "topic",
    )


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(col("topic").isin(*topics)) if topics else messages


def message_log(spark: SparkSession, data_dir: str) -> FileBroker:
    """Return a broker for the archived message log, the ``feed_messages`` table in ``data_dir``."""
    return FileBroker(table_path(spark, data_dir, "feed_messages"))
