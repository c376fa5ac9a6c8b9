"""Publish stored records to a broker as keyed JSON messages."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from milepost import telemetry
from milepost.feeds import DEFAULT_TOPICS, VEHICLE, WEATHER, Feed
from milepost.frames import create_literal_df
from milepost.functions.values import present
from milepost.operators import codec
from milepost.registry import query
from milepost.session import run_concurrently
from milepost.sources.broker import Broker, FileBroker
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import read_feeds

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryResult:
    """Delivery counts for one topic. The three counts sum to the source table's row count."""

    topic: str
    delivered: int
    skipped: int
    withheld: int = 0


def to_messages(df: DataFrame, feed: Feed, location_as_text: bool = False) -> DataFrame:
    """Serialize each row that has an id into ``msg_key`` and ``msg_value``."""
    msg_value = codec.encoded_value(feed, location_as_text).alias("msg_value")
    return df.filter(present("id")).select(col("id").alias("msg_key"), msg_value)


def publish(
    spark: SparkSession,
    tables: Mapping[Feed, DataFrame],
    broker: Broker,
    topics: Mapping[Feed, str] = DEFAULT_TOPICS,
    location_as_text: bool = False,
    until_arrival: bool = False,
) -> list[DeliveryResult]:
    """Publish each row to its feed's topic, keyed by its id; rows without an id are skipped.

    ``until_arrival`` withholds rows at or after their device's first arrival at the destination,
    and rows that cannot be checked because the device id or timestamp is missing.

    Feeds are published concurrently, each in a single pass that also collects the row counts.
    """
    arrivals_df = telemetry.first_arrivals(tables[VEHICLE]) if until_arrival else None

    def publish_feed(feed: Feed) -> DeliveryResult:
        df = tables[feed]
        is_eligible = lit(True)
        observation = Observation()
        if until_arrival:
            df = telemetry.with_is_en_route(df, arrivals_df)
            is_eligible = col("is_en_route")
        observed_df = df.observe(
            observation,
            count_if(is_eligible & present("id")).alias("delivered"),
            count_if(is_eligible & ~present("id")).alias("skipped"),
            count_if(~is_eligible).alias("withheld"),
        )
        broker.publish(
            topics[feed],
            to_messages(observed_df.filter(is_eligible), feed, location_as_text),
        )
        result = DeliveryResult(topics[feed], **observation.get)
        log.info("%s: %d delivered, %d skipped, %d withheld", *astuple(result))
        return result

    return run_concurrently(spark, publish_feed, tables)


@query
def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored records of all five feeds and return the delivered messages."""
    broker = FileBroker(create_scratch_folder(spark, "published"))
    publish(spark, read_feeds(spark, data_dir), broker)
    return broker.read(spark).select(
        "topic", "msg_key", col("msg_value").cast("string")
    )


@query
def publish_until_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each device's pre-arrival records and return the delivery counts per topic."""
    broker = FileBroker(create_scratch_folder(spark, "published"))
    results = publish(spark, read_feeds(spark, data_dir), broker, until_arrival=True)
    schema = "topic string, delivered bigint, skipped bigint, withheld bigint"
    return create_literal_df(spark, schema, *map(astuple, results))


@query
def message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the weather feed losslessly through the message format."""
    broker = FileBroker(create_scratch_folder(spark, "replayed"))
    publish(
        spark, read_feeds(spark, data_dir, [WEATHER]), broker, location_as_text=True
    )
    return codec.decode(broker.read(spark, [WEATHER.name]), WEATHER.fields)
