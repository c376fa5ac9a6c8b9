"""Cross-feed reconciliation checks for missing or inconsistent records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_and,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from milepost import telemetry
from milepost.feeds import FEEDS, GPS, EVENT_KEY, VEHICLE
from milepost.frames import union_by_name
from milepost.functions import clock
from milepost.functions.values import all_of, present
from milepost.registry import query
from milepost.sources.tables import read_feed, read_feeds, read_feeds_union


def _key_presence_by_feed(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return each distinct key with a presence flag per feed, using one shuffle for all five."""
    feed_bits = {feed: 1 << i for i, feed in enumerate(FEEDS)}
    tagged_keys = union_by_name(
        df.filter(present(*keys)).select(*keys, lit(feed_bits[feed]).alias("bit"))
        for feed, df in read_feeds(spark, data_dir).items()
    )
    flags = [
        (bit_or("bit").bitwiseAND(bit) > 0).alias(feed.name)
        for feed, bit in feed_bits.items()
    ]
    return tagged_keys.groupBy(*keys).agg(*flags)


def _in_all_feeds() -> Column:
    return all_of(col(feed.name) for feed in FEEDS)


@query
def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks present in any feed, in each feed and in all five, per device and day."""
    feed_counts = [
        count_if(f.name).alias(f.name.replace("_data", "_ticks")) for f in FEEDS
    ]
    return (
        _key_presence_by_feed(spark, data_dir, *EVENT_KEY)
        .groupBy("device_id", clock.utc_date("ts").alias("event_date"))
        .agg(
            count("*").alias("ticks"),
            *feed_counts,
            count_if(_in_all_feeds()).alias("complete_ticks"),
        )
    )


@query
def devices_in_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that have records in all five feeds."""
    return (
        _key_presence_by_feed(spark, data_dir, "device_id")
        .filter(_in_all_feeds())
        .select("device_id")
    )


@query
def ticks_missing_from_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks with fewer GPS records than vehicle records, flagging those with none."""
    is_vehicle = col("feed") == VEHICLE.name
    return (
        read_feeds_union(spark, data_dir, *EVENT_KEY)
        .filter(col("feed").isin(VEHICLE.name, GPS.name) & present(*EVENT_KEY))
        .groupBy("device_id", "ts")
        .agg(
            F.sum(when(is_vehicle, 1).otherwise(-1)).alias("missing_rows"),
            bool_and(is_vehicle).alias("is_absent"),
        )
        .filter("missing_rows > 0")
    )


@query
def speed_sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's two speed sensors. A ``gps_ratio`` near 1.61 means GPS is in km/h."""
    vehicle_speeds = telemetry.tick_speeds(read_feed(spark, data_dir, VEHICLE)).alias(
        "vehicle"
    )
    gps_speeds = telemetry.tick_speeds(read_feed(spark, data_dir, GPS)).alias("gps")
    abs_diff = F.abs(col("gps.speed") - col("vehicle.speed"))
    return (
        vehicle_speeds.join(gps_speeds, list(EVENT_KEY))
        .groupBy("device_id")
        .agg(
            count("*").alias("paired_ticks"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
            try_divide(F.sum("gps.speed"), F.sum("vehicle.speed")).alias("gps_ratio"),
        )
    )
