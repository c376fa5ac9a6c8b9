"""Exact and as-of joins across feeds on device and event time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import telemetry
from milepost.feeds import EMERGENCY, FEEDS, GPS, EVENT_KEY, VEHICLE, WEATHER
from milepost.operators.joins import asof_join, salted_join
from milepost.registry import query
from milepost.sources.tables import read_feed, read_feeds


@query
def reassemble_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row for each tick present in all five feeds.

    Every feed is first deduplicated to one record per tick to prevent join fan-out, and the
    joins reuse the partitioning of that step.
    """
    feed_dfs = [
        telemetry.select_tick_struct(df, feed)
        .groupBy(*EVENT_KEY)
        .agg(F.max(feed.name).alias(feed.name))
        for feed, df in read_feeds(spark, data_dir).items()
    ]
    ticks_df = reduce(lambda left, right: left.join(right, list(EVENT_KEY)), feed_dfs)
    return ticks_df.select("device_id", "ts", *[f"{feed.name}.*" for feed in FEEDS])


@query
def vehicle_rows_with_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join vehicle records to distinct incidents on device and timestamp."""
    vehicle_df = read_feed(spark, data_dir, VEHICLE).select(
        "id", "device_id", "ts", "speed"
    )
    reports_df = telemetry.filter_incident_reports(
        read_feed(spark, data_dir, EMERGENCY)
    )
    incidents_df = reports_df.select(
        *EVENT_KEY, "incident_id", "incident_type", "severity"
    ).distinct()
    return salted_join(vehicle_df, incidents_df, EVENT_KEY, "left", has_copies=True)


@query
def weather_at_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather records that match an incident report on device and timestamp."""
    incident_ticks_df = telemetry.ticks(
        telemetry.filter_incident_reports(read_feed(spark, data_dir, EMERGENCY))
    )
    weather_df = read_feed(spark, data_dir, WEATHER)
    return salted_join(
        weather_df, incident_ticks_df, EVENT_KEY, "left_semi", has_copies=True
    )


@query
def weather_asof_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each GPS record to its device's latest weather reading as of the record's timestamp."""
    gps_df = read_feed(spark, data_dir, GPS).select("id", "device_id", "ts")
    weather_df = read_feed(spark, data_dir, WEATHER)
    weather_cols = ("temperature", "precipitation", "weather_condition")
    return asof_join(
        gps_df, weather_df, ["device_id"], weather_cols, "weather"
    ).selectExpr(
        *gps_df.columns,
        "weather.ts AS weather_ts",
        *[f"weather.{name}" for name in weather_cols],
    )
