"""Event-time window aggregations. Each window is emitted once, when the watermark passes its end."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull

from milepost import telemetry
from milepost.feeds import FEEDS, GPS, EVENT_KEY, VEHICLE, WEATHER, Feed
from milepost.frames import union_by_name
from milepost.functions.values import finite_or_null, present, null_if_out_of_range
from milepost.registry import query
from milepost.session import temporary_setting
from milepost.sources.tables import stream_feed
from milepost.streaming.runner import Job, Store, restore_event_time, shift_event_time

_MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def _aggregate_by_window(
    df: DataFrame, window: Column, key: str, value: Column, metric_name: str
) -> DataFrame:
    stats = (
        shift_event_time(df)
        .groupBy(window, key)
        .agg(
            count("*").alias("readings"),
            avg(value).alias(f"mean_{metric_name}"),
            F.max(value).alias(f"max_{metric_name}"),
        )
    )
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return restore_event_time(stats.selectExpr(*bounds, *stats.columns[1:]))


def start_hourly_speed(gps_df: DataFrame, store: Store) -> Job:
    """Emit speed statistics per vehicle type as each hourly UTC window closes."""
    hourly_stats = _aggregate_by_window(
        gps_df,
        F.window("ts", "1 hour"),
        "vehicle_type",
        finite_or_null("speed"),
        "speed",
    )
    return store.append(hourly_stats, "hourly_speed")


def start_sliding_air_quality(weather_df: DataFrame, store: Store) -> Job:
    """Emit air quality per weather condition over a one-hour window sliding every 30 minutes."""
    window = F.window("ts", "1 hour", "30 minutes")
    aqi = null_if_out_of_range(
        "air_quality_index", WEATHER.field("air_quality_index").bounds
    )
    sliding_stats = _aggregate_by_window(
        weather_df, window, "weather_condition", aqi, "air_quality"
    )
    return store.append(sliding_stats, "sliding_air_quality")


def start_device_sessions(vehicle_df: DataFrame, store: Store) -> Job:
    """Emit each driving session once its device has been inactive for 30 minutes.

    By default Spark shuffles all of a device's rows to one task. Merging sessions before the
    shuffle reduces a high-volume device to one row per session and input partition.
    """
    session_window = F.session_window("ts", f"{telemetry.MAX_PAUSE_SECONDS} seconds")
    sessions = (
        shift_event_time(vehicle_df.filter(present(*EVENT_KEY)))
        .groupBy("device_id", session_window)
        .agg(
            count("*").alias("readings"),
            F.max(finite_or_null("speed")).alias("max_speed"),
        )
        .selectExpr(
            "device_id",
            "session_window.start AS session_start",
            "session_window.end AS session_end",
            "readings",
            "max_speed",
        )
    )
    with temporary_setting(vehicle_df.sparkSession, _MERGE_SESSIONS_LOCALLY, "true"):
        return store.append(restore_event_time(sessions), "device_sessions")


def start_merged_ticks(feeds: Mapping[Feed, DataFrame], store: Store) -> Job:
    """Emit one wide row per tick (device and timestamp) after a two-minute watermark delay.

    A single aggregation over all feeds replaces a chain of stream-stream joins. It keeps one
    state row per tick, and a tick missing from a feed is still emitted, with ``feeds`` below five.

    Each feed has its own watermark, and a tick is finalized when the slowest one passes it. A
    lagging feed therefore loses no data, but a stalled feed blocks all output.
    """
    feed_names = [feed.name for feed in feeds]
    combined = union_by_name(
        shift_event_time(telemetry.select_tick_struct(df, feed))
        for feed, df in feeds.items()
    )
    ticks = combined.groupBy(*EVENT_KEY).agg(
        *[F.max(name).alias(name) for name in feed_names]
    )
    feed_count = sum(isnotnull(name).cast("int") for name in feed_names).alias("feeds")
    wide_df = ticks.select(
        "device_id", "ts", feed_count, *[f"{name}.*" for name in feed_names]
    )
    return store.append(restore_event_time(wide_df), "whole_ticks")


@query
def stream_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the GPS feed into speed statistics per vehicle type and closed hourly window."""
    gps_df = stream_feed(spark, data_dir, GPS)
    return start_hourly_speed(gps_df, Store.scratch(spark, "hourly-speed")).result()


@query
def stream_sliding_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather feed into air quality per condition and closed one-hour sliding window."""
    weather_df = stream_feed(spark, data_dir, WEATHER)
    return start_sliding_air_quality(
        weather_df, Store.scratch(spark, "air-quality")
    ).result()


@query
def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vehicle feed into closed driving sessions."""
    vehicle_df = stream_feed(spark, data_dir, VEHICLE)
    return start_device_sessions(vehicle_df, Store.scratch(spark, "sessions")).result()


@query
def stream_whole_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all five feeds into one wide row per tick that every feed's watermark has passed."""
    feeds = {feed: stream_feed(spark, data_dir, feed) for feed in FEEDS}
    return start_merged_ticks(feeds, Store.scratch(spark, "whole-ticks")).result()
