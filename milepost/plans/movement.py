"""Device movement queries: positions, steps, journeys, stops and arrivals.

Rows are always ordered by event time, never by storage order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, struct, when, zeroifnull

from milepost import route, telemetry
from milepost.feeds import GPS, EVENT_KEY, VEHICLE
from milepost.functions import clock, geo
from milepost.operators import ordered
from milepost.registry import query
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_feed, read_feeds_union
from milepost.telemetry import POSITION_COLUMNS

# A vehicle below this speed is considered stationary. Negative speeds are error codes.
STATIONARY_THRESHOLD_MPH = 1

# GPS noise can put two fixes of a stationary vehicle this far apart.
RECEIVER_NOISE_KM = 0.2
MAX_PLAUSIBLE_SPEED_KMH = 250

SMOOTHING_TICKS = 5
SMOOTHING_SECONDS = 5 * clock.MINUTE


def _read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.fixes(read_feed(spark, data_dir, VEHICLE))


@query
def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vehicle row's location into latitude, longitude and a validation status."""
    is_valid = col("location_status") == "ok"
    return (
        read_feed(spark, data_dir, VEHICLE)
        .withColumn("location_status", geo.location_status("location"))
        .select(
            "id",
            "device_id",
            "ts",
            when(is_valid, geo.latitude("location")).alias("latitude"),
            when(is_valid, geo.longitude("location")).alias("longitude"),
            "location_status",
        )
    )


@query
def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time since each device's previous fix, plus cumulative distance."""
    steps_df = ordered.with_running_total(
        _read_fixes(spark, data_dir),
        ordered.order_by_time("device_id"),
        POSITION_COLUMNS,
        geo.km_between,
    )
    return steps_df.select(
        "device_id",
        "ts",
        col("step").alias("step_km"),
        clock.seconds_between("previous.ts", "ts").alias("step_seconds"),
        col("total").alias("total_km"),
    )


@query
def implausible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly fast steps, which indicate a receiver fault or devices sharing an id."""
    current = struct("ts", *POSITION_COLUMNS)
    previous = col("previous")
    steps_df = ordered.with_previous_row(
        _read_fixes(spark, data_dir),
        ordered.order_by_time("device_id"),
        ["ts", *POSITION_COLUMNS],
    )
    elapsed_hours = clock.seconds_between("previous_ts", "ts") / clock.HOUR
    return (
        steps_df.select(
            "device_id",
            "ts",
            previous["ts"].alias("previous_ts"),
            geo.km_between(previous, current).alias("step_km"),
        )
        .withColumn("implied_kmh", col("step_km") / elapsed_hours)
        .filter(
            (col("step_km") > RECEIVER_NOISE_KM)
            & (col("implied_kmh") > MAX_PLAUSIBLE_SPEED_KMH)
        )
    )


@query
def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's times, distance and arrival, splitting on gaps over 30 minutes."""
    return telemetry.split_journeys(_read_fixes(spark, data_dir))


@query
def geofence_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry into the destination geofence, numbered per device."""
    ordering = ordered.order_by_time("device_id")

    is_inside = route.has_arrived(*map(col, POSITION_COLUMNS))
    fixes_df = _read_fixes(spark, data_dir).withColumn("inside", is_inside)
    arrivals_df = (
        ordered.get_changed_rows(fixes_df, ordering, ["inside"])
        .filter("inside")
        .drop("inside")
    )
    numbered_df = ordered.with_running_aggregate(
        materialize(arrivals_df, "arrivals"),
        ordering,
        ordered.SUM,
        {"arrival_no": lit(1)},
    )
    return numbered_df.select("device_id", "arrival_no", "ts", *POSITION_COLUMNS)


@query
def take_until_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feeds' records from strictly before their device first reached the destination.

    All records are kept for a device that never arrives.
    """
    arrivals_df = telemetry.first_arrivals(read_feed(spark, data_dir, VEHICLE))
    records_df = read_feeds_union(spark, data_dir, "id", "device_id", "ts")
    return telemetry.filter_before_arrival(records_df, arrivals_df)


@query
def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive ticks in which a vehicle was stationary."""

    def is_stationary(tick: Column) -> Column:
        return (tick["speed"] >= 0) & (tick["speed"] < STATIONARY_THRESHOLD_MPH)

    def is_same_run(previous: Column, current: Column) -> Column:
        return (
            is_stationary(previous) == is_stationary(current)
        ) & telemetry.follows_without_pause(previous, current)

    speeds_df = telemetry.tick_speeds(read_feed(spark, data_dir, VEHICLE))
    runs_df = ordered.collapse_runs(
        speeds_df, ordered.order_by_time("device_id"), ["speed"], is_same_run
    )
    return runs_df.filter(is_stationary(col("first")) & (col("size") >= 2)).select(
        "device_id",
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        col("size").alias("ticks"),
        clock.seconds_between("first.ts", "last.ts").alias("stop_seconds"),
    )


@query
def moving_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-tick and five-minute trailing averages of each device's GPS speed."""
    speeds_df = telemetry.tick_speeds(read_feed(spark, data_dir, GPS))
    speeds_df = ordered.with_recent_values(
        speeds_df,
        ordered.order_by_time("device_id"),
        "speed",
        SMOOTHING_TICKS,
        "recent",
    )
    recent_sum = sum(zeroifnull(get("recent", i)) for i in range(SMOOTHING_TICKS))
    speeds_df = speeds_df.select(
        *EVENT_KEY, "speed", (recent_sum / size("recent")).alias("mean_5_ticks")
    )

    tick_count = col("trailing_count") + 1
    return ordered.with_trailing_totals(
        speeds_df, ["device_id"], "speed", SMOOTHING_SECONDS
    ).select(
        "device_id",
        "ts",
        "speed",
        "mean_5_ticks",
        ((col("trailing_sum") + col("speed")) / tick_count).alias("mean_5_minutes"),
        tick_count.alias("ticks_5_minutes"),
    )
