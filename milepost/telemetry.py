"""Cleaned views of the stored telemetry, shared across jobs.

The feeds contain duplicates, nulls and multiple records per tick (device and timestamp). Each
view resolves these deterministically, regardless of row order or duplicates, and reduces its
input before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from milepost import route
from milepost.feeds import EMERGENCY, GPS, EVENT_KEY, TRAFFIC, VEHICLE, WEATHER, Feed
from milepost.functions import clock, geo
from milepost.functions.values import digest, is_finite, pushdown_barrier, present
from milepost.operators import ordered
from milepost.operators.joins import salted_join
from milepost.sources.scratch import materialize

# A longer gap between records ends a journey, a stop or a driving session.
MAX_PAUSE_SECONDS = 30 * clock.MINUTE

VEHICLE_ATTRIBUTES = ("make", "model", "model_year", "fuel_type")
POSITION_COLUMNS = ("latitude", "longitude")

_TICK_COLUMNS_BY_FEED = {
    VEHICLE: ("location", "speed AS vehicle_speed"),
    GPS: ("speed AS gps_speed", "vehicle_type"),
    TRAFFIC: ("camera_id",),
    WEATHER: ("temperature", "weather_condition"),
    EMERGENCY: ("incident_type", "incident_status", "severity"),
}


def hash_large_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace each large text column with its SHA-256 hash, which is enough to compare rows."""
    large_columns = [field.column for field in feed.fields if field.bulky]
    return df.withColumns({column: digest(column) for column in large_columns})


def deduplicate_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``hash_large_columns`` and drop exact duplicate rows."""
    return hash_large_columns(df, feed).distinct()


def max_row_per_key(df: DataFrame, keys: tuple[str, ...], *columns: str) -> DataFrame:
    """Return ``columns`` of the maximum row per non-null key, comparing those columns in order."""
    max_rows = (
        df.filter(present(*keys))
        .groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("row"))
    )
    return max_rows.select(*keys, "row.*")


def ticks(df: DataFrame) -> DataFrame:
    """Return the distinct ticks of a feed."""
    return df.filter(present(*EVENT_KEY)).select(*EVENT_KEY).distinct()


def tick_speeds(df: DataFrame) -> DataFrame:
    """Return the maximum finite ``speed`` per tick, omitting ticks that have none."""
    valid_speeds = df.filter(present(*EVENT_KEY) & is_finite("speed"))
    return valid_speeds.groupBy(*EVENT_KEY).agg(F.max("speed").alias("speed"))


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep rows with a valid location and add ``latitude`` and ``longitude`` columns."""
    parsed = df.filter(geo.is_coordinate_pair("location")).withColumns(
        {
            "latitude": pushdown_barrier(geo.latitude("location")),
            "longitude": pushdown_barrier(geo.longitude("location")),
        }
    )
    return parsed.filter(geo.is_valid_coordinate(*POSITION_COLUMNS))


def fixes(vehicle_df: DataFrame) -> DataFrame:
    """Return one valid position per tick, breaking ties by lowest latitude, then longitude."""
    positions = filter_valid_locations(vehicle_df.filter(present(*EVENT_KEY)))
    min_position = F.min(struct(*POSITION_COLUMNS)).alias("position")
    return (
        positions.groupBy(*EVENT_KEY).agg(min_position).select(*EVENT_KEY, "position.*")
    )


def follows_without_pause(before: Column, after: Column) -> Column:
    """Check whether the ``ts`` fields of two structs are close enough to belong to one journey."""
    return clock.seconds_between(before["ts"], after["ts"]) <= MAX_PAUSE_SECONDS


def split_journeys(device_fixes: DataFrame) -> DataFrame:
    """Split each device's ``fixes`` into journeys at long gaps, with the first arrival time if any."""
    runs = ordered.collapse_runs(
        device_fixes,
        ordered.order_by_time("device_id"),
        POSITION_COLUMNS,
        follows_without_pause,
        step=geo.km_between,
        mark=route.has_arrived(*map(col, POSITION_COLUMNS)),
    )
    return runs.selectExpr(
        "device_id",
        "first.ts AS start_ts",
        "last.ts AS end_ts",
        "size AS fixes",
        "length AS distance_km",
        "first_mark AS arrived_ts",
    )


def first_arrivals(vehicle_df: DataFrame) -> DataFrame:
    """Return the first arrival time (``arrived_ts``) of each device that reached the destination."""
    at_destination = filter_valid_locations(vehicle_df).filter(
        route.has_arrived(*map(col, POSITION_COLUMNS))
    )
    return materialize(
        at_destination.groupBy("device_id").agg(F.min("ts").alias("arrived_ts")),
        "arrivals",
    )


def with_is_en_route(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``is_en_route``: true for ticks before the device's first arrival, or if it never arrived."""
    joined = salted_join(records, arrivals, ["device_id"], "left", has_copies=True)
    is_en_route = present(*EVENT_KEY) & expr("arrived_ts IS NULL OR ts < arrived_ts")
    return joined.withColumn("is_en_route", is_en_route).drop("arrived_ts")


def filter_before_arrival(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep records from strictly before their device's ``first_arrivals`` entry, if it has one."""
    return with_is_en_route(records, arrivals).filter("is_en_route").drop("is_en_route")


def select_tick_struct(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the event key and the feed's merged-tick columns as a struct named after the feed."""
    struct_expr = f"struct({', '.join(_TICK_COLUMNS_BY_FEED[feed])}) AS {feed.name}"
    return df.filter(present(*EVENT_KEY)).selectExpr(*EVENT_KEY, struct_expr)


def current_vehicles(vehicle_df: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Return ``attributes`` from each device's latest row with a non-null ``make``."""
    with_make = vehicle_df.filter(present("ts", "make"))
    return max_row_per_key(with_make, ("device_id",), "ts", *attributes).drop("ts")


def filter_incident_reports(emergency_df: DataFrame) -> DataFrame:
    """Keep emergency rows that report an incident. Most ticks have the incident type ``"None"``."""
    return emergency_df.filter(col("incident_type") != "None")


def incident_places(emergency_df: DataFrame) -> DataFrame:
    """Return each incident's ``place``: the time and position of its first valid-location report."""
    reports = filter_valid_locations(
        filter_incident_reports(emergency_df).filter(present("incident_id", "ts"))
    )
    return reports.groupBy("incident_id").agg(
        F.min(struct("ts", *POSITION_COLUMNS)).alias("place")
    )
