"""Road analytics from fleet telemetry: route positions, speeds, travel times and traffic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from milepost import route, telemetry
from milepost.feeds import EVENT_KEY, TRAFFIC, VEHICLE
from milepost.functions import clock, geo
from milepost.functions.values import all_of, is_finite, present
from milepost.operators import ordered
from milepost.operators.paths import CELL, shortest_path_costs
from milepost.operators.ranks import summarize_with_percentiles
from milepost.registry import query
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_feed

ON_ROUTE_KM = 2.0
TRAVEL_CELLS_PER_DEGREE = 20


@query
def nearest_waypoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix's nearest waypoint on the planned route and the distance to it."""
    fixes_df = telemetry.fixes(read_feed(spark, data_dir, VEHICLE))
    matched_df = route.with_nearest_waypoint(fixes_df)
    return matched_df.select("device_id", "ts", "waypoint_no", "distance_km")


@query
def route_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and speed within 2 km of each waypoint to find slow route segments."""
    finite_speed_df = read_feed(spark, data_dir, VEHICLE).filter(is_finite("speed"))
    positions_df = telemetry.filter_valid_locations(
        telemetry.deduplicate_records(finite_speed_df, VEHICLE)
    )
    readings_df = route.with_nearest_waypoint(positions_df, ON_ROUTE_KM)
    profile_df = summarize_with_percentiles(
        readings_df.select("waypoint_no", "device_id", "speed"),
        ["waypoint_no"],
        [
            count("*").alias("readings"),
            count_distinct("device_id").alias("devices"),
            avg("speed").alias("mean_speed"),
        ],
        "speed",
        {"median_speed": 0.5},
    )
    route_profile_df = route.waypoints(spark).join(profile_df, "waypoint_no", "left")
    return route_profile_df.fillna(0, ["readings", "devices"])


def compute_cell_transitions(fixes_df: DataFrame) -> DataFrame:
    """Compute the mean travel time in seconds between adjacent grid cells, as ``cost``.

    A transition lasts from a device's first fix in one cell to its first fix in the next.
    """
    ordering = ordered.order_by_time("device_id")
    cell_cols = [
        geo.grid_cell(coordinate, TRAVEL_CELLS_PER_DEGREE).alias(axis)
        for coordinate, axis in zip(telemetry.POSITION_COLUMNS, CELL)
    ]
    visits_df = materialize(
        ordered.get_changed_rows(
            fixes_df.select(*EVENT_KEY, *cell_cols), ordering, CELL
        ),
        "visits",
    )

    previous = col("previous")
    is_adjacent = all_of(F.abs(previous[axis] - col(axis)) <= 1 for axis in CELL)
    return (
        ordered.with_previous_row(visits_df, ordering, ["ts", *CELL])
        .filter(is_adjacent & telemetry.follows_without_pause(previous, struct("ts")))
        .groupBy(
            previous["cell_lat"].alias("from_lat"),
            previous["cell_lon"].alias("from_lon"),
            *CELL,
        )
        .agg(avg(clock.seconds_between("previous.ts", "ts")).alias("cost"))
    )


@query
def fastest_time_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's minimum travel time to the destination from observed transitions."""
    transitions_df = compute_cell_transitions(
        telemetry.fixes(read_feed(spark, data_dir, VEHICLE))
    )
    target_cell = tuple(
        math.floor(degrees * TRAVEL_CELLS_PER_DEGREE) for degrees in route.DESTINATION
    )
    return shortest_path_costs(transitions_df, target_cell).withColumnRenamed(
        "cost", "travel_seconds"
    )


@query
def traffic_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each camera's sightings by UTC weekday (Monday is 1) and hour."""
    sighting_key = ("camera_id", *EVENT_KEY)
    hourly_df = (
        read_feed(spark, data_dir, TRAFFIC)
        .filter(present(*sighting_key))
        .groupBy(
            "camera_id",
            "device_id",
            clock.utc_date("ts").alias("event_date"),
            clock.utc_hour("ts").alias("event_hour"),
        )
        .agg(count_distinct("ts").alias("sightings"))
    )
    weekday = (F.weekday("event_date") + 1).alias("iso_weekday")
    weekday_hour_df = hourly_df.groupBy("camera_id", weekday, "event_hour").agg(
        F.sum("sightings").alias("sightings"),
        count_distinct("device_id").alias("devices"),
        count_distinct("event_date").alias("active_days"),
    )
    # After aggregation each window partition has at most 7 x 24 rows, even for a busy camera.
    camera_total = F.sum("sightings").over(Window.partitionBy("camera_id"))
    return weekday_hour_df.withColumn("camera_share", col("sightings") / camera_total)
