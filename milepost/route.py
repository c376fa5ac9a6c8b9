"""The planned route: evenly spaced waypoints from an origin to a destination zone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from milepost.functions import geo
from milepost.functions.values import pushdown_barrier

# Latitude and longitude of London and Birmingham, and the number of equal legs between them.
ORIGIN = (51.5074, -0.1278)
DESTINATION = (52.4862, -1.8904)
NUM_LEGS = 100
APPROX_LENGTH_KM = 163.0

# Within this distance, curvature shifts a position's projection onto the route by less than
# half a leg, so the nearest waypoint is one of the two adjacent to the planar projection.
CORRIDOR_KM = 10.0

_NORTH = DESTINATION[0] - ORIGIN[0]
_EAST = DESTINATION[1] - ORIGIN[1]


def has_arrived(latitude: Column, longitude: Column) -> Column:
    """Check if a position is in the destination zone (at or past its corner on both axes)."""
    return (latitude >= DESTINATION[0]) & (longitude <= DESTINATION[1])


def km_to_destination(latitude: Column, longitude: Column) -> Column:
    """Return the great-circle distance to the corner of the destination zone."""
    return geo.distance_km(latitude, longitude, *map(lit, DESTINATION))


def waypoints(spark: SparkSession) -> DataFrame:
    """Return the route as ``(waypoint_no, latitude, longitude)``, including both endpoints."""
    latitude, longitude = _waypoint_position(col("id"))
    return spark.range(0, NUM_LEGS + 1, numPartitions=1).select(
        col("id").cast("int").alias("waypoint_no"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )


def with_nearest_waypoint(
    positions: DataFrame, max_distance_km: float = math.inf
) -> DataFrame:
    """Add the nearest ``waypoint_no`` and ``distance_km``, keeping rows within ``max_distance_km``.

    Positions inside the route corridor are compared with two candidate waypoints. Only those
    outside it fall back to a full search. Ties resolve to the lower waypoint number.
    """
    latitude = col("latitude")
    longitude = col("longitude")

    def build_candidate(waypoint_no: Column) -> Column:
        distance = geo.distance_km(
            latitude, longitude, *_waypoint_position(waypoint_no)
        )
        return struct(distance.alias("distance_km"), waypoint_no.alias("waypoint_no"))

    leg, nearest = col("_leg"), col("_nearest")
    matched_df = positions.withColumn(
        "_leg", _project_to_leg(latitude, longitude)
    ).withColumn("_nearest", least(build_candidate(leg), build_candidate(leg + 1)))
    if max_distance_km > CORRIDOR_KM:
        fallback = array_min(
            transform(sequence(lit(0), lit(NUM_LEGS)), build_candidate)
        )
        matched_df = matched_df.withColumn(
            "_nearest",
            when(nearest["distance_km"] <= CORRIDOR_KM, nearest).otherwise(fallback),
        )
    matched_df = matched_df.withColumn("_nearest", pushdown_barrier(nearest)).select(
        *positions.columns, "_nearest.*"
    )
    return matched_df.filter(col("distance_km") <= max_distance_km)


def _waypoint_position(waypoint_no: Column) -> tuple[Column, Column]:
    return (
        ORIGIN[0] + _NORTH * waypoint_no / NUM_LEGS,
        ORIGIN[1] + _EAST * waypoint_no / NUM_LEGS,
    )


def _project_to_leg(latitude: Column, longitude: Column) -> Column:
    """Return the nearest leg's index, using an equirectangular projection at the route midpoint."""
    east_weight = math.cos(math.radians(ORIGIN[0] + _NORTH / 2)) ** 2
    dot_product = (latitude - ORIGIN[0]) * _NORTH + (longitude - ORIGIN[1]) * (
        _EAST * east_weight
    )
    leg = floor(dot_product * (NUM_LEGS / (_NORTH**2 + _EAST**2 * east_weight)))
    return greatest(lit(0), least(leg, lit(NUM_LEGS - 1))).cast("int")
