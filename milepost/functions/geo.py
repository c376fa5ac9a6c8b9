"""Parse coordinates from location strings and compute distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    isnull,
    radians,
    sin,
    sqrt,
    substring_index,
    when,
)

from milepost.functions.json_text import NUMBER, WHITESPACE

EARTH_RADIUS_KM = 6371.0

_COORDINATE_PAIR_PATTERN = rf"\A{WHITESPACE}\[{WHITESPACE}{NUMBER}{WHITESPACE},{WHITESPACE}{NUMBER}{WHITESPACE}\]{WHITESPACE}\z"


def latitude(location: str) -> Column:
    """Extract the latitude from a ``[latitude,longitude]`` string. Assumes a valid location."""
    return substring_index(substring_index(location, ",", 1), "[", -1).try_cast(
        "double"
    )


def longitude(location: str) -> Column:
    """Extract the longitude from a ``[latitude,longitude]`` string. Assumes a valid location."""
    return substring_index(substring_index(location, ",", -1), "]", 1).try_cast(
        "double"
    )


def is_coordinate_pair(location: str) -> Column:
    """Check whether the location is a JSON array of exactly two numbers."""
    return col(location).rlike(_COORDINATE_PAIR_PATTERN)


def is_valid_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def location_status(location: str) -> Column:
    """Classify a location string as ``ok``, ``missing``, ``malformed`` or ``out_of_range``."""
    return (
        when(isnull(location), "missing")
        .when(~is_coordinate_pair(location), "malformed")
        .when(is_valid_coordinate(latitude(location), longitude(location)), "ok")
        .otherwise("out_of_range")
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    # Clamp the half chord: rounding error can push it just above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def km_between(a: Column, b: Column) -> Column:
    """Return ``distance_km`` between two structs with ``latitude`` and ``longitude`` fields."""
    return distance_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def to_cartesian_km(point: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in km."""
    lat_rad = radians(point["latitude"])
    lon_rad = radians(point["longitude"])
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )


def grid_cell(degrees: Column | str, cells_per_degree: int) -> Column:
    """Return the grid cell index of a latitude or longitude."""
    degrees = col(degrees) if isinstance(degrees, str) else degrees
    return floor(degrees * cells_per_degree).cast("int")
