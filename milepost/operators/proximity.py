"""Spatiotemporal proximity predicates, and grid indexes that turn them into equi-joins.

A *place* is a struct of ``ts``, ``latitude`` and ``longitude``. The grids use time and 3D
Cartesian coordinates rather than degrees, so the poles and the antimeridian need no special
handling. Chord distance never exceeds great-circle distance, so a grid never misses a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    greatest,
    hypot,
    lit,
    sequence,
    xxhash64,
)

from milepost.functions import clock, geo

AXES = ("t", "x", "y", "z")
# Tolerance added to every threshold (kilometres or seconds) so that rounding cannot drop a match.
MARGIN = 1e-3


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum distance and time difference between two places, both inclusive."""

    km: float
    seconds: int

    def spans(self, a: Column, b: Column) -> Column:
        """Check whether two places are within the threshold of each other."""
        is_within_time = F.abs(clock.seconds_between(a["ts"], b["ts"])) <= self.seconds
        return is_within_time & (geo.km_between(a, b) <= self.km)

    def may_span(self, a: Column, b: Column) -> Column:
        """Check whether two bounding boxes (``low``/``high`` corners) are within the threshold."""
        t, x, y, z = [
            greatest(a["low"][n] - b["high"][n], b["low"][n] - a["high"][n], lit(0.0))
            for n in AXES
        ]
        return (t <= self.seconds + MARGIN) & (
            hypot(hypot(x, y), z) <= self.km + MARGIN
        )


def coordinates(place: Column) -> list[Column]:
    """Return a place's coordinates along ``AXES``: time in seconds and position in kilometres."""
    return [place["ts"].cast("double"), *geo.to_cartesian_km(place)]


@dataclass(frozen=True)
class Grid:
    """A grid index whose blocks are ``width`` radii wide along each axis."""

    radii: Sequence[float]
    width: int

    def in_own_block(self, df: DataFrame, point: Sequence[Column]) -> DataFrame:
        """Add the ``_block`` that contains each row's point."""
        indexes = [
            floor(coord / (self.width * radius))
            for coord, radius in zip(point, self.radii)
        ]
        return df.withColumn("_block", xxhash64(*indexes))

    def in_near_blocks(self, df: DataFrame, point: Sequence[Column]) -> DataFrame:
        """Replicate each row to every ``_block`` within the radii of its point."""
        index_cols = [f"_block_{axis}" for axis in AXES]
        for name, coord, radius in zip(index_cols, point, self.radii):
            bounds = [
                floor((coord + r) / (self.width * radius)) for r in (-radius, radius)
            ]
            df = df.withColumn(name, explode(sequence(*bounds)))
        return df.withColumn("_block", xxhash64(*index_cols)).drop(*index_cols)
