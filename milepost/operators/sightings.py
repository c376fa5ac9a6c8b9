"""Exact counts of the devices observed within a given distance and time of each place."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from milepost.frames import union_by_name
from milepost.functions import clock, geo
from milepost.functions.values import present
from milepost.operators.joins import salted_join
from milepost.operators.proximity import (
    AXES,
    MARGIN,
    Grid,
    ProximityThreshold,
    coordinates,
)
from milepost.operators.skew import find_hot_keys
from milepost.session import task_rows
from milepost.sources.scratch import materialize, materialize_with_metrics

_TASK_KEYS = ("_block", "_sightings", "_centres")
# Block widths as multiples of the threshold. A sighting maps to two narrow blocks per axis.
_WIDE, _NARROW = 16, 2
_NARROW_REPLICATION_FACTOR = 2 ** len(AXES)
# Up to this many pairs, brute-force comparison is faster than bisecting the centres again.
_BRUTE_FORCE_MAX_PAIRS = 30_000
# Tasks in dense areas are limited by runtime, not memory, so they get a fraction of the usual rows.
_TASK_ROWS_FRACTION = 0.1
_COUNTS_SCHEMA = (
    "place struct<ts bigint, latitude double, longitude double>, "
    "devices bigint, ticks bigint, split array<string>"
)

# Pickle the counting function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_within(
    sightings: DataFrame, centres: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Count distinct ``devices`` and ``ticks`` within ``threshold`` of each ``place`` in ``centres``.

    Each sighting has a non-null ``device_id`` and a ``place``. Centres with no match are omitted.

    Matching pairs grow quadratically with traffic, so they are never materialized. Each task
    receives the centres of one block and the sightings in and around it, and returns only counts.
    """
    combined = union_by_name(
        [sightings.select("device_id", "place"), centres.select("place")]
    )
    places, metrics = materialize_with_metrics(combined.distinct(), "places")
    places = places.withColumns(dict(zip(AXES, coordinates(col("place")))))
    blocks = _assign_blocks(places, metrics["rows"], threshold)

    chord_km = (
        2 * geo.EARTH_RADIUS_KM * math.sin(threshold.km / (2 * geo.EARTH_RADIUS_KM))
    )
    max_micros = threshold.seconds * clock.MICROS_PER_SECOND

    def count_group(table: pa.Table) -> pa.Table:
        return _count_in_task(table, chord_km, max_micros)

    partial_counts = (
        _assign_bounded_tasks(
            blocks, find_hot_keys(blocks, ["_block"], metrics["rows"])
        )
        .withColumn("place", col("place").withField("ts", unix_micros("place.ts")))
        .select(*_TASK_KEYS, "device_id", "is_split", "place", "x", "y", "z")
        .groupBy(*_TASK_KEYS)
        .applyInArrow(count_group, _COUNTS_SCHEMA)
        .withColumn("place", col("place").withField("ts", timestamp_micros("place.ts")))
    )
    # Devices split across tasks are returned as ids and deduplicated to avoid double counting.
    split_device_count = size(array_distinct(flatten(collect_set("split"))))
    return partial_counts.groupBy("place").agg(
        (F.sum("devices") + split_device_count).alias("devices"),
        F.sum("ticks").alias("ticks"),
    )


def _assign_blocks(
    places: DataFrame, row_count: int, threshold: ProximityThreshold
) -> DataFrame:
    """Assign each centre to a ``_block`` and replicate each sighting to its nearby blocks.

    Wide blocks keep replication low. Blocks with too many centres are subdivided into narrow
    ones, so that their sightings are compared only with nearby centres.
    """

    def assign_to_grid(df: DataFrame, width: int) -> DataFrame:
        grid = Grid([threshold.seconds + MARGIN] + 3 * [threshold.km + MARGIN], width)
        coords = list(map(col, AXES))
        is_centre = isnull("device_id")
        centres = grid.in_own_block(df.filter(is_centre), coords)
        return centres.union(grid.in_near_blocks(df.filter(~is_centre), coords))

    wide_df = assign_to_grid(places, _WIDE)
    max_centres = _NARROW_REPLICATION_FACTOR * _rows_per_part(places)
    if row_count <= max_centres:
        return wide_df
    centre_counts = wide_df.filter(isnull("device_id")).groupBy("_block").count()
    dense_blocks, metrics = materialize_with_metrics(
        centre_counts.filter(col("count") > max_centres), "crowds"
    )
    if not metrics["rows"]:
        return wide_df
    hot_keys = find_hot_keys(wide_df, ["_block"])
    dense_df, sparse_df = (
        salted_join(wide_df, dense_blocks, ["_block"], how, hot_keys)
        for how in ("left_semi", "left_anti")
    )
    narrow_df = assign_to_grid(dense_df.withColumnRenamed("_block", "_wide"), _NARROW)
    narrow_df = narrow_df.withColumn("_block", xxhash64("_wide", "_block")).drop(
        "_wide"
    )
    return sparse_df.unionByName(narrow_df)


def _rows_per_part(df: DataFrame) -> int:
    return math.ceil(task_rows(df.sparkSession) * _TASK_ROWS_FRACTION)


def _assign_bounded_tasks(blocks: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Bucket each block's sightings and centres, replicating rows to cover every bucket pair.

    Sightings are bucketed by device so that distinct device counts are additive. A device with
    too many rows for one task is flagged ``is_split`` and bucketed by timestamp as well.
    """
    max_rows = _rows_per_part(blocks)
    row_count = col("count")
    is_centre = isnull("device_id")
    block_sizes = (
        blocks.groupBy("_block", "device_id")
        .count()
        .groupBy("_block")
        .agg(
            ceil(F.sum(when(~is_centre, row_count)) / max_rows).alias("sighting_parts"),
            ceil(F.sum(when(is_centre, row_count)) / max_rows).alias("centre_parts"),
            collect_list(when(row_count > max_rows, col("device_id"))).alias("split"),
        )
        .filter(present("sighting_parts", "centre_parts"))
    )

    def assign_buckets(
        num_buckets_col: str, is_hashed_side: Column, *keys: Column | str
    ) -> Column:
        bucket = array(pmod(xxhash64(*keys), col(num_buckets_col)))
        return explode(
            when(is_hashed_side, bucket).otherwise(
                sequence(lit(0), col(num_buckets_col) - 1)
            )
        )

    is_split = array_contains("split", col("device_id"))
    split_ts = when(is_split, col("place.ts"))
    return (
        salted_join(
            blocks,
            materialize(block_sizes, "block-sizes"),
            ["_block"],
            hot_keys=hot_keys,
        )
        .withColumn("is_split", is_split)
        .withColumn(
            "_sightings",
            assign_buckets("sighting_parts", ~is_centre, "device_id", split_ts),
        )
        .withColumn("_centres", assign_buckets("centre_parts", is_centre, "place"))
    )


def _count_in_task(table: pa.Table, chord_km: float, max_micros: int) -> pa.Table:
    centres = table.filter(pc.is_null(table["device_id"]))
    sightings = table.filter(pc.is_valid(table["device_id"]))
    counter = _SightingCounter(centres, sightings, chord_km, max_micros)
    if len(centres):
        counter.descend(
            np.arange(len(centres)),
            np.arange(len(sightings)),
            np.ones(len(sightings), bool),
        )
    counts = {
        "place": centres["place"],
        "devices": counter.device_counts,
        "ticks": counter.tick_counts,
        "split": pa.array(counter.split_devices, pa.list_(pa.string())),
    }
    return pa.table(counts).filter(counter.tick_counts > 0)


class _SightingCounter:
    """Counts the sightings near each centre in one task by recursively bisecting the centres.

    A sighting within the threshold of all centres in a subset, or of none, is counted or pruned
    for the whole subset at once. This avoids comparing every pair, even in dense areas.
    """

    def __init__(
        self, centres: pa.Table, sightings: pa.Table, chord_km: float, max_micros: int
    ):
        self._chord_km = chord_km
        self._micros = max_micros
        # Use a nearby epoch so that microsecond offsets are exactly representable as doubles.
        epoch = centres["place"][0]["ts"].as_py() if len(centres) else 0
        self._centres = _points(centres, epoch)
        points = _points(sightings, epoch)

        self._names = pc.unique(sightings["device_id"])
        split_device_ids = sightings["device_id"].filter(sightings["is_split"])
        self._is_split = np.asarray(pc.is_in(self._names, split_device_ids))
        device_idx = pc.index_in(sightings["device_id"], self._names).to_numpy()
        order = np.lexsort((points[0], device_idx))
        self._points = points.take(order, axis=1)
        self._devices = device_idx[order]
        key_changed = np.diff([self._devices, self._points[0]], prepend=np.nan) != 0
        self._ticks = key_changed.any(axis=0).cumsum()

        self.device_counts = np.zeros(len(centres), np.int64)
        self.tick_counts = np.zeros(len(centres), np.int64)
        self.split_devices: list[list[str]] = [[] for _ in range(len(centres))]

    def descend(
        self, centres: np.ndarray, sightings: np.ndarray, is_new: np.ndarray
    ) -> None:
        """Recursively count sightings near ``centres``; ``is_new`` flags those of uncounted devices."""
        centre_points = self._centres.take(centres, axis=1)
        points = self._points.take(sightings, axis=1)
        if len(centres) == 1 or len(centres) * len(sightings) <= _BRUTE_FORCE_MAX_PAIRS:
            self._add(
                centres,
                sightings,
                is_new,
                self._within(centre_points[:, :, None] - points[:, None]),
            )
            return

        bbox_min = centre_points.min(axis=1, keepdims=True)
        bbox_max = centre_points.max(axis=1, keepdims=True)
        max_offsets = np.maximum(points - bbox_min, bbox_max - points)
        in_time = self._in_time(max_offsets)
        in_range = self._in_range(max_offsets)
        matches_all = in_time & in_range
        may_match = self._within(points - points.clip(bbox_min, bbox_max))
        self._add(centres, sightings, is_new, matches_all[None])

        tick_ids = self._ticks[sightings]
        device_idx = self._devices[sightings]
        is_unresolved = may_match & ~np.isin(tick_ids, tick_ids[matches_all])
        is_new = is_new & ~np.isin(device_idx, device_idx[matches_all])
        if is_unresolved.any():
            # Bisect along the widest axis, weighted by how many sightings it leaves unresolved.
            time_weight = (is_unresolved & ~in_time).sum() / self._micros
            space_weight = (is_unresolved & ~in_range).sum() / self._chord_km
            axis = (
                (bbox_max - bbox_min).ravel() * [time_weight, *3 * [space_weight]]
            ).argmax()
            for half in np.array_split(centres[centre_points[axis].argsort()], 2):
                self.descend(half, sightings[is_unresolved], is_new[is_unresolved])

    def _within(self, offsets: np.ndarray) -> np.ndarray:
        return self._in_time(offsets) & self._in_range(offsets)

    def _in_time(self, offsets: np.ndarray) -> np.ndarray:
        return abs(offsets[0]) <= self._micros

    def _in_range(self, offsets: np.ndarray) -> np.ndarray:
        _, x, y, z = offsets
        return x * x + y * y + z * z <= self._chord_km**2

    def _add(
        self,
        centres: np.ndarray,
        sightings: np.ndarray,
        is_new: np.ndarray,
        match_mask: np.ndarray,
    ) -> None:
        """Update counts. ``match_mask`` has shape (centres, sightings), or one row for all centres."""
        self.tick_counts[centres] += _any_per_id(match_mask, self._ticks[sightings])[
            0
        ].sum(axis=1)
        device_matches, device_idx = _any_per_id(
            match_mask & is_new, self._devices[sightings]
        )
        is_split = self._is_split[device_idx]
        self.device_counts[centres] += device_matches[:, ~is_split].sum(axis=1)
        for column in np.flatnonzero(is_split):
            device_id = self._names[device_idx[column]].as_py()
            for centre in centres[
                np.broadcast_to(device_matches[:, column], centres.shape)
            ]:
                self.split_devices[centre].append(device_id)


def _points(table: pa.Table, epoch: int) -> np.ndarray:
    time_offsets = pc.struct_field(table["place"], "ts").to_numpy() - epoch
    return np.array([time_offsets, *(table[axis].to_numpy() for axis in "xyz")], float)


def _any_per_id(mask: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the columns of ``mask`` by id with logical OR. ``ids`` must be sorted ascending."""
    group_starts = np.flatnonzero(np.diff(ids, prepend=-1))
    return np.logical_or.reduceat(mask, group_starts, axis=1), ids[group_starts]
