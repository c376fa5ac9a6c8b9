"""Incident analytics: active incidents, aggregates, nearby vehicles and spatial clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from milepost import telemetry
from milepost.feeds import EMERGENCY, GPS, SEVERITIES, EVENT_KEY, VEHICLE
from milepost.frames import union_by_name
from milepost.functions import clock, geo
from milepost.functions.values import is_finite, present
from milepost.operators import ordered
from milepost.operators.graphs import with_component_totals
from milepost.operators.joins import salted_join
from milepost.operators.linkage import cluster_by_distance
from milepost.operators.proximity import ProximityThreshold
from milepost.operators.sightings import count_within
from milepost.operators.skew import find_hot_keys
from milepost.registry import query
from milepost.sources.scratch import materialize_with_metrics
from milepost.sources.tables import read_feed

REACTION_SECONDS = 10 * clock.MINUTE
NEAR_INCIDENT_THRESHOLD = ProximityThreshold(km=1.0, seconds=5 * clock.MINUTE)
SAME_EVENT_THRESHOLD = ProximityThreshold(km=1.0, seconds=2 * clock.MINUTE)
HOTSPOT_CELLS_PER_DEGREE = 100

_CUBE_DIMENSIONS = ("incident_type", "severity")
_GRAINS = {
    "type_severity": _CUBE_DIMENSIONS,
    "type": _CUBE_DIMENSIONS[:1],
    "severity": _CUBE_DIMENSIONS[1:],
    "total": (),
}


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.filter_incident_reports(read_feed(spark, data_dir, EMERGENCY))


def _read_incident_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.incident_places(read_feed(spark, data_dir, EMERGENCY))


@query
def active_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active report for each incident that has not been resolved since."""
    status = col("incident_status")
    report = struct("ts", "incident_type", "severity", "device_id", "location")
    return (
        _reports(spark, data_dir)
        .filter(present("incident_id", "ts") & status.isin("Active", "Resolved"))
        .groupBy("incident_id")
        .agg(
            F.max(when(status == "Active", report)).alias("active"),
            F.max(when(status == "Resolved", col("ts"))).alias("resolved_ts"),
        )
        .filter("resolved_ts IS NULL OR resolved_ts < active.ts")
        .select("incident_id", "active.*")
    )


@query
def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency reports, incidents and devices by type and severity, with all subtotals."""
    records = read_feed(spark, data_dir, EMERGENCY)
    cell = struct(*_CUBE_DIMENSIONS)
    report_counts = (
        telemetry.deduplicate_records(records, EMERGENCY)
        .groupBy(*_CUBE_DIMENSIONS)
        .count()
    )
    report_counts = report_counts.select(array(cell).alias("cells"), "count")

    # Shuffle each id once instead of once per grain. Its set of cells is bounded by the cube size.
    ids = records.unpivot(
        list(_CUBE_DIMENSIONS), ["incident_id", "device_id"], "kind", "member"
    )
    ids = ids.filter(present("member")).groupBy("kind", "member")
    ids = ids.agg(collect_set(cell).alias("cells"))

    grouping_keys = inline(
        array_distinct(flatten(transform("cells", _cube_grouping_keys)))
    )
    return (
        union_by_name([report_counts, ids])
        .select("kind", "count", grouping_keys)
        .groupBy("grain", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("count").alias("reports"),
            count_if(col("kind") == "incident_id").alias("incidents"),
            count_if(col("kind") == "device_id").alias("devices"),
        )
    )


def _cube_grouping_keys(cell: Column) -> Column:
    """Return the grouping key at each cube grain for a (type, severity) cell."""

    def build_key(grain: str) -> Column:
        dimensions = (
            when(lit(name in _GRAINS[grain]), cell[name]).alias(name)
            for name in _CUBE_DIMENSIONS
        )
        return struct(lit(grain).alias("grain"), *dimensions)

    return array(*map(build_key, _GRAINS))


@query
def incident_severity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident reports by day and type, with one column per severity."""
    reports = telemetry.deduplicate_records(
        _reports(spark, data_dir).filter(present("ts")), EMERGENCY
    )
    severity = col("severity")
    return reports.groupBy(
        clock.utc_date("ts").alias("event_date"), "incident_type"
    ).agg(
        *[
            count_if(severity == name).alias(f"{name.lower()}_reports")
            for name in SEVERITIES
        ],
        count_if(severity.isNull() | ~severity.isin(*SEVERITIES)).alias(
            "other_reports"
        ),
    )


@query
def incident_free_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each device has vehicle ticks but no incident reports."""
    device_day_keys = ("device_id", clock.utc_date("ts").alias("event_date"))
    ticks = telemetry.ticks(read_feed(spark, data_dir, VEHICLE))
    active_days = ticks.groupBy(*device_day_keys).agg(count("*").alias("ticks"))
    incident_days = _reports(spark, data_dir).select(*device_day_keys).distinct()
    return active_days.join(incident_days, ["device_id", "event_date"], "left_anti")


@query
def speed_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a vehicle's mean GPS speed in the ten minutes before and after each incident it reported.

    To avoid a range join between incidents and ticks, each period's end is inserted into the
    device's timeline, where running sums give the totals for the trailing ten minutes.
    """
    incident_keys = ("incident_id", "device_id", "incident_ts")
    period_ends, metrics = materialize_with_metrics(
        _reports(spark, data_dir)
        .filter(present("incident_id", *EVENT_KEY))
        .groupBy("incident_id", "device_id")
        .agg(F.min("ts").alias("incident_ts"))
        .withColumn(
            "ts",
            explode(
                array("incident_ts", clock.add_seconds("incident_ts", REACTION_SECONDS))
            ),
        ),
        "incident-periods",
    )
    readings = read_feed(spark, data_dir, GPS).filter(
        present(*EVENT_KEY) & is_finite("speed")
    )
    end_markers = period_ends.select(*EVENT_KEY, lit(True).alias("asked"))
    timeline = (
        union_by_name([readings.select(*EVENT_KEY, "speed"), end_markers])
        .groupBy(*EVENT_KEY)
        .agg(F.max("speed").alias("speed"), F.max("asked").alias("asked"))
    )
    trailing_totals = ordered.with_trailing_totals(
        timeline, ["device_id"], "speed", REACTION_SECONDS
    )
    hot_keys = find_hot_keys(period_ends, EVENT_KEY, metrics["rows"])
    periods = salted_join(
        period_ends, trailing_totals.filter("asked"), EVENT_KEY, hot_keys=hot_keys
    )

    # The period after an incident is end-inclusive; the period before it is end-exclusive.
    is_after = col("ts") > col("incident_ts")
    end_speed = when(is_after, col("speed"))
    tick_count = col("trailing_count") + end_speed.isNotNull().cast("long")
    mean_speed = try_divide(col("trailing_sum") + zeroifnull(end_speed), tick_count)
    return periods.groupBy(*incident_keys).agg(
        F.max(when(~is_after, tick_count)).alias("ticks_before"),
        F.max(when(~is_after, mean_speed)).alias("mean_speed_before"),
        F.max(when(is_after, tick_count)).alias("ticks_after"),
        F.max(when(is_after, mean_speed)).alias("mean_speed_after"),
    )


@query
def vehicles_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct devices and ticks within 1 km and 5 minutes of each incident."""
    incidents, metrics = materialize_with_metrics(
        _read_incident_places(spark, data_dir), "incident-places"
    )
    positions = telemetry.filter_valid_locations(
        read_feed(spark, data_dir, VEHICLE).filter(present(*EVENT_KEY))
    )
    sightings = positions.withColumn("place", struct("ts", *telemetry.POSITION_COLUMNS))
    counts = count_within(sightings, incidents, NEAR_INCIDENT_THRESHOLD)
    hot_keys = find_hot_keys(incidents, ["place"], metrics["rows"])
    return (
        salted_join(incidents, counts, ["place"], "left", hot_keys)
        .selectExpr("incident_id", "place.ts AS incident_ts", "devices", "ticks")
        .fillna(0, ["devices", "ticks"])
    )


@query
def group_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents reported within 1 km and 2 minutes of each other into road events."""
    events = cluster_by_distance(
        _read_incident_places(spark, data_dir), "incident_id", SAME_EVENT_THRESHOLD
    )
    return events.toDF("incident_id", "event_id", "event_size")


@query
def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells that each have at least the mean incident count."""
    cell = struct(
        geo.grid_cell("place.latitude", HOTSPOT_CELLS_PER_DEGREE).alias("cell_lat"),
        geo.grid_cell("place.longitude", HOTSPOT_CELLS_PER_DEGREE).alias("cell_lon"),
    )
    cell_counts, metrics = materialize_with_metrics(
        _read_incident_places(spark, data_dir)
        .groupBy(cell.alias("node"))
        .agg(count("*").alias("incidents")),
        "incident-cells",
        incidents=F.sum("incidents"),
    )
    dense_cells = cell_counts.filter(
        col("incidents") * metrics["rows"] >= lit(metrics["incidents"])
    )

    # Edges are undirected, so only four of the eight neighbouring cells need checking.
    neighbours = [
        struct(
            (col("node.cell_lat") + lat_offset).alias("cell_lat"),
            (col("node.cell_lon") + lon_offset).alias("cell_lon"),
        )
        for lat_offset, lon_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select(
        "node", explode(array(*neighbours)).alias("neighbour")
    ).join(dense_cells.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    component_aggs = [
        F.min("node").alias("hotspot"),
        F.sum("incidents").alias("hotspot_incidents"),
    ]
    return with_component_totals(dense_cells, edges, component_aggs).selectExpr(
        "node.*",
        "incidents",
        "hotspot.cell_lat AS hotspot_lat",
        "hotspot.cell_lon AS hotspot_lon",
        "hotspot_incidents",
    )
