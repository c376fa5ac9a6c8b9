"""Fleet reports: device-to-vehicle assignments, latest positions and speed statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    grouping,
    stddev_samp,
    try_divide,
    when,
)

from milepost import telemetry
from milepost.feeds import GPS, EVENT_KEY, VEHICLE
from milepost.functions import clock
from milepost.functions.values import finite_or_null, is_finite, present
from milepost.operators import ordered
from milepost.operators.ranks import summarize_with_percentiles, with_ranks
from milepost.registry import query
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_feed
from milepost.telemetry import VEHICLE_ATTRIBUTES


def _gps_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_readings = read_feed(spark, data_dir, GPS).filter(is_finite("speed"))
    return telemetry.deduplicate_records(valid_readings, GPS)


@query
def latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, speed and heading from each device's latest record."""
    valid_records = read_feed(spark, data_dir, VEHICLE).filter(present("ts"))
    state_cols = ("ts", "id", "location", "speed", "direction")
    return telemetry.max_row_per_key(valid_records, ("device_id",), *state_cols)


@query
def device_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 device dimension: vehicle attributes with their validity intervals."""
    valid_records = read_feed(spark, data_dir, VEHICLE).filter(
        present(*VEHICLE_ATTRIBUTES)
    )
    ticks = telemetry.max_row_per_key(valid_records, EVENT_KEY, *VEHICLE_ATTRIBUTES)
    changes = ordered.get_changed_rows(
        ticks, ordered.order_by_time("device_id"), VEHICLE_ATTRIBUTES
    )
    changes = materialize(changes, "vehicle-changes")
    latest_first = ordered.order_by_time("device_id", descending=True)
    return ordered.with_previous_row(changes, latest_first, ["ts"], "next").selectExpr(
        "device_id", "ts AS valid_from", "next.ts AS valid_to", *VEHICLE_ATTRIBUTES
    )


@query
def gps_speed_by_vehicle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GPS speeds by the make and model of each device's current vehicle.

    Readings are pre-aggregated by device, so the join has one row per device on each side.
    """
    device_stats = (
        _gps_readings(spark, data_dir)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("max_speed"),
        )
    )
    vehicles = telemetry.current_vehicles(
        read_feed(spark, data_dir, VEHICLE), ("make", "model")
    )
    return (
        device_stats.join(vehicles, "device_id", "left")
        .groupBy("make", "model")
        .agg(
            F.sum("readings").alias("readings"),
            count("device_id").alias("devices"),
            (F.sum("speed_sum") / F.sum("readings")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
        )
    )


@query
def fleet_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet activity by model, fuel and model year; ``grain`` names the grouping set."""
    valid_records = read_feed(spark, data_dir, VEHICLE).filter(present("device_id"))
    vehicle_stats = (
        telemetry.deduplicate_records(valid_records, VEHICLE)
        .groupBy("device_id", *VEHICLE_ATTRIBUTES)
        .agg(
            count("*").alias("readings"),
            count(finite_or_null("speed")).alias("speeds"),
            F.sum(finite_or_null("speed")).alias("speed_sum"),
        )
    )
    grain = (
        when(grouping("make") == 0, "model")
        .when(grouping("fuel_type") == 0, "fuel")
        .otherwise("year")
    )
    grouping_sets = [["make", "model"], ["fuel_type"], ["model_year"]]
    keys = [column for columns in grouping_sets for column in columns]
    report = vehicle_stats.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"),
        F.sum("readings").alias("readings"),
        count_distinct("device_id").alias("devices"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
    )
    return report.select("grain", *keys, "readings", "devices", "mean_speed")


@query
def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and summary statistics for each vehicle type."""
    return summarize_with_percentiles(
        _gps_readings(spark, data_dir).select("vehicle_type", "device_id", "speed"),
        ["vehicle_type"],
        [
            count("*").alias("readings"),
            count_distinct("device_id").alias("devices"),
            avg("speed").alias("mean_speed"),
            stddev_samp("speed").alias("stddev_speed"),
        ],
        "speed",
        {"p50_speed": 0.5, "p85_speed": 0.85, "p95_speed": 0.95},
    )


@query
def rank_daily_top_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by top speed within each day. Tied devices share a rank."""
    top_speeds = (
        read_feed(spark, data_dir, VEHICLE)
        .filter(present(*EVENT_KEY) & is_finite("speed"))
        .groupBy(clock.utc_date("ts").alias("event_date"), "device_id")
        .agg(F.max("speed").alias("top_speed"))
    )
    return with_ranks(top_speeds, ["event_date"], "top_speed").selectExpr(
        *top_speeds.columns,
        "CAST(rank AS INT) AS speed_rank",
        "CAST(dense_rank AS INT) AS dense_speed_rank",
    )
