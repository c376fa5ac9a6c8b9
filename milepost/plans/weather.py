"""Weather analytics and the effect of weather on driving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from milepost import telemetry
from milepost.feeds import EMERGENCY, EVENT_KEY, VEHICLE, WEATHER, WEATHER_CONDITIONS
from milepost.functions import clock
from milepost.functions.values import all_of, finite_or_null, present
from milepost.operators.clustering import with_cluster
from milepost.registry import query
from milepost.sources.tables import read_feed

WORST_READINGS_LIMIT = 100
REGIME_FEATURES = ("temperature", "humidity", "precipitation", "wind_speed")


@query
def weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by UTC hour, by day and overall. Each level averages individual readings."""
    readings = read_feed(spark, data_dir, WEATHER).filter(present("ts"))
    return (
        telemetry.deduplicate_records(readings, WEATHER)
        .withColumns(
            {"event_date": clock.utc_date("ts"), "event_hour": clock.utc_hour("ts")}
        )
        .rollup("event_date", "event_hour")
        .agg(
            count("*").alias("readings"),
            F.min(finite_or_null("temperature")).alias("min_temperature"),
            F.max(finite_or_null("temperature")).alias("max_temperature"),
            avg(finite_or_null("humidity")).alias("mean_humidity"),
            avg(finite_or_null("precipitation")).alias("mean_precipitation"),
            F.max(finite_or_null("wind_speed")).alias("max_wind_speed"),
            avg(finite_or_null("air_quality_index")).alias("mean_air_quality"),
        )
    )


@query
def speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed and incident rate for each weather condition."""
    speeds = telemetry.tick_speeds(read_feed(spark, data_dir, VEHICLE))
    conditions = read_feed(spark, data_dir, WEATHER).filter(
        present("weather_condition")
    )
    incidents = telemetry.ticks(
        telemetry.filter_incident_reports(read_feed(spark, data_dir, EMERGENCY))
    )
    return (
        speeds.join(
            telemetry.max_row_per_key(conditions, EVENT_KEY, "weather_condition"),
            list(EVENT_KEY),
        )
        .join(incidents.withColumn("incident", lit(True)), list(EVENT_KEY), "left")
        .groupBy("weather_condition")
        .agg(
            count("*").alias("ticks"),
            avg("speed").alias("mean_speed"),
            count("incident").alias("incident_ticks"),
        )
        .withColumn("incident_rate", col("incident_ticks") / col("ticks"))
    )


@query
def worst_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 worst valid air quality readings with their location and timestamp.

    A first pass over the index column finds a threshold that the top 100 distinct readings meet.
    Only rows at or above it are shuffled for deduplication, rather than the whole feed.
    """
    aqi, (min_aqi, max_aqi) = (
        col("air_quality_index"),
        WEATHER.field("air_quality_index").bounds,
    )
    valid = read_feed(spark, data_dir, WEATHER).filter(
        present(*EVENT_KEY) & aqi.between(min_aqi, max_aqi)
    )
    buckets = valid.select((floor(aqi * 64) / 64).alias("grade")).distinct()
    threshold = (
        buckets.orderBy(desc("grade"))
        .limit(WORST_READINGS_LIMIT)
        .agg(F.min("grade"))
        .scalar()
    )

    columns = ("air_quality_index", "ts", "device_id", "location")
    worst = (
        valid.filter(aqi >= threshold)
        .select(struct((-aqi).alias("order"), *columns).alias("reading"))
        .distinct()
        .orderBy("reading")
        .limit(WORST_READINGS_LIMIT)
    )
    sorted_readings = worst.agg(sort_array(collect_list("reading")).alias("readings"))
    return sorted_readings.select(posexplode("readings")).selectExpr(
        "pos + 1 AS reading_rank", *[f"col.{name}" for name in columns]
    )


@query
def cluster_weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measurements into four weather regimes to cross-check the reported conditions."""
    in_range = all_of(
        col(name).between(*WEATHER.field(name).bounds) for name in REGIME_FEATURES
    )
    valid = read_feed(spark, data_dir, WEATHER).filter(in_range)
    readings = telemetry.max_row_per_key(valid, EVENT_KEY, *REGIME_FEATURES)
    regimes = with_cluster(readings, REGIME_FEATURES, len(WEATHER_CONDITIONS), "regime")
    return regimes.select("device_id", "ts", "regime")
