"""Ingest each topic into its own append-only Parquet table using its declared schema.

Each feed has its own stream and checkpoint, so it can lag, restart or be replayed
independently. The streams are stateless and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.config import Settings
from milepost.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from milepost.frames import union_by_name
from milepost.operators import codec
from milepost.registry import query
from milepost.sources import catalog
from milepost.sources.broker import message_log
from milepost.streaming.monitoring import observe_delivery
from milepost.streaming.runner import Job, Store, supervise, with_watermark

WEATHER_REPORT_SQL = """
SELECT weather_condition,
       count(*) AS readings,
       count(DISTINCT device_id) AS devices,
       max(ts) AS last_ts,
       avg(CASE WHEN abs(temperature) < :infinity THEN temperature END) AS mean_temperature,
       avg(CASE WHEN abs(humidity) < :infinity THEN humidity END) AS mean_humidity
FROM IDENTIFIER(:table)
GROUP BY weather_condition
"""


def start_feed(spark: SparkSession, settings: Settings, feed: Feed) -> Job:
    """Start writing one row per message of a feed, including late, duplicate and malformed ones."""
    topic = settings.topics[feed]
    records = codec.decode(settings.broker.stream(spark, [topic]), feed.fields)
    return settings.store.append(observe_delivery(with_watermark(records)), topic)


def start_feeds(spark: SparkSession, settings: Settings) -> Iterator[Job]:
    """Start one stream for each configured topic."""
    for feed in settings.topics:
        yield start_feed(spark, settings, feed)


def ingest(spark: SparkSession, settings: Settings) -> dict[Feed, DataFrame]:
    """Run all feeds concurrently until they finish or one fails; return their tables."""
    jobs = supervise(start_feeds(spark, settings))
    return {feed: job.read() for feed, job in zip(settings.topics, jobs)}


def _message_log_settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings(message_log(spark, data_dir), Store.scratch(spark, "ingest"))


@query
def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five topics concurrently and return the common columns of the output tables."""
    tables = ingest(spark, _message_log_settings(spark, data_dir))
    combined = union_by_name(
        df.withColumn("feed", lit(feed.name)) for feed, df in tables.items()
    )
    return combined.select("feed", "id", "device_id", "ts", "location")


@query
def ingest_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vehicle topic and return the output table."""
    return start_feed(spark, _message_log_settings(spark, data_dir), VEHICLE).result()


@query
def ingest_gps_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic and return the output table."""
    return start_feed(spark, _message_log_settings(spark, data_dir), GPS).result()


@query
def ingest_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic camera topic and return the output table."""
    return start_feed(spark, _message_log_settings(spark, data_dir), TRAFFIC).result()


@query
def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic and return the output table."""
    return start_feed(spark, _message_log_settings(spark, data_dir), WEATHER).result()


@query
def ingest_emergency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the emergency topic and return the output table."""
    return start_feed(spark, _message_log_settings(spark, data_dir), EMERGENCY).result()


@query
def ingest_to_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic, register its table in the catalog and run a SQL report on it."""
    settings = _message_log_settings(spark, data_dir)
    supervise([start_feed(spark, settings, WEATHER)])

    table_path = settings.store.folder(WEATHER.name)
    definition = catalog.TableDefinition(
        WEATHER.name, table_path, WEATHER.schema.toDDL()
    )
    table = catalog.register_table(
        spark, catalog.create_scratch_database(spark), definition
    )
    return spark.sql(WEATHER_REPORT_SQL, {"table": table, "infinity": float("inf")})
