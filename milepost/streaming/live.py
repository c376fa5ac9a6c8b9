"""Current-state tables for devices and incidents, maintained by streaming aggregations.

All state consists of counts, minima and maxima, so no watermark is needed, late rows are handled
like any others, and Spark can partially aggregate a hot key's rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from milepost import route, telemetry
from milepost.feeds import EMERGENCY, EVENT_KEY, VEHICLE
from milepost.functions import clock, geo
from milepost.functions.values import present
from milepost.registry import query
from milepost.sources.tables import stream_feed
from milepost.sources.versioned import VersionedTable
from milepost.streaming.runner import BatchHandler, Job, Store

DEVICE_STATES = "device_states"
INCIDENT_COUNTS = "incident_counts"
INCIDENT_STATES = "incident_states"


def start_device_states(vehicle_df: DataFrame, store: Store) -> Job:
    """Track when each device was first seen, was last seen and first reached the destination."""
    position = geo.latitude("location"), geo.longitude("location")
    has_arrived = (geo.location_status("location") == "ok") & route.has_arrived(
        *position
    )
    states = (
        vehicle_df.filter(present(*EVENT_KEY))
        .groupBy("device_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(when(has_arrived, col("ts"))).alias("arrived_ts"),
        )
    )
    return _start_upserts(states, "device_id", store, DEVICE_STATES)


def start_incident_states(emergency_df: DataFrame, store: Store) -> Job:
    """Maintain the current state and the resolution time of every incident."""
    report = struct(
        col("ts").alias("last_ts"), "incident_status", "severity", "incident_type"
    )
    resolved_ts = F.min(when(col("incident_status") == "Resolved", col("ts")))
    states = (
        telemetry.filter_incident_reports(emergency_df)
        .filter(present("incident_id", "ts"))
        .groupBy("incident_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max(report).alias("latest"),
            clock.seconds_between(F.min("ts"), resolved_ts).alias("resolve_seconds"),
        )
        .select("incident_id", "first_ts", "latest.*", "resolve_seconds")
    )
    return _start_upserts(states, "incident_id", store, INCIDENT_STATES)


def start_incident_counts(emergency_df: DataFrame, store: Store) -> Job:
    """Count emergency reports by type, status and severity, overwriting the table each batch."""
    totals = emergency_df.groupBy("incident_type", "incident_status", "severity").agg(
        count("*").alias("reports"), F.max("ts").alias("last_ts")
    )
    table = store.table(emergency_df.sparkSession, INCIDENT_COUNTS, totals.schema)
    overwrite_totals = _stateful_batch_handler(table, table.replace)
    return Job(
        store.each_batch(totals, INCIDENT_COUNTS, overwrite_totals, "complete"),
        table.read,
    )


def _start_upserts(states: DataFrame, key: str, store: Store, name: str) -> Job:
    """Append each batch's updated states with its ``batch_id``; reads return the latest per key.

    Write cost therefore scales with batch size rather than table size. Superseded states are
    dropped whenever the table is compacted.
    """
    value_columns = [column for column in states.columns if column != key]
    changelog = store.table(
        states.sparkSession, name, f"{states.schema.toDDL()}, batch_id bigint"
    )

    def get_latest_states(df: DataFrame) -> DataFrame:
        return telemetry.max_row_per_key(df, (key,), "batch_id", *value_columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.append(
            batch.withColumn("batch_id", lit(batch_id).cast("long")),
            batch_id,
            get_latest_states,
        )

    stream = store.each_batch(
        states, name, _stateful_batch_handler(changelog, upsert), "update"
    )
    return Job(stream, lambda: get_latest_states(changelog.read()).drop("batch_id"))


def _stateful_batch_handler(
    table: VersionedTable, write_batch: BatchHandler
) -> BatchHandler:
    """Wrap ``write_batch`` so that already committed batches go to the noop sink.

    Spark saves a batch's state only as its rows are computed, so a replay must still be evaluated.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            batch.write.save(format="noop", mode="append")
        else:
            write_batch(batch, batch_id)

    return handle_batch


@query
def stream_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vehicle feed into each device's first-seen, last-seen and arrival times."""
    vehicle_df = stream_feed(spark, data_dir, VEHICLE)
    return start_device_states(
        vehicle_df, Store.scratch(spark, "device-states")
    ).result()


@query
def stream_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emergency feed into a dashboard table of report totals."""
    emergency_df = stream_feed(spark, data_dir, EMERGENCY)
    return start_incident_counts(
        emergency_df, Store.scratch(spark, "incident-counts")
    ).result()


@query
def upsert_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emergency feed into a table with one current row per incident."""
    emergency_df = stream_feed(spark, data_dir, EMERGENCY)
    return start_incident_states(
        emergency_df, Store.scratch(spark, "incident-states")
    ).result()
