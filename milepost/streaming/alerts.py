"""Alert enrichment using stream-stream and stream-static joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import StructType

from milepost import telemetry
from milepost.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE
from milepost.functions import clock
from milepost.functions.values import is_finite, present
from milepost.operators.joins import salted_join
from milepost.registry import query
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_feed, stream_feed
from milepost.streaming.repeats import deduplicate_locally
from milepost.streaming.runner import (
    Job,
    Store,
    lean_join_state,
    restore_event_time,
    shift_event_time,
)

SPEEDING_ALERTS = "speeding_alerts"
SPEED_LIMIT_MPH = 40
FRAME_TOLERANCE_SECONDS = 2 * clock.MINUTE

_RECORD_COLUMNS = ("id", "device_id", "ts")


def start_incident_frames(
    emergency: DataFrame, traffic: DataFrame, store: Store
) -> Job:
    """Join each severe report to its device's camera frames up to two minutes before or after.

    The join key includes a time bucket. This spreads a hot device key across tasks, and each
    report probes only two buckets of buffered frames instead of all frames for its device.
    """

    def get_bucket(offset_seconds: int) -> Column:
        return clock.time_bucket(
            clock.add_seconds("ts", offset_seconds), 2 * FRAME_TOLERANCE_SECONDS
        )

    def prepare_stream(df: DataFrame, *extra_columns: Column) -> DataFrame:
        records = df.filter(present(*_RECORD_COLUMNS)).select(
            *_RECORD_COLUMNS, *extra_columns
        )
        return shift_event_time(deduplicate_locally(records, records.columns))

    is_severe = expr("incident_type != 'None' AND severity = 'High'").alias("is_severe")
    # Referencing ``ts`` prevents predicate pushdown below the watermark. Otherwise only severe
    # reports would advance the watermark, and frames would accumulate in state between them.
    severe_df = prepare_stream(emergency, is_severe).filter(
        "CASE WHEN is_severe THEN ts END IS NOT NULL"
    )

    buckets = explode(
        array(get_bucket(-FRAME_TOLERANCE_SECONDS), get_bucket(FRAME_TOLERANCE_SECONDS))
    )
    reports = severe_df.dropDuplicates(list(_RECORD_COLUMNS)).withColumn(
        "period", buckets
    )
    frames = (
        prepare_stream(traffic)
        .dropDuplicates(list(_RECORD_COLUMNS))
        .withColumn("period", get_bucket(0))
    )

    tolerance = f"INTERVAL {FRAME_TOLERANCE_SECONDS} SECONDS"
    join_condition = expr(
        "report.device_id = frame.device_id AND report.period = frame.period"
        f" AND frame.ts >= report.ts - {tolerance} AND frame.ts <= report.ts + {tolerance}"
    )
    joined_df = (
        reports.alias("report")
        .join(frames.alias("frame"), join_condition)
        .selectExpr(
            "report.device_id",
            "report.id AS report_id",
            "report.ts AS report_ts",
            "frame.id AS frame_id",
            "frame.ts AS frame_ts",
        )
    )
    with lean_join_state(traffic.sparkSession):
        return store.append(restore_event_time(joined_df), "incident_frames")


def start_speeding_alerts(gps: DataFrame, vehicle: DataFrame, store: Store) -> Job:
    """Emit an alert for each reading above the speed limit, enriched with vehicle attributes.

    The fleet lookup is materialized from the stored ``vehicle`` table once, at startup. If it is
    too large to broadcast, each batch's hot keys, including null, are salted across tasks.
    """
    fleet = materialize(
        telemetry.current_vehicles(vehicle, telemetry.VEHICLE_ATTRIBUTES), "fleet"
    )
    speeding_df = gps.filter(is_finite("speed") & (col("speed") > SPEED_LIMIT_MPH))
    readings = speeding_df.select(*_RECORD_COLUMNS, "speed")
    schema = StructType([*readings.schema, *fleet.drop("device_id").schema])
    alerts = store.table(gps.sparkSession, SPEEDING_ALERTS, schema)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts.append(
            salted_join(batch_df, fleet, ["device_id"], "left", has_copies=True),
            batch_id,
        )

    return Job(store.each_batch(readings, SPEEDING_ALERTS, write_alerts), alerts.read)


@query
def stream_incident_camera_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream-stream join of severe incident reports and matching camera frames."""
    emergency, traffic = (
        stream_feed(spark, data_dir, feed) for feed in (EMERGENCY, TRAFFIC)
    )
    return start_incident_frames(
        emergency, traffic, Store.scratch(spark, "frames")
    ).result()


@query
def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the GPS feed and return an alert for each reading above 40 mph."""
    gps = stream_feed(spark, data_dir, GPS)
    vehicle = read_feed(spark, data_dir, VEHICLE)
    return start_speeding_alerts(
        gps, vehicle, Store.scratch(spark, "speeding")
    ).result()
