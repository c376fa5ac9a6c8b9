"""Per-feed data quality checks: values, cadence, duplicates, images and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    inline,
    isnan,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    struct,
    when,
)

from milepost import telemetry
from milepost.feeds import EMERGENCY, FEEDS, TRAFFIC, VEHICLE, Feed, Field
from milepost.frames import ensure_min_partitions, union_by_name
from milepost.functions import clock, json_text
from milepost.functions.values import present
from milepost.operators import ordered
from milepost.registry import query
from milepost.sources.broker import message_log
from milepost.sources.tables import read_feed, read_feeds

# Minimum and maximum seconds between consecutive ticks of a healthy device.
CADENCE_SECONDS = (30, 60)

# Extracts the incident type from a description such as "Incident of type Fire reported."
_DESCRIBED_TYPE_PATTERN = r"type (\w+) reported"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def _evaluate_rules(
    df: DataFrame, feed: Feed, counts_by_field: Mapping[Field, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate all of a feed's rules in one aggregation, returning results even for empty input."""
    results = [
        struct(
            lit(feed.name).alias("feed"),
            lit(field.column).alias("column_name"),
            *[count.alias(name) for name, count in field_counts.items()],
        )
        for field, field_counts in counts_by_field.items()
    ]
    return df.agg(array(*results).alias("rules")).select(inline("rules"))


def check_domains(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the valid, null and invalid values of each categorical field of a feed."""
    fields = [field for field in feed.fields if field.allowed]
    unpivoted_df = df.unpivot(
        [], [field.column for field in fields], "column_name", "value"
    )

    def build_count_exprs(field: Field) -> dict[str, Column]:
        matches_field = col("column_name") == field.column
        is_valid = col("value").isin(*field.allowed)

        def count_rows_where(condition: Column) -> Column:
            return coalesce(
                F.sum(when(matches_field & condition, col("count"))), lit(0)
            )

        return {
            "valid_rows": count_rows_where(is_valid),
            "null_rows": count_rows_where(isnull("value")),
            "invalid_rows": count_rows_where(~is_valid),
            "invalid_values": count_if(matches_field & ~is_valid),
        }

    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    return _evaluate_rules(
        value_counts_df, feed, {field: build_count_exprs(field) for field in fields}
    )


def check_ranges(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the valid, null, NaN, low and high values of each sensor of a feed."""

    def build_count_exprs(field: Field) -> dict[str, Column]:
        value, (low, high) = col(field.column), field.bounds
        return {
            "valid_rows": count_if(value.between(low, high)),
            "null_rows": count_if(value.isNull()),
            "nan_rows": count_if(isnan(value)),
            "low_rows": count_if(value < low),
            "high_rows": count_if((value > high) & ~isnan(value)),
        }

    return _evaluate_rules(
        df, feed, {f: build_count_exprs(f) for f in feed.fields if f.bounds}
    )


@query
def validate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the categorical fields against their allowed values, requiring an exact match."""
    feeds = [feed for feed in FEEDS if any(field.allowed for field in feed.fields)]
    return union_by_name(
        check_domains(read_feed(spark, data_dir, feed), feed) for feed in feeds
    )


@query
def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sensor reading against its expected range, with inclusive bounds."""
    feeds = [feed for feed in FEEDS if any(field.bounds for field in feed.fields)]
    return union_by_name(
        check_ranges(read_feed(spark, data_dir, feed), feed) for feed in feeds
    )


@query
def incident_description_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emergency records where the type in the description differs from ``incident_type``."""
    described_type = regexp_extract("description", _DESCRIBED_TYPE_PATTERN, 1).alias(
        "described_type"
    )
    return (
        read_feed(spark, data_dir, EMERGENCY)
        .filter(col("description").contains(" reported"))
        .select("id", "device_id", "ts", "incident_id", "incident_type", described_type)
        .filter(
            "described_type != '' AND described_type IS DISTINCT FROM incident_type"
        )
    )


@query
def cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tick intervals that are too ``short`` or too ``long`` for the expected cadence."""
    ticks_df = telemetry.ticks(read_feed(spark, data_dir, VEHICLE))
    gap, (min_gap, max_gap) = (
        clock.seconds_between("previous.ts", "ts"),
        CADENCE_SECONDS,
    )
    return (
        ordered.with_previous_row(ticks_df, ordered.order_by_time("device_id"), ["ts"])
        .filter(~gap.between(min_gap, max_gap))
        .select(
            "device_id",
            "ts",
            col("previous.ts").alias("previous_ts"),
            gap.alias("gap_seconds"),
            when(gap < min_gap, "short").otherwise("long").alias("gap_kind"),
        )
    )


@query
def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record ids. One version indicates a redelivery, several a conflict."""

    def find_duplicate_ids(feed: Feed, df: DataFrame) -> DataFrame:
        versions_df = (
            telemetry.hash_large_columns(df.filter(present("id")), feed)
            .groupBy(feed.columns)
            .count()
        )
        return (
            versions_df.groupBy(lit(feed.name).alias("feed"), "id")
            .agg(
                F.sum("count").alias("copies"),
                F.count("*").alias("versions"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .filter("copies > 1")
        )

    return union_by_name(
        find_duplicate_ids(feed, df) for feed, df in read_feeds(spark, data_dir).items()
    )


@query
def camera_snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed and distinct snapshots per camera and day.

    A frozen camera has one distinct image. Each snapshot's size and digest are computed
    map-side, so the image itself is never shuffled.
    """
    snapshot = col("snapshot")
    length = octet_length("snapshot")
    padding = (
        when(snapshot.endswith("=="), 2).when(snapshot.endswith("="), 1).otherwise(0)
    )
    is_missing = coalesce(length == 0, lit(True))
    is_valid_base64 = ~is_missing & (length % 4 == 0) & snapshot.rlike(_BASE64_PATTERN)
    snapshots_df = (
        read_feed(spark, data_dir, TRAFFIC)
        .filter(present("camera_id", "ts"))
        .withColumn("missing", is_missing)
        .withColumn("size", when(is_valid_base64, floor(length / 4) * 3 - padding))
    )
    return (
        telemetry.deduplicate_records(snapshots_df, TRAFFIC)
        .groupBy("camera_id", clock.utc_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("frames"),
            count_if("missing").alias("missing_frames"),
            count_if(~col("missing") & isnull("size")).alias("broken_frames"),
            count_distinct(when(present("size"), snapshot)).alias("distinct_images"),
            coalesce(F.sum("size"), lit(0)).alias("image_bytes"),
        )
    )


@query
def message_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect schema drift."""
    field_types = json_text.infer_field_types(col("msg_value").cast("string"))
    return (
        ensure_min_partitions(message_log(spark, data_dir).read(spark))
        .select("topic", "broker_ts", inline(field_types))
        .groupBy("topic", "field_name", "json_kind")
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
