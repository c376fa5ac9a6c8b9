"""Approximate dashboard metrics from single-pass sketches with fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from milepost.feeds import EVENT_KEY, TS, WATERMARK_SECONDS
from milepost.functions import clock
from milepost.functions.values import present
from milepost.operators import codec
from milepost.registry import query
from milepost.sources.broker import message_log
from milepost.sources.tables import read_feeds_union

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2_000
# With 10,000 counters the error is under 0.04% of the rows. A 0.75% threshold therefore reports
# every device with at least 1% of a feed and none with under 0.5%.
_TRACKED_DEVICES = 10_000
HEAVY_HITTER_FRACTION = 0.0075


@query
def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active devices across all feeds.

    The weekly count merges seven daily sketches, so the feeds are read only once.
    """
    # Hash first so that the empty id, which the sketch would skip, is counted too.
    sketch = hll_sketch_agg(xxhash64("device_id"), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        read_feeds_union(spark, data_dir, *EVENT_KEY)
        .filter(present(*EVENT_KEY))
        .groupBy(clock.utc_date("ts").alias("day"))
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("records"))).alias("records"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_devices"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_devices"),
        )
        .filter(present("records"))
    )


@query
def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in seconds from event time to broker time, to validate the watermark."""
    messages = codec.decode(
        message_log(spark, data_dir).read(spark), [TS], ["topic", "broker_ts"]
    )
    lag = clock.seconds_between("ts", "broker_ts")
    quantiles = percentile_approx(lag, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        messages.filter(present("ts"))
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            count_if(lag > WATERMARK_SECONDS).alias("over_2_minutes"),
            quantiles[0].alias("p50_lag"),
            quantiles[1].alias("p95_lag"),
            quantiles[2].alias("p99_lag"),
        )
    )


@query
def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's heavy-hitter device ids, such as a factory id shared by many units."""
    top_devices = call_function(
        "approx_top_k",
        col("device_id"),
        lit(int(2 / HEAVY_HITTER_FRACTION)),
        lit(_TRACKED_DEVICES),
    )
    return (
        read_feeds_union(spark, data_dir, "device_id")
        .filter(present("device_id"))
        .groupBy("feed")
        .agg(top_devices.alias("devices"), count("*").alias("feed_rows"))
        .select(
            "feed", inline("devices").alias("device_id", "estimated_rows"), "feed_rows"
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_FRACTION * col("feed_rows"))
    )
