"""Exact ranks and percentiles for groups of any size.

``rank()`` sorts a group in one task and ``percentile()`` holds it in one task's memory. These
operators instead count each distinct value and accumulate the counts slice by slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, struct, when

from milepost.functions.values import any_of
from milepost.operators import ordered
from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import materialize, materialize_with_metrics


def _group(keys: Sequence[str]) -> Column:
    """Pack the keys into one non-null struct that acts as a null-safe join key."""
    return struct(*keys, lit(0).alias("_all")).alias("_group")


def with_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` within each group, 1 for the highest finite ``value``."""
    materialized, metrics = materialize_with_metrics(df, "ranked")
    grouped = materialized.select("*", _group(keys))
    join_keys = [value, "_group"]
    running_counts = ordered.with_running_aggregate(
        grouped.groupBy(*join_keys).count(),
        ordered.order_by_value("_group", value=value, descending=True),
        ordered.SUM,
        {"at_or_above": col("count"), "dense_rank": lit(1)},
    )
    rank = col("at_or_above") - col("count") + 1
    ranks = running_counts.select(*join_keys, rank.alias("rank"), "dense_rank")
    ranked = salted_join(
        grouped,
        ranks,
        join_keys,
        hot_keys=find_hot_keys(grouped, join_keys, metrics["rows"]),
    )
    return ranked.select(*df.columns, "rank", "dense_rank")


def summarize_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` plus one exact percentile per named fraction.

    ``value`` must be finite. The percentile for ``p`` lies at position ``p * (n - 1)`` of the
    ascending values, interpolated linearly. Per-slice row counts identify the slices that
    contain those positions, and only those slices are sorted.
    """
    materialized, metrics = materialize_with_metrics(df, "percentiles")
    grouped = materialized.select(
        "*", _group(keys), ordered.value_slice(value).alias("slice")
    )
    slice_key = ["slice", "_group"]
    positions = {
        name: (col("size") - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_index(index: Column) -> Column:
        return (col("start") <= index) & (index < col("start") + col("count"))

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    def interpolate(position: Column) -> Column:
        lower = F.max(when(contains_index(floor(position)), col(value)))
        upper = F.max(when(contains_index(ceil(position)), col(value)))
        return lower + (upper - lower) * F.max(position - floor(position))

    target_slices = (
        grouped.groupBy(slice_key)
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy("_group")))
        .withColumn("start", count_preceding(["_group"], "slice"))
        .filter(
            any_of(
                contains_index(floor(pos)) | contains_index(ceil(pos))
                for pos in positions.values()
            )
        )
        .drop("count")
    )
    target_slices = materialize(target_slices, "slices")
    hot_keys = find_hot_keys(grouped, slice_key, metrics["rows"])
    percentiles = (
        salted_join(
            grouped, target_slices, slice_key, hot_keys=hot_keys, has_copies=True
        )
        .groupBy(*slice_key, "start", "size", value)
        .count()
        .withColumn("start", col("start") + count_preceding(slice_key, value))
        .groupBy("_group")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )
    summary = grouped.groupBy("_group", *keys).agg(*aggregates)
    return summary.join(percentiles, "_group").drop("_group")
