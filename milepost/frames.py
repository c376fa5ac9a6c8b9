"""Helpers for creating, combining, partitioning and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: StructType | str, *rows: Sequence
) -> DataFrame:
    """Create a small DataFrame from zero or more literal rows.

    Unlike ``createDataFrame``, this starts no Python workers.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.sql("VALUES (0)").select(
        inline(array(*structs).cast(ArrayType(schema)))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to parallelise costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the auto-broadcast join threshold.

    This relies on size statistics, which Spark has for stored tables.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without reading them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
