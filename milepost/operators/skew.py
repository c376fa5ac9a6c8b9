"""Hot key detection and salting helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, map_from_arrays, rand, when, xxhash64

from milepost.frames import get_input_size_bytes
from milepost.session import hot_key_rows

_STORED_BYTES_PER_ROW = 100
_SAMPLED_ROWS_PER_PART = 50
_MAX_HOT_KEYS = 1_000
_MAX_PARTS = 8_192


def is_small_table(df: DataFrame) -> bool:
    """Return whether the input files roughly fit in one task, so counting is not worth the cost."""
    return get_input_size_bytes(df) <= _STORED_BYTES_PER_ROW * hot_key_rows(
        df.sparkSession
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    per: Column | None = None,
) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt buckets.

    Counts are estimated from a sample of the key columns. They affect only partitioning, never
    join results. A key excluded by ``_MAX_HOT_KEYS`` has under 0.1% of the rows and is joined
    unsalted. A known, small ``row_count`` skips the scan. If ``per`` is given, only the rows with
    each key's most frequent value of that column are counted.
    """
    threshold = hot_key_rows(df.sparkSession)
    if row_count is not None and row_count <= threshold:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_PART / threshold)
    hashed_keys = df.select(xxhash64(*keys), lit(0) if per is None else per).toDF(
        "key", "per"
    )
    counts = hashed_keys.sample(fraction, seed=0).groupBy("key", "per").count()
    counts = counts.filter(col("count") > threshold * fraction).drop("per")
    if per is not None:
        counts = counts.groupBy("key").agg(F.max("count").alias("count"))
    top_keys = counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return {
        key: min(math.ceil(count / fraction / threshold), _MAX_PARTS)
        for key, count in top_keys
    }


def random_salt(num_buckets: Column | int) -> Column:
    """Return a random salt in ``[0, num_buckets)`` that spreads even exact duplicates.

    The salt depends on a row's position in its partition. Use it only on rows read directly
    from files or a broker: their order is stable across task retries, unlike shuffle output.
    """
    return (rand(seed=0) * num_buckets).cast("int")


def num_parts_for_key(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the salt bucket count from ``find_hot_keys`` for a row's key, or 1 if it is not hot."""
    key_hash = xxhash64(*keys)
    bucket_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)
