"""Streaming deduplication of redelivered records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milepost.feeds import GPS
from milepost.functions.values import present
from milepost.registry import query
from milepost.sources.tables import stream_feed
from milepost.streaming.runner import Job, Store, restore_event_time, shift_event_time

# A redelivered record has the same id and timestamp as the original.
RECORD_KEY = ("id", "ts")


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, without a shuffle or streaming state.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so without this
    step a device that keeps resending one record would overload a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)


def start_dedup(records: DataFrame, store: Store, name: str = "gps_records") -> Job:
    """Write a feed's deduplicated records, dropping rows with a missing id or timestamp.

    Each record occupies one state row until the watermark passes it.
    """
    watermarked_df = shift_event_time(
        deduplicate_locally(records.filter(present(*RECORD_KEY)), RECORD_KEY)
    )
    return store.append(
        restore_event_time(watermarked_df.dropDuplicates(list(RECORD_KEY))), name
    )


@query
def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the GPS feed into a deduplicated table."""
    return start_dedup(
        stream_feed(spark, data_dir, GPS), Store.scratch(spark, "dedup")
    ).result()
