"""Schema evolution for a feed's existing Parquet table.

Existing files are never rewritten, so the only changes allowed are those that Parquet readers
handle: adding a column (read as null from older files) and widening a numeric type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from milepost.config import Settings
from milepost.feeds import Feed, Field
from milepost.frames import create_literal_df
from milepost.operators import codec
from milepost.sources.versioned import VersionedTable
from milepost.streaming.monitoring import observe_delivery
from milepost.streaming.runner import Job, with_watermark

_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}
_HISTORY_SCHEMA = "schema_version int, columns string"


def merge_fields(feed: Feed, *fields: Field) -> tuple[Field, ...]:
    """Merge ``fields`` into a feed's fields by column name, replacing matches and appending the rest."""
    return tuple({field.column: field for field in (*feed.fields, *fields)}.values())


def start_evolving_feed(
    spark: SparkSession, settings: Settings, feed: Feed, fields: Sequence[Field]
) -> Job:
    """Resume ingesting a feed's topic from its checkpoint, using ``fields`` as the schema.

    Each row also records its message's partition and offset, and the ``schema_version`` it was
    written with, which starts at 1 and increments on every change. Reading the job returns all
    rows in the current schema. Changes that would drop a column or make existing files
    unreadable raise ``ValueError``.
    """
    topic = settings.topics[feed]
    history = VersionedTable(
        spark, settings.store.checkpoint(f"{topic}_schemas"), _HISTORY_SCHEMA
    )
    version = _register_schema_version(
        spark, history, replace(feed, fields=tuple(fields)).schema
    )
    messages = settings.broker.stream(spark, [topic]).withColumn(
        "schema_version", lit(version)
    )
    records = codec.decode(
        messages, fields, keep=("partition_no", "msg_offset", "schema_version")
    )
    return settings.store.append(observe_delivery(with_watermark(records)), topic)


def _register_schema_version(
    spark: SparkSession, history: VersionedTable, schema: StructType
) -> int:
    version, stored_ddl = history.read().orderBy(desc("schema_version")).first() or (
        0,
        None,
    )
    if stored_ddl == schema.toDDL():
        return version
    new_types = {field.name: field.dataType.simpleString() for field in schema}
    for field in StructType.fromDDL(stored_ddl) if stored_ddl else ():
        old_type = field.dataType.simpleString()
        new_type = new_types.get(field.name, "nothing")
        if old_type != new_type and (old_type, new_type) not in _TYPE_WIDENINGS:
            raise ValueError(
                f"{field.name} is stored as {old_type} and cannot become {new_type}"
            )
    history.append(
        create_literal_df(spark, _HISTORY_SCHEMA, (version + 1, schema.toDDL()))
    )
    return version + 1
