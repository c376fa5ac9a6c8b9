"""Encode records as messages and decode messages into records.

A message is keyed by its record's id. Its value is one UTF-8 JSON object with the feed's field
names. Decoding never fails and never drops a message: unparseable values become null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    rtrim,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from milepost.feeds import LOCATION, Feed, Field
from milepost.functions import clock, json_text
from milepost.functions.values import any_of, bind, pushdown_barrier

ERROR_COLUMN = "flaw"

_WRITE_OPTIONS = {
    "timestampFormat": clock.ISO_MICROS_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def encoded_value(feed: Feed, location_as_text: bool = False) -> Column:
    """Serialize a stored row with a non-null id as a message value, omitting null fields.

    NaN and infinities are written unquoted, as devices send them. A location that is an array
    of numbers is written as a JSON array. Readers normalise its whitespace and number format,
    so use ``location_as_text`` to write it as a string when the exact text must be preserved.
    """
    json_fields, raw_fragments = [], []
    for field in feed.fields:
        value = col(field.column)
        key_prefix = lit(f',"{field.wire_name}":')
        if field.data_type == DoubleType():
            raw_fragments.append(concat(key_prefix, value.cast("string")))
        elif field == LOCATION and not location_as_text:
            is_array = json_text.is_number_array(value)
            raw_fragments.append(when(is_array, concat(key_prefix, value)))
            json_fields.append(when(~is_array, value).alias(field.wire_name))
        else:
            json_fields.append(value.alias(field.wire_name))
    unclosed_json = rtrim(to_json(struct(*json_fields), _WRITE_OPTIONS), lit("}"))
    return concat_ws("", unclosed_json, *raw_fragments, lit("}")).cast("binary")


def decode(
    messages: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    with_flaw: bool = False,
) -> DataFrame:
    """Decode each message into one row: the ``keep`` columns, then ``fields`` as typed columns.

    Fields are parsed from the JSON object at the start of ``msg_value``. A missing or wrongly
    typed field is null and does not affect the others; if the object is incomplete, all are
    null. ``with_flaw`` adds ``ERROR_COLUMN``, which is ``not_json``, ``wrong_type`` or null.

    Unquoted ``+INF`` and ``-INF`` are parsed as infinities, like ``Infinity``. An ISO timestamp
    may be truncated to its date, hour or minute.

    A valid message is parsed once. Only potentially malformed ones incur a second pass.
    """
    parsed = col("_sent")
    return (
        messages.withColumn("_sent", _parse_message(fields))
        .withColumn("_sent", _null_if_truncated(parsed))
        .withColumn(
            "_record", pushdown_barrier(_build_typed_record(fields, parsed, with_flaw))
        )
        .select(*keep, "_record.*")
    )


def decoded_record(fields: Sequence[Field]) -> Column:
    """Return the decoded fields and error column as one struct, so fields can be chosen per row.

    Spark evaluates this form without codegen, which makes it about 25% slower than ``decode``.
    """
    complete_record = bind(_parse_message(fields), _null_if_truncated)
    return bind(
        complete_record,
        lambda parsed: _build_typed_record(fields, parsed, with_flaw=True),
    )


def _message_text() -> Column:
    return expr("CAST(msg_value AS STRING)")


def _parse_message(fields: Sequence[Field]) -> Column:
    wire_types = {
        field.wire_name: (
            StringType() if field.data_type == TimestampType() else field.data_type
        )
        for field in fields
    }
    return json_text.parse_leading_object(_message_text(), wire_types)


def _null_if_truncated(parsed: Column) -> Column:
    """Null out truncated objects, which Spark partially parses if a field has the wrong type."""
    is_valid = parsed[json_text.CORRUPT_RECORD_FIELD].isNull()
    return when(is_valid | json_text.starts_with_object(_message_text()), parsed)


def _build_typed_record(
    fields: Sequence[Field], parsed: Column, with_flaw: bool
) -> Column:
    text = _message_text()
    typed_values = {
        field: _enforce_strict_type(field, parsed[field.wire_name], text)
        for field in fields
    }
    columns = [value.alias(field.column) for field, value in typed_values.items()]
    return (
        struct(
            *columns, _classify_decode_error(parsed, typed_values).alias(ERROR_COLUMN)
        )
        if with_flaw
        else struct(*columns)
    )


def _enforce_strict_type(field: Field, value: Column, text: Column) -> Column:
    """Null out invalid values Spark's JSON reader accepts: quoted NaN and non-ISO timestamps."""
    if field.data_type == DoubleType():
        is_null_or_finite = value.isNull() | (F.abs(value) < float("inf"))
        return when(
            is_null_or_finite | ~json_text.is_quoted(text, field.wire_name), value
        )
    if field.data_type == TimestampType():
        is_epoch = value.rlike(json_text.INTEGER) & ~json_text.is_quoted(
            text, field.wire_name
        )
        epoch_ts = when(is_epoch, clock.from_epoch_seconds(value.try_cast("long")))
        return coalesce(clock.parse_iso(value), epoch_ts)
    return value


def _classify_decode_error(
    parsed: Column, typed_values: Mapping[Field, Column]
) -> Column:
    rejected_flags = [
        parsed[field.wire_name].isNotNull() & value.isNull()
        for field, value in typed_values.items()
        if field.data_type != StringType()
    ]
    has_type_error = any_of(
        [parsed[json_text.CORRUPT_RECORD_FIELD].isNotNull(), *rejected_flags]
    )
    return when(parsed.isNull(), "not_json").when(has_type_error, "wrong_type")
