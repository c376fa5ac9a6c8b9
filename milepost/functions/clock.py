"""UTC date and time arithmetic with microsecond precision.

Spark's built-in date functions use the session time zone. These operate on epoch time instead, so
a job returns the same rows in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
# Capture groups: date, hour, minute, seconds, offset.
_GENERAL_ISO_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d)(?:(:\d\d)(:\d\d(?:\.\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Epoch seconds at the start of year 1 and the end of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing ``ts``, counted from the epoch."""
    micros = unix_micros(ts)
    width = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to ``ts``."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the hour of ``ts`` in UTC, from 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a non-null ``ts`` in UTC. The Spark datetime pattern must not contain a comma."""
    return to_csv(struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"})


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast is too lenient: it parses ``2025`` as 1 January and ``T08:15`` as a time today.
    """

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _GENERAL_ISO_PATTERN, group)
        return when(extracted != "", extracted).otherwise(default)

    time = concat(
        extract_group(2, "00"), extract_group(3, ":00"), extract_group(4, ":00")
    )
    normalized = concat(extract_group(1, ""), lit("T"), time, extract_group(5, "Z"))
    return (
        when(text.rlike(_COMMON_ISO_PATTERN), concat(text, lit("Z")))
        .when(text.rlike(_GENERAL_ISO_PATTERN), normalized)
        .try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))
