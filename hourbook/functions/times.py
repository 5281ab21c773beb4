"""Timestamp parsing, formatting and duration arithmetic.

Arithmetic uses epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    extract,
    lit,
    make_timestamp_ltz,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from hourbook.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_OFFSET = r"(Z|[+-]\d\d:\d\d)\z"
_RFC_3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?" + _OFFSET
_MAX_OFFSET_HOURS = 18


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp. Return null for invalid input, such as a date-only string or 30 February."""
    text = as_column(text)
    return when(text.rlike(_RFC_3339), text.try_cast("timestamp_ltz"))


def local_hour(text: ColumnOrName) -> Column:
    """Extract the hour from a valid timestamp string, in its original UTC offset."""
    return substring(text, 12, 2).try_cast("int")


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add elapsed microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return add_micros(timestamp, hours * MICROS_PER_HOUR)


def floor_to_second(timestamp: ColumnOrName) -> Column:
    """Round a timestamp down to the whole second."""
    return timestamp_seconds(unix_seconds(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(MICROS_PER_SECOND)
    )


def wrap_to_day(seconds: ColumnOrName) -> Column:
    """Return a duration modulo one day, for trackers that only accept durations under 24 hours."""
    return pmod(seconds, lit(SECONDS_PER_DAY))


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an RFC 3339 string in UTC that round-trips exactly."""
    return concat(
        translate(_to_utc_ntz(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )


def may_be_after(text: ColumnOrName, timestamp: Column) -> Column:
    """Build a coarse filter that keeps all timestamp strings at or after a constant `timestamp`, in any offset.

    A plain string comparison can be pushed down to skip Parquet row groups, unlike a filter on a parsed timestamp.
    """
    return as_column(text) >= _hour_prefix(add_hours(timestamp, -_MAX_OFFSET_HOURS))


def may_be_before(text: ColumnOrName, timestamp: Column) -> Column:
    """Build a coarse filter that keeps all timestamp strings at or before `timestamp`. See `may_be_after`."""
    return as_column(text) < _hour_prefix(add_hours(timestamp, _MAX_OFFSET_HOURS + 1))


def _hour_prefix(timestamp: Column) -> Column:
    return substring(format_utc_timestamp(timestamp), 1, len("yyyy-MM-ddTHH"))


def format_offset_timestamp(text: ColumnOrName) -> Column:
    """Normalize a valid timestamp string: keep its offset, drop fractional seconds and replace `Z` with `+00:00`."""
    offset = replace(regexp_extract(text, _OFFSET, 1), lit("Z"), lit("+00:00"))
    return concat(substring(text, 1, 19), offset)


def localize_timestamp(local_time: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert a local time to a timestamp. `timezone` must be a time zone that Spark recognizes.

    A nonexistent time shifts forward by the length of the DST gap, and an ambiguous time uses the earlier instant.
    """
    fields = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    return make_timestamp_ltz(
        *(extract(lit(field), local_time) for field in fields), timezone
    )
