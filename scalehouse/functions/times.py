"""Date and time expressions that use UTC regardless of the session time zone.

An *instant* is a ``timestamp``; a *UTC time* is a ``timestamp_ntz`` holding UTC wall-clock time.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
    window,
)

HOUR_S = 3600
DAY_S = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_EVENT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
_DATETIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")
_OFFSET_LENGTH = len("+HH:MM")


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def instant_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal."""
    return lit(to_utc(dt).isoformat()).cast("timestamp")


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def utc_time(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of an instant."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY_S).cast("int"))


def date_of(column: str, data_type: str) -> Column:
    """Return the UTC date of a column whose ``data_type`` is ``timestamp``, ``timestamp_ntz`` or ``date``."""
    return utc_date(column) if data_type == "timestamp" else to_date(column)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds between two UTC times, truncated toward zero."""
    return (end - start).cast("bigint")


def epoch_seconds(utc_col: str) -> Column:
    """Convert a UTC time to whole seconds since the Unix epoch."""
    return elapsed_seconds(expr(_EPOCH), col(utc_col))


def period_number(utc_col: str, duration_s: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing a UTC time, at second precision."""
    return floor(epoch_seconds(utc_col) / duration_s)


def period_start(time_col: Column | str, duration_s: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time_col``.

    Spark allows only one time window per projection, and drops rows whose timestamp is null.
    """
    return window(time_col, f"{duration_s} seconds")["start"]


def parse_event_time(text: Column) -> Column:
    """Parse a device's ISO-8601 event time into an instant, truncated to whole seconds.

    The separator may be ``T`` or a space, and strings without an offset are treated as UTC. Returns null for
    any other format and for invalid dates or times.
    """
    local_time = substring(text, 1, _DATETIME_LENGTH).try_cast("timestamp_ntz")
    # Apply the offset manually: Spark is ten times slower at parsing the zone than the rest of the timestamp.
    suffix = substring(text, -_OFFSET_LENGTH, _OFFSET_LENGTH)
    has_offset = ~text.endswith("+00:00") & substring(suffix, 1, 1).isin("+", "-")
    offset_minutes = when(
        has_offset, suffix.try_cast("interval hour to minute").cast("bigint")
    ).otherwise(0)
    instant = timestamp_seconds(
        elapsed_seconds(expr(_EPOCH), local_time) - offset_minutes * 60
    )
    return when(text.rlike(_EVENT_TIME_PATTERN), instant)
