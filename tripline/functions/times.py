"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values through the
session time zone, which shifts timestamps that fall in a daylight saving time gap. These
expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def in_range(ts: Column, start: date | datetime, end: date | datetime) -> Column:
    """Return ``start <= ts < end`` in a form that supports Parquet predicate pushdown."""
    return (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def _decimal_epoch_seconds(ts: Column) -> Column:
    return (ts - timestamp_literal(_EPOCH)).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return F.floor(_decimal_epoch_seconds(ts)).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return F.floor(_decimal_epoch_seconds(ts) * 1000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (_decimal_epoch_seconds(ts) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    is_in_range = millis.between(
        duration_micros(datetime.min - _EPOCH) // 1000,
        duration_micros(datetime.max - _EPOCH) // 1000,
    )
    return F.when(
        is_in_range, F.timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def window_start(ts: Column, window_duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    micros = epoch_micros(ts)
    return from_epoch_micros(
        micros - F.pmod(micros, F.lit(duration_micros(window_duration)))
    )


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(ts.cast("date"), "month")


def format_timestamp(ts: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(ts.cast("string"), ".", 1)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed, e.g. 00:00:59 to 00:01:01 is one minute."""
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time in fractional units, truncating both timestamps to the second."""
    return (epoch_seconds(end) - epoch_seconds(start)) / unit.total_seconds()
