"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are UTC wall-clock values of type ``timestamp_ntz``. Many Spark datetime functions
implicitly convert these to the session time zone, which shifts values around daylight saving
transitions. The expressions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal, such as ``timestamp_literal("2024-01-01")``."""
    return lit(text).cast("timestamp_ntz")


def in_time_range(timestamp: Column, start: str | None, end: str | None) -> Column:
    """Check whether a timestamp is in ``[start, end)``. A bound of ``None`` leaves that side unbounded."""
    start_condition = (
        lit(True) if start is None else timestamp >= timestamp_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (timestamp < timestamp_literal(end))
    )


def epoch() -> Column:
    """Return the Unix epoch, which is also the value an unset clock reports."""
    return timestamp_literal("1970-01-01")


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return call_function("div", timestamp - epoch(), _microsecond_interval())


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return epoch() + _microsecond_interval() * micros


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        seconds.between(-62_135_596_800, 253_402_300_799),
        from_micros(seconds.cast("long") * MICROS_PER_SECOND),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def floor_div(value: Column, divisor: int) -> Column:
    """Return the exact floor division of an integer by ``divisor``, for use as a bucket index."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return epoch() - timestamp


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_calendar_date(timestamp), "month")


def to_year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer."""
    return year(timestamp) * 100 + month(timestamp)


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``, which watermarks require."""
    return timestamp_micros(to_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(instant))


def utc_to_local(timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), time_zone, timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
