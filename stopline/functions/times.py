"""UTC timestamp expressions, independent of the session or system time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MAX_EPOCH_SECONDS = 4e9
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact for any 64-bit value."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's bucket, where each bucket spans ``bucket_micros`` microseconds."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def event_millis(epoch_seconds: Column) -> Column:
    """Convert a camera's epoch seconds to the nearest epoch millisecond, or null if out of range."""
    return F.when(
        epoch_seconds.between(0, _MAX_EPOCH_SECONDS),
        F.floor(epoch_seconds * 1000 + 0.5),
    )


def event_time(epoch_seconds: Column) -> Column:
    """Return ``event_millis`` as a timestamp."""
    return F.timestamp_millis(event_millis(epoch_seconds))


def parse_iso(text: Column) -> Column:
    """Parse a UTC timestamp like ``2025-03-13T08:05:09.25``, with a T or space separator. Return null if invalid."""
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp like ``2025-03-13T08:05:09.250000``, omitting fractional seconds if zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), _pad_number(micros, 6))
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        _format_time_of_day(timestamp),
        fraction,
    )


def format_ctime(timestamp: Column) -> Column:
    """Format a timestamp like ``Thu Mar  6 08:05:09 2025``."""
    date = utc_date(timestamp)
    date_parts = (
        F.dayname(date),
        F.monthname(date),
        _pad_number(F.dayofmonth(date), 2, " "),
    )
    return F.when(
        timestamp.isNotNull(),
        F.concat_ws(
            " ",
            *date_parts,
            _format_time_of_day(timestamp),
            F.year(date).cast("string"),
        ),
    )


def format_seconds(millis: Column) -> Column:
    """Format milliseconds as seconds with three decimal places."""
    return F.concat(
        floor_div(millis, 1000).cast("string"),
        F.lit("."),
        _pad_number(millis % 1000, 3),
    )


def _format_time_of_day(timestamp: Column) -> Column:
    micros = F.pmod(F.unix_micros(timestamp), F.lit(DAY))
    hours, minutes, seconds = (
        _pad_number(F.floor(micros / unit) % 60, 2) for unit in (HOUR, MINUTE, SECOND)
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def _pad_number(number: Column, width: int, fill: str = "0") -> Column:
    return F.lpad(number.cast("string"), width, fill)
