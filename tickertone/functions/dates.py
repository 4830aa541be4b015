"""Strict date and timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's casts reject invalid calendar dates but accept many formats, so validate the format first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def written_date(text: Column) -> Column:
    """Parse the publisher's date from the first ten characters of a timestamp, without time zone conversion."""
    return parse_iso_date(F.substring(text, 1, 10))


def iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a UTC offset as a timestamp, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_WITH_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def time_bucket_index(micros: Column, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket since the epoch, using exact floor division."""
    bucket_size = F.lit(bucket_micros)
    return F.call_function("div", micros - F.pmod(micros, bucket_size), bucket_size)


def micros_to_date(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a date."""
    return F.date_from_unix_date(time_bucket_index(micros, MICROS_PER_DAY).cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_date(F.unix_micros(timestamp))


def wall_clock_micros(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as wall-clock microseconds since 1970-01-01."""
    return F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def format_year(date: Column) -> Column:
    """Format a date as ``yyyy``."""
    return F.substring(date.cast("string"), 1, 4)
