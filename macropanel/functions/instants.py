"""UTC date and timestamp arithmetic that doesn't depend on the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_from_unix_date, floor, unix_micros


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in UTC with second precision, as stored in fact rows."""
    return timestamp.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_micros(timestamp) / to_micros(timedelta(days=1))).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Subtracting timestamps would be affected by DST in the session time zone."""
    return unix_micros(end) - unix_micros(start)
