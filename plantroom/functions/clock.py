"""UTC time arithmetic on epoch seconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(bucket_seconds: int, column: str = "ts") -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.expr(f"floor(unix_seconds({column}) / {bucket_seconds})")


def utc_date(column: str = "ts") -> Column:
    """Return the UTC date of the timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / {DAY})))")


def is_in_dates(dates: Iterable[date], column: str = "date") -> Column:
    """Check whether the column's value is in ``dates``, which must not be empty."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column} IN ({date_literals})")


def truncate_to_utc_hour(column: str = "ts") -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({column}) / {HOUR}) * {HOUR})")


def hour_of_day(column: str = "ts") -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds({column}), {DAY}) DIV {HOUR})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / 1000000")


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
