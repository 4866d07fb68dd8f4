"""Time arithmetic on ``TIMESTAMP_NTZ`` that does not depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret ``ts`` in the system time zone."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def truncate_to_day(ts_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(ts_col).cast("date")


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return truncate_to_day(ts_col).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def has_expired(start: Column, ttl: timedelta | None, now: Column) -> Column:
    """Return whether at least ``ttl`` has elapsed since ``start``; false if any argument is null."""
    return (
        F.lit(False)
        if ttl is None
        else F.coalesce(start + F.lit(ttl) <= now, F.lit(False))
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    return timestamp_ntz_lit(EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        ts
    )
