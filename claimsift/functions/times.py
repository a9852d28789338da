"""Date and TIMESTAMP_NTZ helpers whose arithmetic is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    expr,
    lit,
    localtimestamp,
    timestamp_seconds,
    trunc,
    unix_micros,
)

SECONDS_PER_HOUR = 3600

_EPOCH = datetime(1970, 1, 1)


def timestamp_or_now(now: datetime | None = None) -> Column:
    """Return ``now`` as a TIMESTAMP_NTZ, defaulting to the session's current local time."""
    return (
        localtimestamp() if now is None else lit(now.isoformat()).cast("timestamp_ntz")
    )


def date_or_today(as_of: date | None = None) -> Column:
    """Return ``as_of`` as a date column, defaulting to the current date."""
    return current_date() if as_of is None else lit(as_of.isoformat()).cast("date")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def as_instant(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, assuming UTC. Watermarks require TIMESTAMP."""
    return timestamp_seconds(seconds_between(timestamp_or_now(_EPOCH), timestamp_ntz))


def as_timestamp_ntz(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC. This is the inverse of ``as_instant``."""
    return timestamp_or_now(_EPOCH) + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )
