"""Time helpers that do not depend on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collector clock text: ISO 8601 date and time with an optional fraction of up
# to six digits and no zone.
CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_clock_text(text: Column) -> Column:
    """ISO 8601 clock text read as a UTC instant; null when it is not one.

    Text of the exact shape is cast with the zone it lacks, so the result never
    depends on the session time zone.
    """
    return F.when(text.rlike(CLOCK_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, truncated: the precision of the retention rule."""
    return F.unix_seconds(ts)


def as_utc(moment: datetime) -> datetime:
    """A datetime made zone-aware; naive values are taken as UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def cutoff_second(as_of: datetime, ttl: timedelta) -> int:
    """Whole second of ``as_of - ttl``, counted from the epoch."""
    moment = as_utc(as_of) - ttl
    return int(moment.timestamp() // 1)
