"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Metrics and alerts are evaluated at ticks; requests and agent points are grouped into buckets.
TICK = 15 * SECOND
BUCKET = 10 * SECOND


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamped to a range Python can represent."""
    min_micros, max_micros = (
        to_micros(EPOCH.replace(year=year) - EPOCH) for year in (2, 9999)
    )
    return EPOCH + timedelta(
        microseconds=min(max(epoch_micros, min_micros), max_micros)
    )


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(step))))


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``step`` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(to_micros(step))))


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by ``offset`` in elapsed time; a day is always 24 hours."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / 86400).cast("int"))


def nanos_to_micros(nanos: Column) -> Column:
    """Convert non-negative nanoseconds, which may overflow a long, to whole microseconds."""
    return call_function("div", nanos.try_cast("decimal(20,0)"), lit(1000))
