"""Time bucket, date and time-of-day expressions, in UTC unless a ``zone`` is given.

Calculations use integer arithmetic on epoch microseconds, so results do not depend on the session
time zone. Buckets are defined in absolute time, so DST transitions never skip or repeat a bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_add,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
)

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, UTC_ZONE, to_micros
from kpiwatch.functions.columns import ColumnOrName, as_column


def offset_in_bucket(ts: ColumnOrName, interval: timedelta) -> Column:
    """Return the offset of ``ts``, in microseconds, within its bucket of length ``interval``."""
    return pmod(unix_micros(ts), lit(to_micros(interval)))


def bucket_start(ts: ColumnOrName, interval: timedelta = QUARTER_HOUR) -> Column:
    """Return the start of the bucket containing ``ts``."""
    return timestamp_micros(unix_micros(ts) - offset_in_bucket(ts, interval))


def bucket_number(ts: ColumnOrName, interval: timedelta = QUARTER_HOUR) -> Column:
    """Return the bucket index of ``ts`` relative to the Unix epoch (negative before 1970)."""
    return call_function(
        "div",
        unix_micros(ts) - offset_in_bucket(ts, interval),
        lit(to_micros(interval)),
    )


def bucket_start_from_number(
    index: ColumnOrName, interval: timedelta = QUARTER_HOUR
) -> Column:
    """Return the start of the bucket at ``index``; the inverse of ``bucket_number``."""
    return timestamp_micros(as_column(index).cast("long") * to_micros(interval))


def shifted(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``ts`` by an exact duration."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def bucket_end(ts: ColumnOrName) -> Column:
    """Return the exclusive end of the 15-minute bucket containing ``ts``."""
    return shifted(bucket_start(ts), QUARTER_HOUR)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(bucket_number(ts, DAY).cast("int"))


def local_date(ts: ColumnOrName, zone: str) -> Column:
    """Return the local date of ``ts`` in ``zone``."""
    return utc_date(_to_local_time(ts, zone))


def midnight(day: ColumnOrName, zone: str = UTC_ZONE) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    local_midnight = bucket_start_from_number(unix_date(day), DAY)
    return (
        local_midnight if zone == UTC_ZONE else to_utc_timestamp(local_midnight, zone)
    )


def quarters_in_day(day: ColumnOrName, zone: str) -> Column:
    """Count the 15-minute buckets in ``day``: 96, or usually 92 or 100 on a DST transition."""
    day_bounds = midnight(day, zone), midnight(date_add(day, 1), zone)
    return elapsed(*day_bounds, QUARTER_HOUR).cast("int")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day (0 to 23)."""
    return (offset_in_bucket(ts, DAY) / to_micros(HOUR)).cast("int")


def minute_of_day(ts: ColumnOrName, zone: str = UTC_ZONE) -> Column:
    """Return the minute of the day (0 to 1439), the time slot used to estimate seasonality."""
    return (offset_in_bucket(_to_local_time(ts, zone), DAY) / to_micros(MINUTE)).cast(
        "int"
    )


def slot_label(minute: ColumnOrName) -> Column:
    """Format a minute of the day as ``HH:mm``."""
    minute = as_column(minute)
    parts = ((minute / 60).cast("int"), minute % 60)
    return concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in parts])


def _to_local_time(ts: ColumnOrName, zone: str) -> Column:
    """Shift ``ts`` by the UTC offset of ``zone``, so that reading it as UTC gives local time."""
    return as_column(ts) if zone == UTC_ZONE else from_utc_timestamp(ts, zone)
