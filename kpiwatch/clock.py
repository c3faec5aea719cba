"""Helpers for a run's as-of time and the time ranges derived from it.

Jobs receive an as-of time instead of reading the wall clock, so a retry or backfill produces the
same result as the scheduled run. Day boundaries are in UTC unless a ``zone`` is given. Datetimes
always represent instants and are returned in UTC.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
UTC_ZONE = "UTC"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta.resolution


def from_micros(count: int) -> datetime:
    """Return the UTC datetime ``count`` microseconds after the Unix epoch."""
    return EPOCH + timedelta(microseconds=count)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_time(moment: datetime, interval: timedelta) -> datetime:
    """Round ``moment`` down to a multiple of ``interval``, such as 15 minutes or one day."""
    return EPOCH + (as_utc(moment) - EPOCH) // interval * interval


def wall_clock() -> Iterator[datetime]:
    """Yield the current UTC time on each iteration, for use by long-running jobs."""
    while True:
        yield datetime.now(UTC)


def get_timezone(zone: str) -> ZoneInfo:
    """Look up a time zone by name, raising ``ValueError`` with an example name if it is unknown."""
    try:
        return ZoneInfo(zone)
    except (KeyError, ValueError, OSError):
        raise ValueError(
            f"unknown time zone '{zone}'; use a name like Europe/Oslo"
        ) from None


def to_local_date(moment: datetime, zone: str = UTC_ZONE) -> date:
    """Return the local date of ``moment`` in ``zone``."""
    return as_utc(moment).astimezone(get_timezone(zone)).date()


def start_of_day(day: date, zone: str = UTC_ZONE) -> datetime:
    """Return local midnight in UTC, or the day's first instant if a DST change skips midnight."""
    return as_utc(datetime.combine(day, time(), get_timezone(zone)))


def yesterday(as_of: datetime, zone: str = UTC_ZONE) -> date:
    """Return the last complete day before ``as_of``."""
    return to_local_date(as_of, zone) - DAY


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def complete_days(
        cls, as_of: datetime, days: int, zone: str = UTC_ZONE
    ) -> TimeRange:
        """Return the ``days`` full calendar days before the as-of date, accounting for DST."""
        today = to_local_date(as_of, zone)
        return cls(start_of_day(today - days * DAY, zone), start_of_day(today, zone))

    @classmethod
    def lookback(cls, as_of: datetime, days: int, zone: str = UTC_ZONE) -> TimeRange:
        """Return the range from midnight ``days`` days ago through the last closed quarter hour."""
        return cls(
            cls.complete_days(as_of, days, zone).start, floor_time(as_of, QUARTER_HOUR)
        )

    @classmethod
    def of_day(cls, day: date) -> TimeRange:
        """Return the range covering one UTC day."""
        return cls(start_of_day(day), start_of_day(day + DAY))

    @property
    def first_day(self) -> date:
        """First UTC date in the range. Stored tables are partitioned by UTC date."""
        return as_utc(self.start).date()

    @property
    def last_day(self) -> date:
        """Last UTC date in the range."""
        return (as_utc(self.end) - timedelta.resolution).date()

    def holds(self, column: str = "time") -> Column:
        """Build a range filter on the untransformed column to allow predicate pushdown."""
        return (col(column) >= as_utc(self.start)) & (col(column) < as_utc(self.end))
