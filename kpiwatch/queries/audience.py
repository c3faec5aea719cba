"""Audience queries: exact active user metrics and sketch-based estimates."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kpiwatch.clock import DAY, HOUR, TimeRange, floor_time, yesterday
from kpiwatch.functions.columns import union_all
from kpiwatch.operators import audience, sessions, sketches
from kpiwatch.plans.audience_store import AudienceStore
from kpiwatch.plans.user_store import UserActivityStore
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.streaming.playback import split_at

# Earlier timestamps come from incorrect device clocks and would create spurious cohorts.
LOGGING_START = datetime(2025, 3, 1, tzinfo=UTC)


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both."""
    return audience.compute_overlap(Dataset(spark, data_dir).events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU and rolling seven-day WAU for each service and the whole app."""
    return audience.count_rolling_active_users(Dataset(spark, data_dir).events())


def audience_growth(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count new, retained, returned and lost users for each complete day."""
    return audience.growth(Dataset(spark, data_dir).events(), yesterday(clock))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session count, depth and duration, and how many sessions span both services."""
    return sessions.aggregate_daily_sessions(Dataset(spark, data_dir).events())


def retention_by_source(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    since: datetime = LOGGING_START,
) -> DataFrame:
    """Return day-N retention for cohorts defined by first active date and traffic source."""
    return audience.retention(
        Dataset(spark, data_dir).events(TimeRange(since, floor_time(clock, DAY)))
    )


def top_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most active feed users and the click-through rate excluding each."""
    return audience.get_top_users(Dataset(spark, data_dir).feed())


def user_activity_store(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return user histories from a store built in three loads, with the second applied twice.

    The first two loads end three and two days before ``clock``, truncated to the hour, and the third
    holds the remaining rows. The store is reopened for each load, as it would be by a scheduled job.
    """
    events = Dataset(spark, data_dir).events(extra=["ingested_at"])
    cutoffs = [floor_time(clock, HOUR) - days_ago * DAY for days_ago in (3, 2)]
    loads = split_at(events, col("ingested_at"), cutoffs)
    table_name = f"user_days_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, "user-store")
    for load_id in (1, 2, 2, 3):
        UserActivityStore(spark, table_name, folder).apply(loads[load_id - 1], load_id)
    return UserActivityStore(spark, table_name, folder).histories()


def stored_audiences(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return exact active user counts for the last 1, 7 and 28 complete days from the user store."""
    table_name = f"user_days_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, "user-store")
    store = UserActivityStore(spark, table_name, folder)
    end_date = yesterday(clock)
    store.apply(Dataset(spark, data_dir).events(), load=1)
    return union_all(
        store.audience(end_date - (days - 1) * DAY, end_date).select(
            lit(days).alias("days"), "*"
        )
        for days in (1, 7, 28)
    )


def approx_bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per 15-minute bucket, with memory use independent of user count."""
    return sketches.estimate_bucket_users(Dataset(spark, data_dir).events())


def approx_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per service and day, then estimate seven-day active users from the sketches."""
    store = AudienceStore(spark, scratch_folder(spark, "audience"))
    store.summarise(Dataset(spark, data_dir).events())
    return store.audiences()


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: users who account for more than 0.1% of a service's rows."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events())
