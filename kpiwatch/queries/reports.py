"""Queries for the daily report, its sections, and the underlying KPIs and shares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kpiwatch.clock import TimeRange, yesterday
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.timegrid import utc_date
from kpiwatch.operators import activity, charts, shares, summaries
from kpiwatch.plans import report
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.sinks.delivery import Destination

_POINT = ("chart", "series", "x", "y")


def daily_report(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the full report twice to simulate a retry, and return the nine stored charts."""
    destination = _scratch_destination(spark)
    for _ in range(2):
        report.run_daily_report(
            spark, clock, Dataset(spark, data_dir).logs, destination
        )
    event_date = utc_date("x").alias("event_date")
    return (
        destination.charts(spark)
        .read()
        .select("chart", "series", event_date, "y", "y_low", "y_high")
    )


def feed_report(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Deliver the feed report, and return the week's daily KPIs with yesterday's summary."""
    feed_source = Dataset(spark, data_dir).logs.feed
    return report.run_feed_report(
        spark, clock, feed_source, _scratch_destination(spark)
    )


def message_report(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Deliver the messenger report, and return the week's KPIs with day-over-day changes."""
    message_source = Dataset(spark, data_dir).logs.messages
    return report.run_message_report(
        spark, clock, message_source, _scratch_destination(spark)
    )


def share_report(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Deliver the four stacked share charts, and return their layers."""
    return report.run_share_report(
        spark, clock, Dataset(spark, data_dir).logs, _scratch_destination(spark)
    )


def feed_daily(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return DAU, likes, views and click-through rate for each day of the report week."""
    return activity.feed_daily(Dataset(spark, data_dir).feed(_report_week(clock)))


def message_daily(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count distinct senders and messages sent for each day of the report week."""
    return activity.message_daily(
        Dataset(spark, data_dir).messages(_report_week(clock))
    )


def feed_summary(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return yesterday's feed KPIs and summary text without delivering them."""
    feed_df = Dataset(spark, data_dir).feed(TimeRange.complete_days(clock, 1))
    return summaries.with_feed_summary(activity.feed_daily(feed_df), yesterday(clock))


def message_summary(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return yesterday's messenger KPIs, changes and summary text without delivering them."""
    daily_df = activity.message_daily(
        Dataset(spark, data_dir).messages(TimeRange.complete_days(clock, 2))
    )
    return summaries.with_message_summary(daily_df, yesterday(clock)).dropna(
        subset="summary"
    )


def line_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the data points for the report's four single-series line charts."""
    feed_df = charts.build_report_points(feed_daily(spark, data_dir, clock), FEED)
    messages_df = charts.build_report_points(
        message_daily(spark, data_dir, clock), MESSAGES
    )
    return (
        union_all([feed_df, messages_df])
        .where(col("chart") != "feed_views_likes")
        .select(*_POINT)
    )


def paired_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the data points for the report's views and likes chart."""
    points_df = charts.build_report_points(feed_daily(spark, data_dir, clock), FEED)
    return points_df.where(col("chart") == "feed_views_likes").select(*_POINT)


def feed_segments(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate feed actions and DAU by day, traffic source and OS for the report week."""
    return activity.segments(Dataset(spark, data_dir).feed(_report_week(clock)))


def message_segments(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate messages and senders by day, traffic source and OS for the report week."""
    return activity.segments(Dataset(spark, data_dir).messages(_report_week(clock)))


def combined_segments(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Join the report week's feed and messenger segments on date (many-to-many)."""
    return activity.join_service_segments(
        feed_segments(spark, data_dir, clock), message_segments(spark, data_dir, clock)
    )


def segment_pivot(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Pivot the report week's action counts by service and known segment, filling missing days."""
    return activity.pivot_segments(
        Dataset(spark, data_dir).events(_report_week(clock)), _report_week(clock)
    )


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily KPIs with the previous calendar day over the full history."""
    data = Dataset(spark, data_dir)
    feed_df = activity.day_over_day(
        activity.feed_daily(data.feed()),
        {"feed_dau": "dau", "views": "views", "likes": "likes"},
    )
    messages_df = activity.day_over_day(
        activity.message_daily(data.messages()),
        {"message_dau": "dau", "messages_sent": "messages_sent"},
    )
    return feed_df.unionByName(messages_df)


def action_share_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of actions by service."""
    return _compute_shares(spark, data_dir, "actions")


def action_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of actions by service and traffic source."""
    return _compute_shares(spark, data_dir, "actions", "source")


def action_share_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of actions by service and OS."""
    return _compute_shares(spark, data_dir, "actions", "os")


def dau_share_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of DAU by service, with DAU summed across segments."""
    return _compute_shares(spark, data_dir, "dau")


def dau_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of DAU by service and traffic source."""
    return _compute_shares(spark, data_dir, "dau", "source")


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked chart data for daily feed actions, with one layer per city."""
    layers_df = shares.stack_by(Dataset(spark, data_dir).feed(extra=["city"]), "city")
    return layers_df.select(
        "event_date", "city", "position", "amount", "y_low", "y_high"
    )


def kpi_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed KPIs over a cube of day, traffic source and OS, with exact subtotals."""
    return activity.cube_segments(Dataset(spark, data_dir).feed())


def ctr_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day-over-day CTR change into audience mix and rate effects."""
    return activity.decompose_ctr_change(Dataset(spark, data_dir).feed())


def _report_week(clock: datetime) -> TimeRange:
    return TimeRange.complete_days(clock, report.REPORT_DAYS)


def _scratch_destination(spark: SparkSession) -> Destination:
    return Destination(scratch_folder(spark, "report"), channel="reports")


def _compute_shares(
    spark: SparkSession, data_dir: str, measure: str, by: str | None = None
) -> DataFrame:
    segments_df = activity.segments(Dataset(spark, data_dir).events(), "service")
    return shares.shares(segments_df, measure, by).drop("position", "y_low", "y_high")
