"""Feed and messenger text summaries for the morning report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from kpiwatch.functions.text import format_signed_percent, two_decimals
from kpiwatch.operators.activity import day_over_day

FEED_TEXT = "Feed report for %s\nDAU: %d\nLikes: %d\nViews: %d\nCTR: %s"
MESSAGE_TEXT = "Messenger report for %s\nDAU: %d (%s)\nMessages sent: %d (%s)"


def with_feed_summary(feed_daily: DataFrame, report_date: date) -> DataFrame:
    """Add a ``summary`` column with formatted metrics for ``report_date``, null on other rows."""
    text = format_string(
        FEED_TEXT, _event_date_string(), "dau", "likes", "views", two_decimals("ctr")
    )
    return feed_daily.withColumn(
        "summary", when(col("event_date") == report_date, text)
    )


def with_message_summary(message_daily: DataFrame, report_date: date) -> DataFrame:
    """Add day-over-day changes in DAU and messages sent, and a ``summary`` for ``report_date``."""
    changes = day_over_day(message_daily, {"dau": "dau", "messages": "messages_sent"})

    def pivot_metric(metric: str, column: str) -> Column:
        return F.max(when(col("metric") == metric, col(column)))

    daily_metrics = changes.groupBy("event_date").agg(
        pivot_metric("dau", "value").cast("long").alias("dau"),
        pivot_metric("messages", "value").cast("long").alias("messages_sent"),
        pivot_metric("dau", "change_pct").alias("dau_change_pct"),
        pivot_metric("messages", "change_pct").alias("messages_change_pct"),
    )
    text = format_string(
        MESSAGE_TEXT,
        _event_date_string(),
        "dau",
        format_signed_percent("dau_change_pct"),
        "messages_sent",
        format_signed_percent("messages_change_pct"),
    )
    return daily_metrics.withColumn(
        "summary", when(col("event_date") == report_date, text)
    )


def _event_date_string() -> Column:
    return col("event_date").cast("string")
