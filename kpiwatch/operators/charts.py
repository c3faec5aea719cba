"""Build chart data in long format (``subject, chart, series, x, y``) for any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from kpiwatch.clock import UTC_ZONE
from kpiwatch.domain import APP, FEED, MESSAGES
from kpiwatch.functions.timegrid import midnight

# Placeholder in titles and labels for the chart's service or metric name.
SUBJECT_PLACEHOLDER = "{subject}"


@dataclass(frozen=True)
class LineChart:
    """A line chart definition. ``lines`` maps series names to columns, in legend order."""

    name: str
    title: str
    y_label: str
    lines: Mapping[str, str]
    x_label: str = "Date"
    kind = "line"

    @property
    def labels(self) -> tuple[str, ...]:
        """Series labels in legend order."""
        return tuple(self.lines)


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


REPORT_CHARTS = {
    FEED: (
        LineChart(
            "feed_dau", "Daily users of the feed", "DAU", _identity_mapping("dau")
        ),
        LineChart(
            "feed_views_likes",
            "Views and likes",
            "Actions",
            _identity_mapping("views", "likes"),
        ),
        LineChart("feed_ctr", "Likes per view", "CTR", _identity_mapping("ctr")),
    ),
    MESSAGES: (
        LineChart(
            "message_dau",
            "Daily users of the messenger",
            "DAU",
            _identity_mapping("dau"),
        ),
        LineChart(
            "message_count",
            "Messages sent",
            "messages_sent",
            _identity_mapping("messages_sent"),
        ),
    ),
}
ALERT_CHARTS = (
    LineChart(
        "forecast",
        f"{SUBJECT_PLACEHOLDER} against its expected range",
        SUBJECT_PLACEHOLDER,
        _identity_mapping("value", "trend", "expected", "sigma_high", "sigma_low"),
        x_label="Time",
    ),
    LineChart(
        "residual",
        f"What trend and season leave of {SUBJECT_PLACEHOLDER}",
        "Reset",
        {
            "residual": "residual",
            "sigma_high": "residual_high",
            "sigma_low": "residual_low",
            "iqr_high": "iqr_high",
            "iqr_low": "iqr_low",
        },
        x_label="Time",
    ),
)


def build_line_points(
    df: DataFrame, charts: Sequence[LineChart], subject: Column, x: Column
) -> DataFrame:
    """Explode each row into one point per series in ``charts``, including null values."""
    point_structs = [
        struct(
            lit(chart.name).alias("chart"),
            lit(series).alias("series"),
            col(column).cast("double").alias("y"),
        )
        for chart in charts
        for series, column in chart.lines.items()
    ]
    return df.select(
        "*", subject.alias("subject"), x.alias("x"), inline(array(*point_structs))
    )


def build_report_points(
    daily_df: DataFrame, service: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Build line chart points from a service's daily metrics. ``x`` is the start of each day."""
    return build_line_points(
        daily_df, REPORT_CHARTS[service], lit(service), midnight("event_date", zone)
    )


def build_stacked_points(shares_df: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Convert share charts to points: one series per layer, with its lower and upper bounds."""
    return shares_df.select(
        lit(APP).alias("subject"),
        "chart",
        col("layer").alias("series"),
        midnight("event_date", zone).alias("x"),
        col("share").alias("y"),
        "y_low",
        "y_high",
    )


def build_alert_points(history_df: DataFrame) -> DataFrame:
    """Build the forecast and residual chart points for each alerting metric."""
    return build_line_points(history_df, ALERT_CHARTS, col("metric"), col("ts"))
