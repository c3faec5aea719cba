"""Queries for each anomaly detection stage and for alerts on series from other services."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.clock import TimeRange
from kpiwatch.operators import alerts, detector, rules, series, sketches
from kpiwatch.operators.backtest import backtest
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset

_POINT = ("metric", "ts", "value")


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing one-day trend and detrended value for each point."""
    trend_df = Dataset(spark, data_dir).each_series(detector.rolling_trend)
    return trend_df.select(*_POINT, "trend", "detrended")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' seasonal offset from its trend by time of day."""
    return Dataset(spark, data_dir).each_series(detector.seasonal_profile)


def decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each point into trend, daily seasonality and residual."""
    decomposed_df = Dataset(spark, data_dir).each_series(detector.decompose)
    return decomposed_df.select(*_POINT, "trend", "seasonal", "expected", "residual")


def sigma_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-sigma band around each expected value, flagging points outside it."""
    scored_df = _score_series(spark, data_dir).withColumnRenamed(
        "outside_band", "outside"
    )
    return scored_df.select(
        *_POINT, "expected", "sigma", "sigma_low", "sigma_high", "outside"
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact IQR fences and outlier counts for each series' residuals."""
    return Dataset(spark, data_dir).each_series(detector.fence_summary)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR fences from a bounded-size quantile sketch of the residuals."""
    return sketches.estimate_residual_fences(decompose(spark, data_dir))


def latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score (0 to 2) of each series' latest point."""
    return detector.get_latest_points(_score_series(spark, data_dir)).select(
        *_POINT, "residual", "score"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert message for each series whose latest point is anomalous."""
    alerts_df = alerts.alert_messages(
        detector.get_latest_points(_score_series(spark, data_dir))
    )
    return alerts_df.select(
        "metric", "ts", "score", "value", "direction", "deviation", "text"
    )


def forecast_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three days of value, trend, expected value and sigma band per alerting series."""
    history_df = alerts.get_alert_history(_score_series(spark, data_dir))
    return history_df.select(*_POINT, "trend", "expected", "sigma_low", "sigma_high")


def residual_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three days of residuals with sigma and IQR limits per alerting series."""
    limit_exprs = (
        "residual_low AS sigma_low",
        "residual_high AS sigma_high",
        "iqr_low",
        "iqr_high",
    )
    history_df = alerts.get_alert_history(_score_series(spark, data_dir))
    return history_df.selectExpr("metric", "ts", "residual", *limit_exprs)


def rule_tuned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest score and alert channel, as configured by its monitor rule."""
    data = Dataset(spark, data_dir)
    scored_df = data.each_series(rules.tuned_scores, rules=data.table("monitor_rules"))
    return scored_df.select("metric", "ts", "trend", "score", "channel", "chart_points")


def detector_backtest(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Score each of yesterday's points using only its series' history up to that point."""
    return Dataset(spark, data_dir).each_series(
        backtest, span=TimeRange.complete_days(clock, 1)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous points into episodes."""
    return Dataset(spark, data_dir).each_series(alerts.episodes)


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after applying a one-hour cooldown per series."""
    return Dataset(spark, data_dir).each_series(alerts.cooldown)


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of series that are anomalous at each timestamp."""
    return alerts.count_concurrent_anomalies(_score_series(spark, data_dir))


def series_gaps(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each series' intervals of missing data, including gaps ongoing at ``clock``."""
    return Dataset(spark, data_dir).each_series(series.gaps, clock=clock)


def _score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).each_series(detector.judge)
