"""Time series diagnostics for detector tuning and root cause analysis of alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.clock import TimeRange
from kpiwatch.operators import correlation, detector, incidents, robust, series, shifts
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset


def season_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1, 6, 12, 24 and 168 hours."""
    return Dataset(spark, data_dir).each_series(series.lag_correlations)


def correlated_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return all pairs of series whose residuals were positively correlated yesterday."""
    return correlation.find_correlated_pairs(
        _load_previous_day_residuals(spark, data_dir, clock)
    )


def correlated_groups(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Group series into connected components of yesterday's residual correlation graph."""
    return correlation.correlated_groups(
        _load_previous_day_residuals(spark, data_dir, clock)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against labelled incidents over a grid of thresholds."""
    dataset = Dataset(spark, data_dir)
    return incidents.threshold_sweep(dataset.points(), dataset.table("incident_labels"))


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled incident with its detection time and delay, if it was detected."""
    dataset = Dataset(spark, data_dir)
    return incidents.compute_detection_delays(
        dataset.points(), dataset.table("incident_labels")
    )


def learned_sigma_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``sigma_k`` with the best F1 score on each series' labelled incidents."""
    dataset = Dataset(spark, data_dir)
    return incidents.tune_sigma_k(dataset.points(), dataset.table("incident_labels"))


def robust_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' residual standard deviation, removing outliers by sigma clipping."""
    return Dataset(spark, data_dir).each_series(robust.clipped_sigma)


def median_polish_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' daily seasonal profile by median polish, which is robust to spikes."""
    return Dataset(spark, data_dir).each_series(robust.median_polish)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into segments at its level shifts."""
    return Dataset(spark, data_dir).each_series(shifts.level_shifts)


def _load_previous_day_residuals(
    spark: SparkSession, data_dir: str, clock: datetime
) -> DataFrame:
    decomposed = Dataset(spark, data_dir).each_series(detector.decompose)
    return correlation.build_residual_vectors(
        decomposed, TimeRange.complete_days(clock, 1)
    )
