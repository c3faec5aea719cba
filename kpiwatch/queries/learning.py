"""Model-based queries: forecasting, classification, clustering and anomaly scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.clock import TimeRange
from kpiwatch.models import classifier, clusters, forecast, joint, like_rate, smoothing
from kpiwatch.operators.detector import decompose
from kpiwatch.plans.monitor import load_monitored_series
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day of each series using exponential smoothing."""
    return Dataset(spark, data_dir).each_series(smoothing.smoothed_forecast)


def learned_forecast(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Forecast each point from yesterday onward with a 95% interval, training on earlier data."""
    cutoff = TimeRange.complete_days(clock, 1).start
    return Dataset(spark, data_dir).each_series(
        forecast.learned_forecast, cutoff=cutoff
    )


def incident_classifier(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Predict incident probability per point for the last five days, training on earlier data."""
    dataset = Dataset(spark, data_dir)
    cutoff = TimeRange.complete_days(clock, 5).start
    return classifier.predict_incident_probabilities(
        dataset.points(), dataset.table("incident_labels"), cutoff
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into at most four groups by daily profile."""
    return clusters.cluster_shapes(
        Dataset(spark, data_dir).each_series(clusters.day_shapes)
    )


def like_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected click-through rate by operating system, traffic source and hour."""
    return like_rate.fit_like_rates(Dataset(spark, data_dir).feed())


def joint_anomaly_score(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Score each 15-minute bucket by its Mahalanobis distance across the four main metrics."""
    series = load_monitored_series(spark, clock, Dataset(spark, data_dir).logs)
    return joint.compute_mahalanobis_distances(decompose(series))
