"""Queries for the 15-minute monitor of both logs, its inputs, and replays of past runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.functions.timegrid import minute_of_day, slot_label
from kpiwatch.operators import activity, detector, monitoring
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.plans import monitor as job
from kpiwatch.plans import report, schedule
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.sinks.delivery import Destination

DEFAULT_OUTAGE_CLOCK = datetime(2025, 3, 12, 14, 7, tzinfo=UTC)

METRIC_SETTINGS = {
    # CTR is null for a bucket with no views, which would otherwise make the trend null for a day.
    "ctr": DetectorSettings(min_periods=48),
    "views": DetectorSettings(period=192),
    "likes": DetectorSettings(sigma_k=4, iqr_k=3),
    "messages_android": DetectorSettings(periods=1),
}


def feed_buckets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return feed metrics for each closed 15-minute bucket in the lookback window."""
    return activity.feed_buckets(
        Dataset(spark, data_dir).feed(job.lookback(clock, FEED))
    )


def message_buckets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return message metrics for each closed 15-minute bucket in the lookback window."""
    messages = Dataset(spark, data_dir).messages(job.lookback(clock, MESSAGES))
    return activity.message_buckets(messages)


def monitored_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the nine monitored metrics in long format."""
    series = job.load_monitored_series(spark, clock, Dataset(spark, data_dir).logs)
    return series.select(
        "metric", "ts", slot_label(minute_of_day("ts")).alias("hm"), "value"
    )


def monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each metric's latest point, limits and score as a dry run with no delivery."""
    series = job.load_monitored_series(spark, clock, Dataset(spark, data_dir).logs)
    limit_cols = ("sigma_low", "sigma_high", "residual", "iqr_low", "iqr_high")
    return detector.get_latest_points(detector.judge(series)).select(
        "metric", "ts", "value", *limit_cols, "score"
    )


def anomaly_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the monitor, deliver its alerts and charts, and return the verdict for each metric."""
    verdicts = job.run_monitor(
        spark, clock, Dataset(spark, data_dir).logs, _scratch_destination(spark)
    )
    return verdicts.select("metric", "ts", "value", "expected", "sigma", "score")


def per_metric_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the monitor with per-metric settings and return verdicts with chart point counts."""
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    verdicts = job.run_monitor(
        spark, clock, logs, destination, overrides=METRIC_SETTINGS
    )
    points_by_metric = (
        destination.charts(spark).read().groupBy(col("subject").alias("metric"))
    )
    point_counts = points_by_metric.agg(count_distinct("x").alias("chart_points"))
    limit_cols = ("sigma_low", "sigma_high", "iqr_low", "iqr_high")
    return (
        verdicts.join(point_counts, "metric", "left")
        .fillna(0, "chart_points")
        .select(
            "metric", "ts", "value", "expected", *limit_cols, "score", "chart_points"
        )
    )


def delivery_manifest(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the report and the monitor, and list their messages and charts in delivery order."""
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    report.run_daily_report(spark, clock, logs, destination)
    job.run_monitor(spark, clock, logs, destination)
    manifest = destination.manifest(spark).read()
    return manifest.select(
        "part", "item", "position", "kind", "title", "y_label", "legend", "points"
    )


def monitor_alert_outbox(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the outbox after two retries of a partial run that delivered only feed alerts."""
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    _, recent_points = job.record_check(spark, clock, logs, destination)
    job.deliver_alerts(recent_points.where(col("service") == FEED), destination)
    for _ in range(2):
        job.run_monitor(spark, clock, logs, destination)
    outbox = destination.outbox(spark).read().withColumnRenamed("subject", "metric")
    alert_cols = ("score", "value", "previous", "direction", "deviation")
    return outbox.select("metric", "ts", *alert_cols, "text")


def monitor_alert_charts(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the stored forecast and residual charts for each metric that triggers an alert."""
    destination = _scratch_destination(spark)
    job.run_monitor(spark, clock, Dataset(spark, data_dir).logs, destination)
    points = destination.charts(spark).read().withColumnRenamed("subject", "metric")
    return points.select("metric", "chart", "series", "x", "y")


def outage_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_OUTAGE_CLOCK
) -> DataFrame:
    """Return verdicts with empty buckets zero-filled so that a total outage is detected."""
    series = job.load_monitored_series(
        spark, clock, Dataset(spark, data_dir).logs, fill_gaps=True
    )
    verdicts = detector.get_latest_points(detector.judge(series))
    return verdicts.select("metric", "ts", "value", "filled", "expected", "score")


def equal_age_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return verdicts with the same allowed lateness applied to every bucket.

    This prevents late-arriving rows from causing a false drop in the latest bucket.
    """
    series = job.load_monitored_series(
        spark, clock, Dataset(spark, data_dir).logs, equal_age=True
    )
    verdicts = detector.get_latest_points(detector.judge(series))
    return verdicts.select("metric", "ts", "value", "expected", "score")


def segment_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return verdicts by city and operating system to catch failures masked by the totals."""
    verdicts = job.check_segments(spark, clock, Dataset(spark, data_dir).logs)
    return verdicts.select("city", "os", "metric", "ts", "value", "points", "score")


def alert_drilldown(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Break down the latest bucket's deviation from baseline by OS, traffic source and city."""
    return monitoring.drilldown(Dataset(spark, data_dir).events(extra=["city"]), clock)


def same_slot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active users per 15-minute bucket with the same slot a day and a week earlier."""
    return monitoring.compare_same_slot(Dataset(spark, data_dir).events())


def report_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each scheduled daily report and compare its metrics with those including late rows."""
    dataset = Dataset(spark, data_dir)
    return schedule.replay_reports(spark, dataset.logs, dataset.table("job_runs"))


def monitor_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each scheduled monitor run on the rows ingested by then and return its verdicts."""
    dataset = Dataset(spark, data_dir)
    verdicts = schedule.replay_monitor(spark, dataset.logs, dataset.table("job_runs"))
    return verdicts.select("scheduled_at", "metric", "ts", "value", "expected", "score")


def _scratch_destination(spark: SparkSession) -> Destination:
    return Destination(scratch_folder(spark, "monitor"), channel="alerts")
