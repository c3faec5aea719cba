"""The 15-minute monitor: score the latest bucket of nine metrics and deliver anomaly alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kpiwatch.clock import QUARTER_HOUR, UTC_ZONE, TimeRange, as_utc, floor_time
from kpiwatch.domain import FEED, SERVICES
from kpiwatch.functions.columns import union_all
from kpiwatch.operators import alerts, charts, corrections, detector, monitoring
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings, Overrides
from kpiwatch.operators.layout import SingleTaskLayout
from kpiwatch.operators.manifest import manifest
from kpiwatch.plans.landing import FreshnessObserver
from kpiwatch.sinks.delivery import ALERT, WITHDRAWAL, Destination
from kpiwatch.sinks.revisions import FIRST_ATTEMPT, Attempt, Revision
from kpiwatch.sources.logs import Logs, union_logs
from kpiwatch.sources.schemas import EXTRA_LOG_COLUMNS


def lookback(clock: datetime, service: str, zone: str = UTC_ZONE) -> TimeRange:
    """Return the time range to read from a service's log for a check at ``clock``."""
    return TimeRange.lookback(clock, monitoring.LOOKBACK_DAYS[service], zone)


def load_monitored_series(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    *,
    zone: str = UTC_ZONE,
    fill_gaps: bool = False,
    equal_age: bool = False,
    arrivals: FreshnessObserver | None = None,
) -> DataFrame:
    """Load the nine metric series. The lookback caps each at 22 days regardless of log size.

    Args:
        zone: Time zone used to align the start of the lookback to midnight.
        fill_gaps: Fill empty buckets with zero. Otherwise they are skipped, and the latest
            non-empty bucket is scored again.
        equal_age: Exclude late-arriving rows from the history so that it is comparable with the
            newest bucket, whose late rows have not arrived yet. Requires ``ingested_at``.
        arrivals: Observer that receives each bucket's maximum ``ingested_at``.
    """
    extra_cols = ["ingested_at"] if equal_age or arrivals else []
    spans = {service: lookback(clock, service, zone) for service in SERVICES}
    events = union_logs(
        *[
            logs.read(spark, service, span, extra_cols)
            for service, span in spans.items()
        ]
    )
    if equal_age:
        events = monitoring.filter_to_equal_age(events, clock)
    if arrivals:
        buckets = arrivals.watch(
            monitoring.aggregate_service_buckets(events, arrived=F.max("ingested_at"))
        )
    else:
        buckets = monitoring.aggregate_service_buckets(events)
    if fill_gaps:
        buckets = monitoring.fill_gaps(buckets, lit(as_utc(clock)))
    return monitoring.unpivot_to_series(buckets)


def record_check(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    destination: Destination,
    settings: DetectorSettings = DEFAULTS,
    overrides: Overrides | None = None,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    max_lag: timedelta | None = None,
    fill_gaps: bool = False,
    equal_age: bool = False,
) -> tuple[Revision, DataFrame]:
    """Record this interval's check and return the attempt's revision and recent scored points."""
    monitoring.validate_metric_names(overrides or ())
    options = {"zone": zone, "fill_gaps": fill_gaps, "equal_age": equal_age}
    bucket_end = floor_time(clock, QUARTER_HOUR)
    observer = None if max_lag is None else FreshnessObserver(bucket_end - max_lag)

    def compute_scores() -> DataFrame:
        series = load_monitored_series(spark, clock, logs, arrivals=observer, **options)
        return detector.score_recent_points(series, settings, overrides, zone=zone)

    run = destination.run(spark, f"monitor-{bucket_end:%Y%m%dT%H%M}")
    run_settings = vars(settings) | options | {"overrides": dict(overrides or {})}
    revision = run.open(
        attempt, run_settings, compute_scores, observer and observer.require
    )
    return revision, revision.stamp(run.figures(revision))


def deliver_alerts(
    recent_points: DataFrame,
    destination: Destination,
    withdrawals: DataFrame | None = None,
    verdicts: DataFrame | None = None,
) -> None:
    """Deliver a message and two charts for each run and metric whose latest point is anomalous.

    Buckets that another run has already alerted on are skipped, except in a rerun. Any
    ``withdrawals`` and ``verdicts`` are stored with the alerts.
    """
    subject_cols = {"subject": col("metric")}
    messages = alerts.alert_messages(
        detector.get_latest_points(recent_points)
    ).withColumns(subject_cols)
    texts = {ALERT: destination.unclaimed(messages, ALERT)}
    chart_points = charts.build_alert_points(
        recent_points.join(texts[ALERT], ["run_id", "metric"], "left_semi")
    )
    if withdrawals is not None:
        texts[WITHDRAWAL] = withdrawals.withColumns(subject_cols)
    manifest_items = manifest(
        union_all(texts.values()), chart_points, [charts.ALERT_CHARTS]
    )
    destination.deliver(texts, chart_points, manifest_items, verdicts)


def run_monitor(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    destination: Destination,
    settings: DetectorSettings = DEFAULTS,
    overrides: Overrides | None = None,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    max_lag: timedelta | None = None,
    **options: bool,
) -> DataFrame:
    """Score the metrics, deliver their alerts and charts, and return the verdicts.

    A retry delivers the first attempt's results, ignoring rows that have arrived since, and rejects
    changed settings. A rerun recomputes the scores and delivers all of its alerts, plus a withdrawal
    notice for each earlier alert that no longer applies. ``overrides`` holds per-metric settings,
    and seasonality uses the time of day in ``zone``. See ``load_monitored_series`` for ``options``.

    If ``max_lag`` is set, raises ``StalledLogError`` when the last row read from a log was ingested
    more than ``max_lag`` before the bucket's end. Nothing is recorded in that case, so a retry
    rereads the logs. A real outage is indistinguishable from stalled ingestion, so omit ``max_lag``
    on the final attempt.
    """
    options = {"zone": zone, "attempt": attempt, "max_lag": max_lag, **options}
    revision, recent_points = record_check(
        spark, clock, logs, destination, settings, overrides, **options
    )
    run = destination.run(spark, revision.run_id)
    verdicts = detector.get_latest_points(recent_points)
    if run.is_pending(revision):
        previous_verdicts = verdicts.limit(0)
        withdrawals = None
        if previous_revision := run.current():
            previous_verdicts = detector.get_latest_points(
                run.figures(previous_revision)
            )
            withdrawals = revision.stamp(
                corrections.build_withdrawal_notices(verdicts, previous_verdicts)
            )
        verdicts_with_change = corrections.with_alert_change(
            verdicts, previous_verdicts
        )
        deliver_alerts(recent_points, destination, withdrawals, verdicts_with_change)
        run.complete(revision)
    return verdicts


def check_segments(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    dimensions: Sequence[str] = ("city", "os"),
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Return verdicts for the feed's users, views and likes per combination of ``dimensions``.

    More segments increase the number of series but not their length, so the work stays balanced.
    """
    extra_cols = [name for name in dimensions if name in EXTRA_LOG_COLUMNS]
    feed = logs.read(spark, FEED, lookback(clock, FEED), extra_cols)
    series = monitoring.build_segment_series(feed, dimensions)
    return detector.get_latest_points(
        detector.judge(series, settings, SingleTaskLayout((*dimensions, "metric")))
    )
