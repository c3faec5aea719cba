"""Report and monitor scenarios: reruns, corrections, delivery and local time zones."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, as_utc, floor_time
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.timegrid import local_date, quarters_in_day, utc_date
from kpiwatch.operators.corrections import find_restated_points
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings
from kpiwatch.plans.landing import CompletenessCheck, MissingDaysError, StalledLogError
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.plans.refresh import refresh_reports
from kpiwatch.plans.report import run_daily_report
from kpiwatch.queries.dataset import DEFAULT_CLOCK, DEFAULT_ZONE, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.revisions import Attempt
from kpiwatch.streaming.courier import (
    DEFAULT_DELAY,
    DEFAULT_RETRIES,
    OutboxDispatcher,
    OutboxItem,
)

DEFAULT_RERUN_CLOCK = datetime(2025, 3, 21, 11, 7, tzinfo=UTC)
# In New York, the first run falls on the previous evening and its week starts with a DST change.
DEFAULT_LOCAL_CLOCKS = (datetime(2025, 3, 17, 2, 7, tzinfo=UTC), DEFAULT_CLOCK)
WIDE_LIMITS = DetectorSettings(sigma_k=4, iqr_k=3)


def report_rerun(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_RERUN_CLOCK
) -> DataFrame:
    """Return the charts for each revision of a report delayed by stalled ingestion, then rerun.

    On the first attempt, ingestion has been stalled since noon two days ago. The retry reads rows
    ingested up to five minutes after ``clock``. A second retry, a rerun and the rerun's retry
    read all rows.
    """
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    logs_by_attempt = {
        Attempt(1): logs.arrived_before(floor_time(clock, DAY) - 36 * HOUR),
        Attempt(2): logs.arrived_before(clock + 5 * MINUTE),
        Attempt(3): logs,
        Attempt(4, rerun="late rows"): logs,
        Attempt(5, rerun="late rows"): logs,
    }
    for attempt, snapshot in logs_by_attempt.items():
        with suppress(MissingDaysError):
            run_daily_report(
                spark,
                clock,
                snapshot,
                destination,
                attempt=attempt,
                require=CompletenessCheck(),
            )
    point_cols = (
        "chart",
        "series",
        utc_date("x").alias("event_date"),
        "y",
        "y_low",
        "y_high",
    )
    charts = destination.delivered(destination.charts(spark))
    return charts.select("revision", *point_cols, "attempt", "is_current")


def report_restatements(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_RERUN_CLOCK
) -> DataFrame:
    """Return the chart points that change when a report is rerun with late-arriving rows."""
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    run_daily_report(spark, clock, logs.arrived_before(clock), destination)
    run_daily_report(
        spark, clock, logs, destination, attempt=Attempt(rerun="late rows")
    )
    changes = find_restated_points(
        destination.charts(spark).read(), destination.revisions(spark)
    )
    event_date = utc_date("x").alias("event_date")
    return changes.select("chart", "series", event_date, "y_before", "y", "change_pct")


def report_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return yesterday's and today's report charts after refreshing any stale reports.

    Each report and the refresh read only the rows ingested before their own run time.
    """
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    for run_time in (clock - DAY, clock):
        run_daily_report(spark, run_time, logs.arrived_before(run_time), destination)
    refresh_reports(spark, clock, logs.arrived_before(clock), destination)
    point_cols = (
        "chart",
        "series",
        utc_date("x").alias("event_date"),
        "y",
        "y_low",
        "y_high",
    )
    charts = destination.delivered(destination.charts(spark))
    return charts.select("run_id", "revision", *point_cols, "is_current")


def landed_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the verdicts of a monitor run that retries on stalled ingestion instead of alerting.

    The first attempt is missing the last ten minutes of the latest bucket, and the second reads
    rows ingested up to five minutes after ``clock``. Both allow five minutes of ingestion lag.
    The final attempt reads all rows with no freshness check.
    """
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    cutoffs = (floor_time(clock, QUARTER_HOUR) - 10 * MINUTE, clock + 5 * MINUTE)
    attempts = [
        *((logs.arrived_before(cutoff), 5 * MINUTE) for cutoff in cutoffs),
        (logs, None),
    ]
    for number, (snapshot, max_lag) in enumerate(attempts, start=1):
        with suppress(StalledLogError):
            run_monitor(
                spark,
                clock,
                snapshot,
                destination,
                attempt=Attempt(number),
                max_lag=max_lag,
            )
    verdicts = destination.delivered(destination.verdicts(spark))
    return verdicts.select("attempt", "metric", "ts", "value", "expected", "score")


def alert_corrections(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the verdicts of a monitor run on stalled logs and of its two reruns.

    The first run is missing the last ten minutes of the latest bucket. Both reruns read all rows,
    and the second uses wider limits. Each of the three runs is retried once.
    """
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    stalled_logs = logs.arrived_before(floor_time(clock, QUARTER_HOUR) - 10 * MINUTE)
    runs = [
        (None, stalled_logs, DEFAULTS),
        ("all rows", logs, DEFAULTS),
        ("wider", logs, WIDE_LIMITS),
    ]
    for rerun, initial_logs, settings in runs:
        for number, snapshot in enumerate((initial_logs, logs), start=1):
            run_monitor(
                spark,
                clock,
                snapshot,
                destination,
                settings,
                attempt=Attempt(number, rerun),
            )
    verdict_cols = ("metric", "ts", "value", "expected", "score", "alert_change")
    verdicts = destination.delivered(destination.verdicts(spark))
    return verdicts.select("revision", *verdict_cols, "is_current")


def acknowledged_delivery(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Send the report and alerts to a flaky receiver and return each item's delivery status.

    The receiver rejects each chart once. A simulated failure stops the dispatcher after the first
    acknowledged item, and the dispatcher is then restarted.
    """
    logs = Dataset(spark, data_dir).logs
    destination = _scratch_destination(spark)
    run_daily_report(spark, clock, logs, destination)
    run_monitor(spark, clock, logs, destination)
    state_dir = scratch_folder(spark, "courier")
    receiver = _FlakyReceiver()
    attempt_times = [
        clock + retry * DEFAULT_DELAY for retry in range(DEFAULT_RETRIES + 1)
    ]
    try:
        OutboxDispatcher(spark, destination, state_dir, receiver).follow(attempt_times)
    except StreamingQueryException:
        if not receiver.has_stopped_the_job:
            raise
    dispatcher = OutboxDispatcher(spark, destination, state_dir, receiver)
    dispatcher.follow(attempt_times)
    return dispatcher.read().select(
        "part", "item", "position", "status", "offers", "sent_at"
    )


def local_time_run(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    clocks: Sequence[datetime] = DEFAULT_LOCAL_CLOCKS,
) -> DataFrame:
    """Return report points and monitor verdicts for each run time, using local dates in ``zone``.

    Both jobs are retried once. ``day_quarters`` is the number of 15-minute buckets in the row's
    local day.
    """

    def run_jobs_at(clock: datetime) -> DataFrame:
        logs = Dataset(spark, data_dir).logs
        destination = _scratch_destination(spark)
        for attempt in (Attempt(1), Attempt(2)):
            run_daily_report(
                spark, clock, logs, destination, zone=zone, attempt=attempt
            )
            run_monitor(spark, clock, logs, destination, zone=zone, attempt=attempt)
        points = (
            destination.charts(spark).read().where(col("run_id").startswith("report"))
        )
        verdicts = (
            destination.verdicts(spark).read().withColumn("chart", lit("monitor"))
        )
        point_cols = {"series": col("metric"), "x": col("ts"), "y": col("value")}
        combined = union_all([points, verdicts.withColumns(point_cols)])
        return combined.withColumn("run_at", lit(as_utc(clock)))

    results = union_all(map(run_jobs_at, clocks)).withColumn(
        "event_date", local_date("x", zone)
    )
    day_quarters = quarters_in_day("event_date", zone).alias("day_quarters")
    value_cols = ("y", "ts", "expected", "score")
    return results.select(
        "run_at", "chart", "series", "event_date", *value_cols, day_quarters
    )


class _FlakyReceiver:
    """Fake receiver that accepts text immediately and each chart on its second attempt.

    Raises once, on the call after the first accepted item, to simulate a job failure.
    """

    def __init__(self) -> None:
        self.has_stopped_the_job = self._has_accepted = False
        self._seen: set[str] = set()

    def __call__(self, item: OutboxItem) -> bool:
        if self._has_accepted and not self.has_stopped_the_job:
            self.has_stopped_the_job = True
            raise RuntimeError("the drill stops the courier here")
        accepted = item.chart is None or item.id in self._seen
        self._seen.add(item.id)
        self._has_accepted |= accepted
        return accepted


def _scratch_destination(spark: SparkSession) -> Destination:
    return Destination(scratch_folder(spark, "delivery"), channel="team")
