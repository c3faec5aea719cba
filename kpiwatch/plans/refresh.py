"""Reissue recent daily reports only when late-arriving rows have changed their metrics.

Consecutive reports cover mostly the same dates, so the logs are scanned once for all of them. The
daily aggregates from that scan are used for both the drift check and every reissue.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, when, zeroifnull

from kpiwatch.clock import DAY, UTC_ZONE, TimeRange, to_local_date, start_of_day
from kpiwatch.operators.activity import aggregate_days_and_segments
from kpiwatch.operators.corrections import compute_drift_by_key
from kpiwatch.plans.landing import MissingDaysError
from kpiwatch.plans.report import (
    REPORT_DAYS,
    FULL_REPORT,
    ReportAttempt,
    deliver_full_report,
)
from kpiwatch.runtime import staged
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.revisions import Attempt, SettingsChanged
from kpiwatch.sources.logs import Logs

DEFAULT_REPORTS = 3
DEFAULT_TOLERANCE = 0.001

_DAY_KEY = ("service", "event_date")
_DAILY_MEASURES = ("dau", "actions", "likes", "views")


@dataclass(frozen=True)
class RefreshResult:
    """A report's drift from the logs and its current revision after the refresh."""

    run_id: str
    drift: float
    reissued: bool
    revision: int


def refresh_reports(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    destination: Destination,
    num_reports: int = DEFAULT_REPORTS,
    tolerance: float = DEFAULT_TOLERANCE,
    *,
    zone: str = UTC_ZONE,
) -> list[RefreshResult]:
    """Reconcile the reports from the last ``num_reports`` days with the logs, oldest first.

    A report is reissued with its recorded settings if the relative change in any day's DAU, actions,
    likes or views exceeds ``tolerance``. Days without a completed report are skipped. The next
    refresh resumes an interrupted reissue, even with a different ``clock``. If a reported day is no
    longer in the logs, raises ``MissingDaysError`` rather than reissuing the report without it.
    """
    candidates = []
    for days_ago in reversed(range(num_reports)):
        day_start = start_of_day(to_local_date(clock, zone) - days_ago * DAY, zone)
        report = ReportAttempt(
            FULL_REPORT,
            spark,
            day_start,
            destination,
            REPORT_DAYS,
            zone,
            Attempt(),
            None,
        )
        if report.run.current():
            _resume_if_interrupted(*_plan_next_attempt(report))
            candidates.append(_plan_next_attempt(report))
    if not candidates:
        return []
    spans = [report.span for report, _ in candidates]
    events = logs.events(
        spark, TimeRange(min(span.start for span in spans), spans[-1].end)
    )
    with staged(aggregate_days_and_segments(events, zone), spark) as daily_metrics:
        return [
            _refresh_report(report, paired, daily_metrics, tolerance)
            for report, paired in candidates
        ]


def _plan_next_attempt(report: ReportAttempt) -> tuple[ReportAttempt, bool]:
    """Return the rerun that would follow the current revision, and its ``paired`` setting."""
    current = report.run.current()
    settings = json.loads(current.settings)
    if (zone := settings["zone"]) != report.zone:
        raise SettingsChanged(
            f"{current.run_id} was made with zone {zone}, not {report.zone}"
        )
    latest = report.run.recorded()[-1]
    was_interrupted = latest != current and latest.rerun == _rerun_name(latest.revision)
    attempt = Attempt(
        rerun=latest.rerun if was_interrupted else _rerun_name(latest.revision + 1)
    )
    return replace(report, days=settings["days"], attempt=attempt), settings["paired"]


def _rerun_name(revision: int) -> str:
    return f"refresh to revision {revision}"


def _resume_if_interrupted(report: ReportAttempt, paired: bool) -> None:
    if (latest := report.run.recorded()[-1]).rerun == report.attempt.rerun:
        deliver_full_report(report, lambda: report.run.figures(latest), paired)


def _refresh_report(
    report: ReportAttempt, paired: bool, daily_metrics: DataFrame, tolerance: float
) -> RefreshResult:
    current = report.run.current()
    start_date = to_local_date(report.span.start, report.zone)
    metrics = daily_metrics.where(
        col("event_date").between(start_date, report.yesterday)
    )
    recomputed, reported = (
        df.where("whole_day") for df in (metrics, report.run.figures(current))
    )
    missing_days = collect_set(when(col("vanished"), concat_ws(" on ", *_DAY_KEY)))
    daily_drift = compute_drift_by_key(recomputed, reported, _DAY_KEY, _DAILY_MEASURES)
    max_drift, missing_days = daily_drift.agg(
        zeroifnull(F.max("drift")), missing_days
    ).first()
    if missing_days:
        raise MissingDaysError(
            f"the logs no longer hold {', '.join(sorted(missing_days))}"
        )
    if max_drift <= tolerance:
        return RefreshResult(current.run_id, max_drift, False, current.revision)
    reissued = deliver_full_report(report, lambda: metrics, paired)
    return RefreshResult(current.run_id, max_drift, True, reissued.revision)
