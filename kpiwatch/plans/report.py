"""The daily report: two text summaries and nine charts covering the latest complete days.

Each section can run independently. A run's metrics are computed and recorded once, and all of its
summaries and charts are built from that snapshot. All four jobs accept these options:

- ``zone`` is the time zone that defines day boundaries.
- ``attempt`` distinguishes a retry, which resumes an interrupted run and rejects changed settings,
  from a rerun, which rereads the logs and delivers a new revision.
- ``require`` raises ``MissingDaysError`` unless every day of the report has landed in each log.
  Nothing is recorded or delivered in that case, so a retry rereads the logs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kpiwatch.clock import DAY, UTC_ZONE, TimeRange, to_local_date, yesterday
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.timegrid import midnight
from kpiwatch.operators import activity, charts, summaries
from kpiwatch.operators.manifest import manifest
from kpiwatch.operators.shares import ShareChart, build_share_charts
from kpiwatch.plans.landing import CompletenessCheck, CompletenessObserver
from kpiwatch.runtime import empty_dataframe
from kpiwatch.sinks.delivery import SUMMARY, TEXT_SCHEMA, Destination
from kpiwatch.sinks.revisions import FIRST_ATTEMPT, Attempt, Revision, Run
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import log_schema

REPORT_DAYS = 7
FULL_REPORT = "report"

SHARE_CHARTS = (
    ShareChart(
        "action_share_by_service",
        "actions",
        None,
        ("feed", "messages"),
        "Share of actions by service",
    ),
    ShareChart(
        "dau_share_by_service",
        "dau",
        None,
        ("feed", "messages"),
        "Share of the audience by service",
        y_label="DAU",
    ),
    ShareChart(
        "dau_share_by_source",
        "dau",
        "source",
        ("feed_organic", "feed_ads", "messages_organic", "messages_ads"),
        "Share of the audience by service and traffic source",
    ),
    ShareChart(
        "action_share_by_os",
        "actions",
        "os",
        ("feed_iOS", "feed_Android", "messages_iOS", "messages_Android"),
        "Share of actions by service and operating system",
    ),
)


def run_daily_report(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    destination: Destination,
    days: int = REPORT_DAYS,
    paired: bool = True,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    require: CompletenessCheck | None = None,
) -> Revision:
    """Deliver the full report with a single scan of each log. See ``shares`` for ``paired``."""
    report = ReportAttempt(
        FULL_REPORT, spark, clock, destination, days, zone, attempt, require
    )
    return deliver_full_report(
        report,
        lambda: activity.aggregate_days_and_segments(
            logs.events(spark, report.span), zone
        ),
        paired,
    )


def deliver_full_report(
    report: ReportAttempt, compute_metrics: Callable[[], DataFrame], paired: bool
) -> Revision:
    """Deliver the full report for one attempt and return its revision.

    ``compute_metrics`` must return the output of ``aggregate_days_and_segments``. It is only called
    for a new revision.
    """
    revision, metrics = report.record(SERVICES, compute_metrics, paired=paired)
    if report.run.is_pending(revision):
        share_layers = build_share_charts(
            metrics.where("not whole_day"), SHARE_CHARTS, paired=paired
        )
        metrics_by_service = _with_summaries(
            metrics.where("whole_day"), report.yesterday
        )
        report.deliver(revision, metrics_by_service, [share_layers], SHARE_CHARTS)
    return revision


def run_feed_report(
    spark: SparkSession,
    clock: datetime,
    feed: Source,
    destination: Destination,
    days: int = REPORT_DAYS,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    require: CompletenessCheck | None = None,
) -> DataFrame:
    """Deliver the feed's summary and three charts, and return its daily metrics."""
    report = ReportAttempt(
        "feed-report", spark, clock, destination, days, zone, attempt, require
    )
    revision, daily_metrics = report.record(
        [FEED],
        lambda: activity.feed_daily(
            feed.read(spark, log_schema(FEED), report.span), zone
        ),
        lambda df: summaries.with_feed_summary(df, report.yesterday),
    )
    report.deliver(revision, {FEED: daily_metrics})
    return daily_metrics


def run_message_report(
    spark: SparkSession,
    clock: datetime,
    messages: Source,
    destination: Destination,
    days: int = REPORT_DAYS,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    require: CompletenessCheck | None = None,
) -> DataFrame:
    """Deliver the messenger's summary and two charts, and return its daily metrics."""
    report = ReportAttempt(
        "message-report", spark, clock, destination, days, zone, attempt, require
    )
    schema = log_schema(MESSAGES)
    revision, daily_metrics = report.record(
        [MESSAGES],
        lambda: activity.message_daily(messages.read(spark, schema, report.span), zone),
        lambda df: summaries.with_message_summary(df, report.yesterday),
    )
    report.deliver(revision, {MESSAGES: daily_metrics})
    return daily_metrics


def run_share_report(
    spark: SparkSession,
    clock: datetime,
    logs: Logs,
    destination: Destination,
    days: int = REPORT_DAYS,
    paired: bool = True,
    wanted: Sequence[ShareChart] = SHARE_CHARTS,
    *,
    zone: str = UTC_ZONE,
    attempt: Attempt = FIRST_ATTEMPT,
    require: CompletenessCheck | None = None,
) -> DataFrame:
    """Deliver the stacked share charts, and return their layers."""
    report = ReportAttempt(
        "share-report", spark, clock, destination, days, zone, attempt, require
    )
    revision, share_layers = report.record(
        SERVICES,
        lambda: activity.segments(
            logs.events(spark, report.span), "service", zone=zone
        ),
        lambda segments: build_share_charts(segments, wanted, paired=paired),
        paired=paired,
        charts=list(wanted),
    )
    report.deliver(revision, {}, [share_layers], wanted)
    return share_layers


@dataclass(frozen=True)
class ReportAttempt:
    """A single attempt to run a report job."""

    job: str
    spark: SparkSession
    clock: datetime
    destination: Destination
    days: int
    zone: str
    attempt: Attempt
    require: CompletenessCheck | None

    @property
    def span(self) -> TimeRange:
        return TimeRange.complete_days(self.clock, self.days, self.zone)

    @property
    def yesterday(self) -> date:
        return yesterday(self.clock, self.zone)

    @property
    def run(self) -> Run:
        """The run shared by all attempts of this job on the same local date."""
        today = to_local_date(self.clock, self.zone)
        return self.destination.run(self.spark, f"{self.job}-{today:%Y%m%d}")

    def record(
        self,
        services: Sequence[str],
        compute_metrics: Callable[[], DataFrame],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        **settings: object,
    ) -> tuple[Revision, DataFrame]:
        """Create or resume this attempt's revision and return it with its recorded metrics.

        ``compute_metrics`` must return rows for each day present in the logs.
        """
        run = self.run
        settings = {"days": self.days, "zone": self.zone, **settings}
        if self.require:
            expected_dates = [
                self.yesterday - offset * DAY for offset in range(self.days)
            ]
            observer = CompletenessObserver(self.require, services, expected_dates)
            revision = run.open(
                self.attempt,
                settings,
                lambda: transform(observer.watch(compute_metrics())),
                observer.require,
            )
        else:
            revision = run.open(
                self.attempt, settings, lambda: transform(compute_metrics())
            )
        return revision, run.figures(revision)

    def deliver(
        self,
        revision: Revision,
        metrics_by_service: Mapping[str, DataFrame],
        share_layers: Sequence[DataFrame] = (),
        share_charts: Sequence[ShareChart] = (),
    ) -> None:
        if not self.run.is_pending(revision):
            return
        line_points = [
            charts.build_report_points(df, service, self.zone)
            for service, df in metrics_by_service.items()
        ]
        stacked_points = [
            charts.build_stacked_points(df, self.zone) for df in share_layers
        ]
        chart_points = revision.stamp(union_all(line_points + stacked_points))
        texts = self.destination.unclaimed(
            revision.stamp(self._texts(metrics_by_service)), SUMMARY
        )
        manifest_items = manifest(
            texts,
            chart_points,
            map(charts.REPORT_CHARTS.get, metrics_by_service),
            share_charts,
        )
        self.destination.deliver(
            {SUMMARY: texts} if metrics_by_service else {}, chart_points, manifest_items
        )
        self.run.complete(revision)

    def _texts(self, metrics_by_service: Mapping[str, DataFrame]) -> DataFrame:
        service_summaries = [
            df.where(col("summary").isNotNull()).select(
                lit(service).alias("subject"),
                midnight("event_date", self.zone).alias("ts"),
                col("summary").alias("text"),
            )
            for service, df in metrics_by_service.items()
        ]
        return union_all(
            service_summaries or [empty_dataframe(self.spark, TEXT_SCHEMA)]
        )


def _with_summaries(daily_totals: DataFrame, report_date: date) -> dict[str, DataFrame]:
    feed = daily_totals.where(col("service") == FEED).withColumn(
        "ctr", measures.click_through_rate()
    )
    messages = daily_totals.where(col("service") == MESSAGES)
    messages = messages.withColumnRenamed("actions", "messages_sent")
    return {
        FEED: summaries.with_feed_summary(feed, report_date),
        MESSAGES: summaries.with_message_summary(messages, report_date),
    }
