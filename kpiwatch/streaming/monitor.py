"""Streaming monitor job that aggregates each log row only once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    date_sub,
    greatest,
    lit,
    max_by,
    unix_seconds,
    when,
)

from kpiwatch.clock import (
    DAY,
    EPOCH,
    MINUTE,
    QUARTER_HOUR,
    UTC_ZONE,
    TimeRange,
    floor_time,
    get_timezone,
)
from kpiwatch.domain import SERVICES
from kpiwatch.functions import measures, timegrid
from kpiwatch.functions.columns import as_map, union_all
from kpiwatch.operators.activity import with_time_bucket
from kpiwatch.operators.detector import (
    DEFAULTS,
    DetectorSettings,
    Overrides,
    get_latest_points,
)
from kpiwatch.operators.layout import SingleTaskLayout
from kpiwatch.operators.monitoring import (
    BUCKET_MEASURES,
    LOOKBACK_DAYS,
    validate_metric_names,
)
from kpiwatch.operators.replay import score_runs
from kpiwatch.plans.monitor import deliver_alerts
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.records import recorded
from kpiwatch.sinks.revisions import Revision, pin_settings, serialize_settings
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.sources.logs import Logs
from kpiwatch.streaming.frontier import NO_LAG, ArrivalFrontier
from kpiwatch.streaming.job import HeartbeatStreamJob
from kpiwatch.streaming.running import RunningAggregates

DEFAULT_WAIT = 2 * MINUTE

_INCREMENT_SCHEMA = "service string, ts timestamp, visible_at timestamp, " + ", ".join(
    f"{name} long" for name in BUCKET_MEASURES
)
_VERDICT_SCHEMA = (
    "checked_at timestamp, metric string, ts timestamp, value double, filled boolean, "
    "expected double, score int"
)


class MonitorStream(HeartbeatStreamJob):
    """Checks the nine metrics every 15 minutes from ``first_check`` through ``last_check``.

    A check covers the rows with an earlier ``ingested_at`` and never runs while a file containing
    such a row is unread. It is triggered once both logs have advanced past the check time. In
    ``follow`` it is triggered at most ``wait`` after that time, so an idle log cannot block it.
    The job stores each bucket's increments per check, so results are independent of file order,
    batch boundaries and skew between the logs.

    With ``fill_gaps``, empty buckets are zero-filled so that missing data can raise alerts.
    Lookbacks and seasonality use the time zone ``zone``, which cannot change across restarts. If
    files land up to ``file_lag`` after their rows are ingested, each check waits at least that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        logs: Logs,
        folder: str,
        destination: Destination,
        first_check: datetime,
        last_check: datetime | None = None,
        *,
        settings: DetectorSettings = DEFAULTS,
        overrides: Overrides | None = None,
        fill_gaps: bool = False,
        wait: timedelta = DEFAULT_WAIT,
        zone: str = UTC_ZONE,
        file_lag: timedelta = NO_LAG,
    ) -> None:
        super().__init__(spark, folder)
        validate_metric_names(overrides or ())
        self.frontier = ArrivalFrontier(
            spark, logs, SERVICES, f"{folder}/files", file_lag
        )
        self.destination = destination
        self.settings = settings
        self.zone = get_timezone(zone).key
        pin_settings(spark, folder, zone=self.zone)
        self.overrides = dict(overrides or {})
        self.fill_gaps = fill_gaps
        self.wait = wait
        self.first_check = floor_time(first_check, QUARTER_HOUR)
        self.last_check = last_check and floor_time(last_check, QUARTER_HOUR)
        self.increments = SnapshotTable(
            spark,
            f"{folder}/increments",
            _INCREMENT_SCHEMA,
            ("service", "ts", "visible_at"),
            timegrid.utc_date("ts"),
        )
        self.verdicts = SnapshotTable(
            spark,
            f"{folder}/verdicts",
            _VERDICT_SCHEMA,
            ("checked_at", "metric"),
            timegrid.utc_date("checked_at"),
        )
        self._figures = RunningAggregates(
            self.increments,
            f"{folder}/members",
            measures.bucket_counts(),
            {"users": lit(True)},
            arrival="visible_at",
        )

    def stream(self) -> DataFrame:
        return self.frontier.stream()

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            self._figures.add(self._needed(batch_df), batch_id)
        self.frontier.advance(batch_df)

    def act(self, now: datetime | None) -> bool:
        log_progress = [self.frontier.progress(service) for service in SERVICES]
        watermark = min(progress.settled or EPOCH for progress in log_progress)
        wait = max(self.wait, self.frontier.file_lag)
        due_through = floor_time(now - wait, QUARTER_HOUR) if now else EPOCH
        ready_through = min(
            due_through, *(progress.unread or due_through for progress in log_progress)
        )
        self._check_through(max(watermark, ready_through))
        return ready_through == due_through

    def is_finished(self) -> bool:
        return self.last_check is not None and self._next_check() > self.last_check

    def read(self) -> DataFrame:
        return self.verdicts.read()

    def _needed(self, df: DataFrame) -> DataFrame:
        """Keep the rows within the lookback window of the first check they are visible to."""
        visible_at = greatest(timegrid.bucket_end("ingested_at"), lit(self.first_check))
        lookback_map = as_map(
            {service: lit(days) for service, days in LOOKBACK_DAYS.items()}
        )
        cutoff_date = date_sub(
            timegrid.local_date(visible_at, self.zone), lookback_map[col("service")]
        )
        filtered_df = df.where(timegrid.local_date("time", self.zone) >= cutoff_date)
        return with_time_bucket(filtered_df).withColumn("visible_at", visible_at)

    def _next_check(self) -> datetime:
        """Return the next check time. The last verdicts batch id is the last check's number."""
        next_check_number = self.verdicts.snapshot().last_batch + 1
        return max(self.first_check, EPOCH + next_check_number * QUARTER_HOUR)

    def _history(self, check_time: datetime) -> DataFrame:
        cutoff_date = TimeRange.lookback(
            check_time, max(LOOKBACK_DAYS.values()), self.zone
        ).first_day.isoformat()
        return self.increments.read(
            [day for day in self.increments.partitions() if day >= cutoff_date]
        )

    def _check_through(self, end_time: datetime) -> None:
        """Run all pending checks through ``end_time``, in chunks of at most one day.

        Verdicts are committed last. A restart before the commit redelivers the same recorded result.
        """
        end_time = floor_time(min(end_time, self.last_check or end_time), QUARTER_HOUR)
        while (start_time := self._next_check()) <= end_time:
            check_range = TimeRange(
                start_time, min(start_time + DAY, end_time + QUARTER_HOUR)
            )
            points_df = recorded(
                self._judge(check_range),
                f"{self.folder}/checks/{start_time:%Y%m%dT%H%M}",
            )
            deliver_alerts(_filter_first_alert_points(points_df), self.destination)

            partition_col = self.verdicts.partition.cast("string")
            check_number = timegrid.bucket_number("checked_at")
            alert_run_ids = collect_set(when(col("alerting"), col("run_id")))
            partitions, last_check_number, alert_run_ids = points_df.agg(
                collect_set(partition_col), F.max(check_number), alert_run_ids
            ).first()
            self._complete(alert_run_ids)
            verdicts_df = union_all(
                [self.verdicts.read(partitions), get_latest_points(points_df)]
            )
            self.verdicts.replace(
                partitions,
                verdicts_df,
                last_check_number or (start_time - EPOCH) // QUARTER_HOUR,
            )

    def _complete(self, run_ids: list[str]) -> None:
        """Mark the runs complete so their alerts can be sent. Streaming checks have one revision."""
        options = {
            "zone": self.zone,
            "fill_gaps": self.fill_gaps,
            "overrides": self.overrides,
        }
        settings = serialize_settings(vars(self.settings) | options)
        for run_id in sorted(run_ids):
            revision = Revision(run_id, self.destination.channel, settings=settings)
            self.destination.run(self.spark, run_id).complete(revision)

    def _judge(self, check_range: TimeRange) -> DataFrame:
        """Return the latest scored point per check and metric, plus recent points if it alerts."""
        bucket_bounds = (
            (ts - EPOCH) // QUARTER_HOUR for ts in (check_range.start, check_range.end)
        )
        runs_df = self.spark.range(*bucket_bounds).select(
            timegrid.bucket_start_from_number("id").alias("started_at")
        )
        history_df = self._history(check_range.start)
        scored_df = score_runs(
            history_df,
            runs_df,
            self.settings,
            self.overrides,
            self.fill_gaps,
            self.zone,
        )
        layout = SingleTaskLayout(("started_at", "service", "metric"))
        return (
            layout.totals(scored_df, {"alerting": max_by("flagged", "position")})
            .where("alerting or position = points")
            .withColumnRenamed("started_at", "checked_at")
            .withColumn(
                "run_id", concat(lit("monitor-stream-"), unix_seconds("checked_at"))
            )
            .withColumn("revision", lit(1))
        )


def _filter_first_alert_points(points_df: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the points of the first alerting check per metric and bucket."""
    grouped_alerts = (
        get_latest_points(points_df).where("score > 0").groupBy("metric", "ts")
    )
    first_alerts_df = grouped_alerts.agg(F.min("checked_at").alias("checked_at")).drop(
        "ts"
    )
    return points_df.join(first_alerts_df, first_alerts_df.columns, "left_semi")
