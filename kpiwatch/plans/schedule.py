"""Replay the runs in a scheduler log, using only the rows ingested as of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from kpiwatch.clock import TimeRange, from_micros
from kpiwatch.operators import replay
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings
from kpiwatch.operators.monitoring import LOOKBACK_DAYS
from kpiwatch.sources.logs import Logs


def replay_reports(
    spark: SparkSession, logs: Logs, attempts: DataFrame, job: str = "report"
) -> DataFrame:
    """Return the metrics each daily report sent, alongside their final values."""
    runs = replay.get_successful_runs(attempts, job)
    return replay.replay_reports(_read_events_for_runs(spark, logs, runs, days=1), runs)


def replay_monitor(
    spark: SparkSession,
    logs: Logs,
    attempts: DataFrame,
    job: str = "monitor",
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Recompute the verdicts of each successful monitor run."""
    runs = replay.get_successful_runs(attempts, job)
    events = _read_events_for_runs(spark, logs, runs, days=max(LOOKBACK_DAYS.values()))
    return replay.replay_monitor(events, runs, settings)


def _read_events_for_runs(
    spark: SparkSession, logs: Logs, runs: DataFrame, days: int
) -> DataFrame:
    """Read both logs from ``days`` days before the first run up to the last run."""
    started_micros = unix_micros("started_at")
    first_start, last_start = (
        from_micros(micros or 0)
        for micros in runs.agg(F.min(started_micros), F.max(started_micros)).first()
    )
    return logs.events(
        spark,
        TimeRange(TimeRange.lookback(first_start, days).start, last_start),
        ["ingested_at"],
    )
