"""Point-in-time replay of past runs, using only the events ingested by each run's start time.

The logs are read once for all runs and aggregated into increments per period and ``visible_at``
timestamp. A run's snapshot is the sum of the increments visible at its start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from kpiwatch.clock import HOUR, UTC_ZONE
from kpiwatch.domain import SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.functions.timegrid import (
    bucket_number,
    bucket_start,
    local_date,
    bucket_start_from_number,
    utc_date,
)
from kpiwatch.operators import monitoring
from kpiwatch.operators.activity import (
    with_time_bucket,
    with_event_date,
    drop_null_users,
)
from kpiwatch.operators.detector import (
    DEFAULTS,
    DetectorSettings,
    Overrides,
    get_latest_points,
    score_recent_points,
)
from kpiwatch.operators.layout import SingleTaskLayout
from kpiwatch.operators.monitoring import BUCKET_MEASURES, LOOKBACK_DAYS
from kpiwatch.runtime import broadcast_if_small, shuffle_partitions


def get_successful_runs(attempts: DataFrame, job: str) -> DataFrame:
    """Return ``scheduled_at`` and ``started_at`` of a job's first successful attempt per slot."""
    succeeded = (col("state") == "success") & col("started_at").isNotNull()
    attempts_by_slot = attempts.where((col("job") == job) & succeeded).groupBy(
        "scheduled_at"
    )
    return attempts_by_slot.agg(F.min("started_at").alias("started_at"))


def replay_reports(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the previous day's DAU and actions per run and service, as reported and as of now."""
    events_with_visibility = _with_visible_at(
        with_event_date(drop_null_users(events)), runs
    )
    increments = _aggregate_increments(
        events_with_visibility,
        ["service", "event_date"],
        {"actions": measures.count_user_actions()},
    )
    report_keys = runs.select(
        "*",
        explode(lit(list(SERVICES))).alias("service"),
        date_sub(utc_date("started_at"), 1).alias("event_date"),
    )
    is_visible = col("visible_at") <= col("started_at")
    measure_cols = {
        "dau": when(is_visible, col("users")),
        "actions": when(is_visible, col("actions")),
        "final_dau": col("users"),
        "final_actions": col("actions"),
    }
    return (
        report_keys.join(increments, ["service", "event_date"], "left")
        .groupBy("scheduled_at", "service", "event_date")
        .agg(
            *[
                zeroifnull(F.sum(column)).alias(name)
                for name, column in measure_cols.items()
            ]
        )
    )


def replay_monitor(
    events: DataFrame, runs: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the anomaly detection result for each run and metric."""
    events_with_visibility = _with_visible_at(with_time_bucket(events), runs)
    increments = _aggregate_increments(
        events_with_visibility, ["service", "ts"], measures.bucket_counts()
    )
    return get_latest_points(score_runs(increments, runs, settings))


def score_runs(
    increments: DataFrame,
    runs: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    overrides: Overrides | None = None,
    fill_gaps: bool = False,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Score the recent points of every metric as of each run's ``started_at``.

    Each run processes one lookback window of buckets, regardless of the size of the logs.
    """
    version_window = Window.partitionBy("service", "ts").orderBy("visible_at")
    versions = increments.select(
        "service",
        "ts",
        utc_date("ts").alias("day"),
        "visible_at",
        lead("visible_at").over(version_window).alias("replaced_at"),
        *[F.sum(name).over(version_window).alias(name) for name in BUCKET_MEASURES],
    )
    as_of = col("started_at")
    run_date = local_date("started_at", zone)
    lookbacks = as_map({service: lit(days) for service, days in LOOKBACK_DAYS.items()})
    lookback_dates = runs.select(
        "*", explode(lookbacks).alias("service", "days")
    ).withColumn("day", explode(sequence(date_sub(run_date, "days"), run_date)))
    is_superseded = coalesce(col("replaced_at") <= as_of, lit(False))
    run_keys = (*runs.columns, "service")
    snapshots = (
        lookback_dates.join(versions, ["service", "day"])
        .where(
            (col("visible_at") <= as_of)
            & ~is_superseded
            & (col("ts") < bucket_start(as_of))
        )
        .select(*run_keys, "ts", *BUCKET_MEASURES)
        .repartition(shuffle_partitions(runs.sparkSession), *run_keys)
    )
    if fill_gaps:
        snapshots = monitoring.fill_gaps(snapshots, as_of, run_keys)
    series = monitoring.unpivot_to_series(snapshots)
    return score_recent_points(
        series, settings, overrides, SingleTaskLayout((*run_keys, "metric")), zone
    )


def _with_visible_at(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``visible_at``: ingestion time rounded up to the next run start or full hour.

    This reduces timestamp cardinality without changing which events are visible to any run.
    """
    run_starts = runs.select(
        "started_at", bucket_number("started_at", HOUR).alias("hour")
    ).distinct()
    previous_start = lag("started_at").over(
        Window.partitionBy("hour").orderBy("started_at")
    )
    run_intervals = broadcast_if_small(run_starts.withColumn("before", previous_start))
    ingested_at = col("ingested_at")
    hour = bucket_number("ingested_at", HOUR)
    in_interval = (ingested_at <= col("started_at")) & coalesce(
        ingested_at > col("before"), lit(True)
    )
    visible_at = coalesce("started_at", bucket_start_from_number(hour + 1, HOUR)).alias(
        "visible_at"
    )
    joined = events.join(run_intervals, (hour == col("hour")) & in_interval, "left")
    return joined.select(*events.columns, visible_at)


def _aggregate_increments(
    events: DataFrame, period_keys: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate incremental ``counts`` and first-seen ``users`` per period and ``visible_at``."""
    grouping_sets = [[*period_keys, "user_id"], [*period_keys, "arrival"]]
    grouped = (
        events.withColumn("arrival", col("visible_at"))
        .groupingSets(grouping_sets, *period_keys, "user_id", "arrival")
        .agg(F.min("visible_at").alias("visible_at"), *alias_columns(counts))
    )
    is_arrival_group = col("arrival").isNotNull()
    increment_aggs = {name: F.sum(when(is_arrival_group, col(name))) for name in counts}
    users = count("user_id").alias("users")
    return grouped.groupBy(*period_keys, "visible_at").agg(
        users, *alias_columns(increment_aggs)
    )
