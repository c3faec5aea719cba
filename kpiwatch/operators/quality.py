"""Data quality checks for invalid, duplicate and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from kpiwatch.clock import MINUTE
from kpiwatch.domain import ACTIONS, FEED, OPERATING_SYSTEMS, TRAFFIC_SOURCES
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.functions.timegrid import bucket_end, elapsed, utc_date
from kpiwatch.operators.activity import with_time_bucket

WAIT_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def audit(events: DataFrame) -> DataFrame:
    """Count total rows and rows failing each check, per service and ingestion date.

    ``repeats`` counts exact duplicate rows, excluding the first occurrence.
    """

    def is_invalid(column: str, allowed_values: Sequence[str]) -> Column:
        return col(column).isNull() | ~col(column).isin(*allowed_values)

    violations = {
        "null_time": col("time").isNull(),
        "null_user": col("user_id").isNull(),
        "unknown_action": (col("service") == FEED) & is_invalid("action", ACTIONS),
        "unknown_os": is_invalid("os", OPERATING_SYSTEMS),
        "unknown_source": is_invalid("source", TRAFFIC_SOURCES),
        "future_time": col("time") > col("ingested_at"),
    }
    occurrences = col("count")
    counts = {
        name: F.sum(when(condition, occurrences).otherwise(0))
        for name, condition in violations.items()
    }
    return (
        events.groupBy(*events.columns)
        .count()
        .groupBy("service", utc_date("ingested_at").alias("arrival_date"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            *alias_columns(counts),
            F.sum(occurrences - 1).alias("repeats"),
        )
    )


def compute_lateness_loss(
    events: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Count the late events a check would miss, per service and wait time after bucket close."""
    missed_by_wait = as_map(
        {wait: count_if(col("late_by") >= wait) for wait in wait_minutes}
    )
    return (
        with_time_bucket(events)
        .withColumn("late_by", elapsed(bucket_end("time"), "ingested_at", MINUTE))
        .groupBy("service", "ts")
        .agg(count("*").alias("rows"), missed_by_wait.alias("lost"))
        .select("service", "rows", explode("lost").alias("wait_minutes", "missed"))
        .groupBy("service", "wait_minutes")
        .agg(
            F.sum("missed").alias("missed_rows"),
            (F.sum("missed") / F.sum("rows")).alias("missed_share"),
            count_if(col("missed") > 0).alias("affected_buckets"),
        )
    )
