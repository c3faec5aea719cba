"""Sessionization of each user's feed and message events by inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lag

from kpiwatch.clock import MINUTE, SECOND
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.timegrid import bucket_number, elapsed, shifted, utc_date
from kpiwatch.operators.activity import drop_null_users
from kpiwatch.operators.layout import MultiTaskLayout
from kpiwatch.runtime import materialize

SESSION_TIMEOUT = 30 * MINUTE


def sessions(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return ``user_id, start, seconds, actions, both_services`` for each session.

    Inactivity of ``timeout`` or longer ends a session. No such gap fits inside a time bucket of
    that length, so events are pre-aggregated into buckets. This bounds the window partition by the
    time range, even for the most active user.
    """
    user_buckets = (
        drop_null_users(events)
        .dropna(subset="time")
        .groupBy("user_id", bucket_number("time", timeout))
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            count("*").alias("actions"),
            *[
                bool_or(col("service") == service).alias(service)
                for service in SERVICES
            ],
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    is_new_session = col("start") >= shifted(lag("end").over(user_window), timeout)
    return (
        user_buckets.withColumn("after_pause", is_new_session)
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("start").alias("start"),
            elapsed(F.min("start"), F.max("end"), SECOND).alias("seconds"),
            F.sum("actions").alias("actions"),
            (bool_or(FEED) & bool_or(MESSAGES)).alias("both_services"),
        )
        .drop("visit")
    )


def aggregate_daily_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Aggregate session counts, actions and duration by start date. The median is exact."""
    sessions_df = materialize(
        sessions(events, timeout).withColumn("event_date", utc_date("start"))
    )
    with_median = MultiTaskLayout(("event_date",)).quantiles(
        sessions_df, "seconds", {"median_seconds": 0.5}
    )
    return with_median.groupBy("event_date").agg(
        count("*").alias("sessions"),
        measures.count_distinct_users().alias("users"),
        F.sum("actions").alias("actions"),
        count_if("both_services").alias("both_services"),
        avg("seconds").alias("mean_seconds"),
        F.max("median_seconds").alias("median_seconds"),
    )
