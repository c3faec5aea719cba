"""Aggregate activity logs into metrics per day, segment and 15-minute bucket.

These are the only steps of the report and the monitor whose cost grows with log size. Each scans a
log once and partially aggregates before the shuffle. Filter logs to the required time range first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from kpiwatch.clock import UTC_ZONE, TimeRange
from kpiwatch.domain import KNOWN_SEGMENTS, SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.functions.numeric import change_pct
from kpiwatch.functions.timegrid import (
    bucket_start,
    local_date,
    minute_of_day,
    slot_label,
    utc_date,
)
from kpiwatch.runtime import materialize, num_partitions_for_rows, transient_tables

SEGMENT = ("event_date", "source", "os")

# Number of salt buckets and partitions used to distribute the segment join.
_JOIN_SALT_BUCKETS = 32


def drop_null_users(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return log.where(col("user_id").isNotNull())


def with_event_date(log: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Drop rows with a null ``time`` and add ``event_date``, the local date in ``zone``."""
    return log.where(col("time").isNotNull()).withColumn(
        "event_date", local_date("time", zone)
    )


def with_time_bucket(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``time`` and add ``ts``, the start of the 15-minute bucket."""
    return log.where(col("time").isNotNull()).withColumn("ts", bucket_start("time"))


def feed_daily(feed: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return ``event_date, dau, likes, views, ctr`` for each day with data."""
    aggregates = {"dau": measures.count_distinct_users()} | measures.reaction_counts()
    daily = (
        with_event_date(feed, zone)
        .groupBy("event_date")
        .agg(*alias_columns(aggregates))
    )
    return daily.withColumn("ctr", measures.click_through_rate())


def message_daily(messages: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return ``event_date, dau, messages_sent`` for each day with data."""
    aggregates = {
        "dau": measures.count_distinct_users(),
        "messages_sent": measures.count_user_actions(),
    }
    return (
        with_event_date(messages, zone)
        .groupBy("event_date")
        .agg(*alias_columns(aggregates))
    )


def day_over_day(daily: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Unpivot daily metrics to ``event_date, metric, value, previous, change_pct``.

    ``metrics`` maps metric names to columns. ``previous`` is the value on the previous calendar
    day, so it is null after a day without data.
    """
    values = as_map(
        {metric: col(column).cast("double") for metric, column in metrics.items()}
    )
    metric_window = Window.partitionBy("metric").orderBy(unix_date("event_date"))
    return (
        daily.select("event_date", explode(values).alias("metric", "value"))
        .withColumn("previous", F.max("value").over(metric_window.rangeBetween(-1, -1)))
        .withColumn("change_pct", change_pct("value", "previous"))
    )


def segments(log: DataFrame, *keys: str, zone: str = UTC_ZONE) -> DataFrame:
    """Aggregate ``actions`` and ``dau`` by day, source, OS and any additional ``keys``.

    Null and unknown values form their own segments.
    """
    return (
        with_event_date(log, zone)
        .groupBy(*keys, *SEGMENT)
        .agg(*alias_columns(_segment_aggregates()))
    )


def aggregate_days_and_segments(events: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Compute all aggregates for the morning report in a single pass over both logs.

    Rows with ``whole_day`` set hold a service's daily totals; the others hold its segments. The
    logs are pre-aggregated by segment and user before the two grouping sets double the row count.
    """
    day_keys = ["service", "event_date"]
    segment_keys = ["service", *SEGMENT]
    counts = {"actions": measures.count_user_actions()} | measures.reaction_counts()
    per_user = (
        with_event_date(events, zone)
        .groupBy(*segment_keys, "user_id")
        .agg(*alias_columns(counts))
    )
    aggregates = {
        "whole_day": grouping("os") == 1,
        "dau": measures.count_distinct_users(),
    }
    aggregates |= {name: F.sum(name) for name in counts}
    return per_user.groupingSets([day_keys, segment_keys], *segment_keys).agg(
        *alias_columns(aggregates)
    )


def join_service_segments(
    feed_segments: DataFrame, message_segments: DataFrame
) -> DataFrame:
    """Join each feed segment to every messenger segment of the same day.

    Both sides are already aggregated. A week has only seven distinct join keys, so the join is
    salted: feed segments are hashed into buckets and messenger segments are replicated to each one.
    """
    feed = feed_segments.withColumnsRenamed(
        {"source": "feed_source", "os": "feed_os", "dau": "feed_dau"}
    ).withColumn(
        "slice", pmod(F.hash("feed_source", "feed_os"), lit(_JOIN_SALT_BUCKETS))
    )
    messages = message_segments.withColumnsRenamed(
        {
            "source": "message_source",
            "os": "message_os",
            "actions": "messages_sent",
            "dau": "message_dau",
        }
    ).withColumn("slice", explode(sequence(lit(0), lit(_JOIN_SALT_BUCKETS - 1))))
    dimensions = [
        "event_date",
        "feed_source",
        "feed_os",
        "message_source",
        "message_os",
    ]
    metrics = ["actions", "feed_dau", "messages_sent", "message_dau"]
    partitioned_feed = feed.repartition(_JOIN_SALT_BUCKETS, "event_date", "slice")
    return partitioned_feed.join(messages, ["event_date", "slice"]).select(
        *dimensions, *metrics
    )


def pivot_segments(events: DataFrame, time_range: TimeRange) -> DataFrame:
    """Pivot action counts by service and known segment, with one row per day in ``time_range``."""
    counts = {
        f"{service}_{value.lower()}": measures.count_user_actions(
            (col("service") == service) & (col(dimension) == value)
        )
        for service in SERVICES
        for dimension, values in KNOWN_SEGMENTS.items()
        for value in values
    }
    dates = explode(sequence(lit(time_range.first_day), lit(time_range.last_day)))
    date_spine = events.sparkSession.range(1, numPartitions=1).select(
        dates.alias("event_date")
    )
    return (
        date_spine.withColumn("label", col("event_date").cast("string"))
        .join(
            with_event_date(events).groupBy("event_date").agg(*alias_columns(counts)),
            "event_date",
            "left",
        )
        .fillna(0)
    )


def cube_segments(feed: DataFrame) -> DataFrame:
    """Cube feed metrics by day, source and OS, with exact distinct user counts.

    ``level`` is a bitmask of the rolled-up columns: 4 for the day, 2 for the source and 1 for the
    OS. A plain ``cube`` would shuffle every user once per grouping set. Repartitioning by user
    first lets the grouping sets be expanded and counted within each partition. The expansion
    happens after the shuffle, so the number of partitions is based on the expanded row count.
    """
    spark = feed.sparkSession
    num_levels = 2 ** len(SEGMENT)
    per_user = (
        with_event_date(feed)
        .groupBy(*SEGMENT, "user_id")
        .agg(*alias_columns(measures.reaction_counts()))
    )
    grouping_columns = {
        name: when(col("level").bitwiseAND(bit) == 0, col(name))
        for name, bit in zip(SEGMENT, (4, 2, 1))
    }
    aggregates = {
        "users": measures.count_distinct_users(),
        "likes": F.sum("likes"),
        "views": F.sum("views"),
    }
    with transient_tables(spark) as keep_result:
        per_user = materialize(per_user)
        return keep_result(
            per_user.repartition(
                num_partitions_for_rows(spark, num_levels * per_user.count()), "user_id"
            )
            .withColumn("level", explode(sequence(lit(0), lit(num_levels - 1))))
            .groupBy("level", *alias_columns(grouping_columns))
            .agg(*alias_columns(aggregates))
            .withColumn("ctr", measures.click_through_rate())
        )


def decompose_ctr_change(feed: DataFrame) -> DataFrame:
    """Return unrounded daily CTR and its change, split into ``mix_effect`` and ``rate_effect``.

    The mix effect is how much CTR would have changed if every source and OS segment had kept its
    previous day's rate. The rate effect is the remainder, due to changes in behaviour. Segments
    without views on the previous day fall back to that day's overall rate.
    """
    segment_counts = (
        with_event_date(feed)
        .groupBy(*SEGMENT)
        .agg(*alias_columns(measures.reaction_counts()))
    )
    likes = col("likes")
    views = col("views")
    is_current_day = col("ahead") == 0
    with_previous_day = (
        segment_counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(date_add("event_date", "ahead").alias("event_date"), "source", "os")
        .agg(
            F.sum(when(is_current_day, likes)).alias("likes"),
            F.sum(when(is_current_day, views)).alias("views"),
            F.sum(when(~is_current_day, likes)).alias("old_likes"),
            F.sum(when(~is_current_day, views)).alias("old_views"),
        )
    )
    previous_segment_ctr = try_divide("old_likes", "old_views")
    ctr = try_divide(F.sum(likes), F.sum(views))
    previous_ctr = try_divide(F.sum("old_likes"), F.sum("old_views"))
    new_segment_views = F.sum(when(previous_segment_ctr.isNull(), views).otherwise(0))
    expected_likes = (
        F.sum(views * zeroifnull(previous_segment_ctr))
        + new_segment_views * previous_ctr
    )
    expected_ctr = try_divide(expected_likes, F.sum(views))
    aggregates = {
        "ctr": ctr,
        "previous_ctr": previous_ctr,
        "mix_effect": expected_ctr - previous_ctr,
        "rate_effect": ctr - expected_ctr,
    }
    return (
        with_previous_day.groupBy("event_date")
        .agg(*alias_columns(aggregates))
        .dropna(subset="ctr")
    )


def feed_buckets(feed: DataFrame) -> DataFrame:
    """Return users, views, likes, actions per OS and CTR for each 15-minute bucket with data."""
    aggregates = {
        "feed_users": measures.count_distinct_users()
    } | measures.bucket_counts()
    return _buckets(feed, aggregates).withColumn("ctr", measures.click_through_rate())


def message_buckets(messages: DataFrame) -> DataFrame:
    """Count distinct senders, and messages per OS, for each 15-minute bucket with data."""
    aggregates = {
        "message_users": measures.count_distinct_users()
    } | measures.os_counts("messages")
    return _buckets(messages, aggregates)


def _segment_aggregates() -> dict[str, Column]:
    return {
        "actions": measures.count_user_actions(),
        "dau": measures.count_distinct_users(),
    }


def _buckets(log: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    labels = {"date": utc_date("ts"), "hm": slot_label(minute_of_day("ts"))}
    return (
        with_time_bucket(log)
        .groupBy("ts")
        .agg(*alias_columns(aggregates))
        .select("ts", *alias_columns(labels), *aggregates)
    )
