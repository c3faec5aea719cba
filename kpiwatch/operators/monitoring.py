"""15-minute metrics from the feed and message logs, as time series for the anomaly detector."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from kpiwatch.clock import DAY, QUARTER_HOUR, TimeRange, as_utc, floor_time
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.functions import measures, timegrid
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.functions.numeric import deviation
from kpiwatch.operators.activity import with_time_bucket, drop_null_users
from kpiwatch.runtime import materialize

# Days of history used to score each service.
LOOKBACK_DAYS = {FEED: 21, MESSAGES: 14}

# The monitored metrics of each service, mapped to their source bucket measures.
METRICS = {
    FEED: {
        "feed_users": "users",
        "views": "views",
        "likes": "likes",
        "ctr": "ctr",
        "actions_ios": "actions_ios",
        "actions_android": "actions_android",
    },
    MESSAGES: {
        "messages_ios": "actions_ios",
        "messages_android": "actions_android",
        "message_users": "users",
    },
}
BUCKET_MEASURES = ("users", "views", "likes", "actions_ios", "actions_android")


def validate_metric_names(metrics: Iterable[str]) -> None:
    """Raise ``ValueError`` for unknown metric names, since their settings would never apply."""
    known = [
        metric for service_metrics in METRICS.values() for metric in service_metrics
    ]
    if unknown := sorted(set(metrics) - set(known)):
        raise ValueError(
            f"no such metric: {', '.join(unknown)}; choose from {', '.join(known)}"
        )


def aggregate_service_buckets(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute ``BUCKET_MEASURES`` and ``extra_aggs`` per service and non-empty time bucket."""
    aggs = (
        {"users": measures.count_distinct_users()}
        | measures.bucket_counts()
        | extra_aggs
    )
    # The grouping key is hashed for every event; a boolean instead of the name cuts runtime by 20%.
    bucketed = with_time_bucket(events).withColumn("is_feed", col("service") == FEED)
    service = when(col("is_feed"), FEED).otherwise(MESSAGES).alias("service")
    return (
        bucketed.groupBy("is_feed", "ts")
        .agg(*alias_columns(aggs))
        .select(service, "ts", *aggs)
    )


def filter_to_equal_age(events: DataFrame, as_of: datetime) -> DataFrame:
    """Keep events ingested by the time their bucket was as old as the last closed one at ``as_of``.

    A recent bucket is still missing late-arriving events, so it looks low against complete history.
    """
    age = as_utc(as_of) - floor_time(as_of, QUARTER_HOUR)
    return events.where(
        col("ingested_at") <= timegrid.shifted(timegrid.bucket_end("time"), age)
    )


def fill_gaps(
    buckets: DataFrame, as_of: Column, keys: Sequence[str] = ("service",)
) -> DataFrame:
    """Zero-fill missing 15-minute buckets from a service's first through the last closed one.

    A total outage produces no rows, so there would otherwise be nothing to score. Added buckets
    are flagged as ``filled``.
    """
    next_ts = lead("ts").over(Window.partitionBy(*keys).orderBy("ts"))
    gap_end = coalesce(next_ts, as_of)
    bucket_index = timegrid.bucket_number("ts")
    is_filled = col("step") > 0
    return (
        buckets.withColumn(
            "missing", timegrid.bucket_number(gap_end) - bucket_index - 1
        )
        .withColumn("step", explode(sequence(lit(0), greatest("missing", lit(0)))))
        .select(
            *keys,
            timegrid.bucket_start_from_number(bucket_index + col("step")).alias("ts"),
            is_filled.alias("filled"),
            *[
                when(is_filled, 0).otherwise(col(name)).alias(name)
                for name in BUCKET_MEASURES
            ],
        )
    )


def unpivot_to_series(buckets: DataFrame) -> DataFrame:
    """Unpivot each bucket into one ``metric, value`` row per metric of its service."""

    def build_metric_map(service: str) -> Column:
        metrics = METRICS[service].items()
        return as_map(
            {metric: col(measure).cast("double") for metric, measure in metrics}
        )

    metric_map = when(col("service") == FEED, build_metric_map(FEED)).otherwise(
        build_metric_map(MESSAGES)
    )
    return (
        buckets.withColumn("ctr", measures.click_through_rate())
        .select("*", explode(metric_map).alias("metric", "value"))
        .drop("ctr", *BUCKET_MEASURES)
    )


def build_segment_series(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build series of active users, views and likes for each combination of ``dimensions``."""
    events = with_time_bucket(drop_null_users(feed)).dropna(subset=list(dimensions))
    aggs = {"feed_users": measures.count_distinct_users()} | measures.action_counts()
    buckets = events.groupBy(*dimensions, "ts").agg(*alias_columns(aggs))
    metric_map = as_map({name: col(name).cast("double") for name in aggs})
    # Repartition before exploding to shuffle a third as many rows; the detector reuses the shuffle.
    return buckets.repartition(*dimensions).select(
        *dimensions, "ts", explode(metric_map).alias("metric", "value")
    )


def drilldown(
    events: DataFrame,
    as_of: datetime,
    dimensions: Sequence[str] = ("os", "source", "city"),
    days: int = 7,
) -> DataFrame:
    """Break down the last closed bucket's deviation from its baseline by segment.

    ``baseline`` is the segment's mean over the same 15-minute slot of the previous ``days`` days.
    ``contribution`` is its share of the service's total ``excess``, and may be negative.
    """
    end = floor_time(as_of, QUARTER_HOUR)
    slot_filters = [
        TimeRange(end - QUARTER_HOUR - n * DAY, end - n * DAY).holds()
        for n in range(days + 1)
    ]
    counts_df = materialize(
        drop_null_users(events)
        .where(reduce(operator.or_, slot_filters))
        .groupBy("service", *dimensions)
        .agg(
            count_if(slot_filters[0]).alias("current"),
            count_if(~slot_filters[0]).alias("earlier"),
        )
    )
    # Use integer arithmetic so that the divisor is exactly zero for a service at its baseline.
    scaled_excess = F.sum("current") * days - F.sum("earlier")
    service_totals = counts_df.groupBy("service").agg(
        scaled_excess.alias("service_surplus")
    )
    dimension_values = explode(as_map({name: name for name in dimensions}))
    segments = (
        counts_df.select(
            "service",
            "current",
            "earlier",
            dimension_values.alias("dimension", "segment"),
        )
        .groupBy("service", "dimension", "segment")
        .agg(
            F.sum("current").alias("actions"),
            (F.sum("earlier") / days).alias("baseline"),
            (scaled_excess / days).alias("excess"),
            scaled_excess.alias("surplus"),
        )
    )
    # Safe to broadcast: there is only one row per service.
    return (
        segments.join(broadcast(service_totals), "service")
        .withColumn("contribution", try_divide("surplus", "service_surplus"))
        .drop("surplus", "service_surplus")
    )


def compare_same_slot(events: DataFrame) -> DataFrame:
    """Compare each 15-minute bucket's active users day over day and week over week."""
    buckets = aggregate_service_buckets(drop_null_users(events)).select(
        "service", "ts", "users"
    )
    slot_window = Window.partitionBy("service", "slot").orderBy("day")
    indexed = buckets.withColumns(
        {"slot": timegrid.minute_of_day("ts"), "day": timegrid.bucket_number("ts", DAY)}
    )
    lagged = indexed.select(
        *buckets.columns,
        F.max("users").over(slot_window.rangeBetween(-1, -1)).alias("users_day_ago"),
        F.max("users").over(slot_window.rangeBetween(-7, -7)).alias("users_week_ago"),
    )
    return lagged.withColumns(
        {
            "day_deviation": deviation("users", "users_day_ago"),
            "week_deviation": deviation("users", "users_week_ago"),
        }
    )
