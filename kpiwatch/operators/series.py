"""Cleaning, gap detection and autocorrelation for time series supplied by other services."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lead,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from kpiwatch.clock import HOUR, QUARTER_HOUR, floor_time
from kpiwatch.functions.columns import as_map
from kpiwatch.functions.numeric import finite_or_null
from kpiwatch.functions.timegrid import (
    bucket_number,
    bucket_start_from_number,
    offset_in_bucket,
)
from kpiwatch.operators.layout import PER_METRIC, Layout

CANDIDATE_LAG_HOURS = (1, 6, 12, 24, 168)


def with_finite_values(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumn("value", finite_or_null("value"))


def drop_missing_values(points: DataFrame) -> DataFrame:
    """Drop points whose ``value`` is null."""
    return points.where(col("value").isNotNull())


def gaps(points: DataFrame, clock: datetime, layout: Layout = PER_METRIC) -> DataFrame:
    """Find ranges of closed 15-minute buckets with no value, after each series' first value.

    A gap is ``ongoing`` if no later closed bucket has a value. Points are first reduced to
    distinct buckets, so each window partition is bounded by the time range, not the row count.
    """
    open_bucket_start = lit(floor_time(clock, QUARTER_HOUR))
    closed_points = drop_missing_values(points).where(col("ts") < open_bucket_start)
    buckets = closed_points.select(
        *layout.keys, bucket_number("ts").alias("bucket")
    ).distinct()
    next_bucket = lead("bucket").over(
        Window.partitionBy(*layout.keys).orderBy("bucket")
    )
    start = col("bucket") + 1
    end = coalesce("following", bucket_number(open_bucket_start))
    return (
        buckets.withColumn("following", next_bucket)
        .where(end > start)
        .select(
            *layout.keys,
            bucket_start_from_number(start).alias("gap_start"),
            bucket_start_from_number(end).alias("gap_end"),
            (end - start).alias("missing_buckets"),
            col("following").isNull().alias("ongoing"),
        )
    )


def lag_correlations(
    points: DataFrame,
    lags: Sequence[int] = CANDIDATE_LAG_HOURS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Compute the autocorrelation of each series at the given ``lags``, in hours.

    Points a whole number of hours apart have the same offset within the hour. Partitioning by that
    offset bounds each window by the time range, and finds the lagged value without a self-join.
    """
    window = Window.partitionBy(*layout.keys, "offset").orderBy("hour")
    values_by_lag = {
        lag: F.max("value").over(window.rangeBetween(-lag, -lag)) for lag in lags
    }
    pairs = (
        points.withColumns(
            {"offset": offset_in_bucket("ts", HOUR), "hour": bucket_number("ts", HOUR)}
        )
        .select(*layout.keys, "value", as_map(values_by_lag).alias("partners"))
        .select(
            *layout.keys, "value", explode("partners").alias("lag_hours", "earlier")
        )
    )
    current = when(col("earlier").isNotNull(), col("value"))
    lagged = when(col("value").isNotNull(), col("earlier"))
    is_defined = (
        (count(current) >= 3)
        & (F.min(current) < F.max(current))
        & (F.min(lagged) < F.max(lagged))
    )
    correlation = try_divide(
        covar_pop(current, lagged), stddev_pop(current) * stddev_pop(lagged)
    )
    return pairs.groupBy(*layout.keys, "lag_hours").agg(
        count(current).alias("pairs"),
        when(is_defined, correlation).alias("correlation"),
    )
