"""Approximate metrics computed from mergeable, bounded-size sketches.

Tasks shuffle one small sketch per group instead of one row per user or value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from kpiwatch.clock import SECOND
from kpiwatch.domain import APP
from kpiwatch.functions.columns import alias_columns
from kpiwatch.functions.timegrid import elapsed, utc_date
from kpiwatch.operators.activity import (
    with_time_bucket,
    with_event_date,
    drop_null_users,
)
from kpiwatch.operators.detector import DEFAULTS, QUARTILES, iqr_limits

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
AUDIENCE_PRECISION = 14
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_bucket_users(events: DataFrame) -> DataFrame:
    """Compute exact ``actions`` and approximate distinct users per service and 15-minute bucket."""
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", AUDIENCE_PRECISION))
    return (
        with_time_bucket(drop_null_users(events))
        .groupBy("service", "ts")
        .agg(count("*").alias("actions"), approx_users.alias("users_estimate"))
    )


def build_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user IDs per service and day."""
    sketch = hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("sketch")
    return (
        with_event_date(drop_null_users(events))
        .groupBy("service", "event_date")
        .agg(sketch)
    )


def rolling_audience(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``window_days`` active users, per service and app-wide."""
    is_current_day = col("ahead") == 0
    daily_sketch = hll_union_agg(when(is_current_day, col("sketch")))
    return (
        sketches.withColumn("scope", explode(array("service", lit(APP))))
        .withColumn("ahead", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("scope", date_add("event_date", "ahead").alias("event_date"))
        .agg(
            bool_or(is_current_day).alias("active"),
            hll_sketch_estimate(daily_sketch).alias("dau_estimate"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("wau_estimate"),
        )
        .where("active")
        .drop("active")
    )


def estimate_arrival_delays(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate ingestion delay percentiles in seconds, per service and arrival date."""
    delay = elapsed("time", "ingested_at", SECOND)
    estimates = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    percentiles = {name: estimates[index] for index, name in enumerate(DELAY_QUANTILES)}
    return (
        events.where(col("time").isNotNull())
        .groupBy("service", utc_date("ingested_at").alias("arrival_date"))
        .agg(count("*").alias("row_count"), *alias_columns(percentiles))
    )


def estimate_residual_fences(
    decomposed: DataFrame, iqr_k: float = DEFAULTS.iqr_k, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles and IQR fences of each metric's residuals."""
    estimates = percentile_approx(
        "residual", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles = {name: estimates[index] for index, name in enumerate(QUARTILES)}
    low, high = iqr_limits(iqr_k)
    return (
        decomposed.where(col("residual").isNotNull())
        .groupBy("metric")
        .agg(count("*").alias("residuals"), *alias_columns(quartiles))
        .withColumns({"iqr_low": low, "iqr_high": high})
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all users with more than ``min_share`` of a service's rows, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows. With
    16 / min_share counters that is under a quarter of ``min_share``, so a threshold of
    0.75 * min_share separates the two groups.
    """
    k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    top_users = call_function("approx_top_k", col("user_id"), lit(k), lit(num_counters))
    return (
        drop_null_users(events)
        .groupBy("service")
        .agg(top_users.alias("leaders"), count("*").alias("service_rows"))
        .select(
            "service",
            inline("leaders").alias("user_id", "actions_estimate"),
            "service_rows",
        )
        .where(col("actions_estimate") > col("service_rows") * (0.75 * min_share))
    )
