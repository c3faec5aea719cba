"""Estimates of band width and daily seasonality that are robust to past incidents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from kpiwatch.functions.numeric import TOLERANCE
from kpiwatch.functions.timegrid import minute_of_day, slot_label, utc_date
from kpiwatch.operators.arrays import per_group
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings, decompose
from kpiwatch.operators.layout import PER_METRIC, Layout, MultiTaskLayout
from kpiwatch.operators.series import drop_missing_values
from kpiwatch.runtime import materialize, transient_tables


def clipped_sigma(
    points: DataFrame,
    clip_k: float = 3.0,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Iteratively discard residuals beyond ``clip_k`` standard deviations until no outliers remain.

    Returns ``rounds, kept, discarded, centre, sigma`` for each series with at least two residuals.
    A short series converges within one task; a long one takes a distributed pass per iteration.
    """
    if clip_k <= 1:
        raise ValueError(
            f"clip_k must exceed 1, or every residual may go; got {clip_k}"
        )
    residuals = (
        decompose(points, settings, layout).select(*layout.keys, "residual").dropna()
    )
    if isinstance(layout, MultiTaskLayout):
        return _clip_across_tasks(residuals, clip_k, layout).where(col("kept") > 1)

    def sigma_clip(series: pd.DataFrame) -> dict:
        inliers = series["residual"].to_numpy()
        iterations = 0
        while True:
            mean = inliers.mean()
            sigma = inliers.std(ddof=1) if len(inliers) > 1 else 0.0
            is_outlier = np.abs(inliers - mean) > clip_k * sigma + TOLERANCE
            if not is_outlier.any():
                counts = {
                    "rounds": iterations,
                    "kept": len(inliers),
                    "discarded": len(series) - len(inliers),
                }
                return counts | {"centre": [mean], "sigma": [sigma]}
            inliers = inliers[~is_outlier]
            iterations = iterations + 1

    schema = "rounds int, kept long, discarded long, centre double, sigma double"
    return per_group(residuals, layout.keys, sigma_clip, schema).where(col("kept") > 1)


def _clip_across_tasks(
    residuals: DataFrame, clip_k: float, layout: MultiTaskLayout
) -> DataFrame:
    def is_outlier(column: str) -> Column:
        distance = F.abs(col(column) - col("centre"))
        return distance > zeroifnull("sigma") * clip_k + TOLERANCE

    stats = {
        "kept": count("residual"),
        "discarded": count_if(col("residual").isNull()),
        "centre": avg("residual"),
        "sigma": stddev_samp("residual"),
    }
    extremes = {"lowest": F.min("residual"), "highest": F.max("residual")}
    df = residuals.withColumn("rounds", lit(0))
    with transient_tables(df.sparkSession) as persist_result:
        while True:
            df = layout.totals(materialize(df), stats | extremes)
            if df.where(is_outlier("residual")).isEmpty():
                return persist_result(
                    df.select(*layout.keys, "rounds", *stats).distinct()
                )
            df = df.select(
                *layout.keys,
                when(~is_outlier("residual"), col("residual")).alias("residual"),
                (
                    col("rounds")
                    + (is_outlier("lowest") | is_outlier("highest")).cast("int")
                ).alias("rounds"),
            )


def median_polish(
    points: DataFrame, sweeps: int = 5, layout: Layout = PER_METRIC
) -> DataFrame:
    """Estimate daily seasonality by alternately subtracting per-day and time-of-day medians.

    Returns, per series and time of day ``hm``: the point count as ``points``, the time-of-day
    effect as ``seasonal``, and the median absolute residual as ``spread``.
    """
    if not isinstance(layout, MultiTaskLayout):
        return _run_median_polish(points, sweeps, layout)
    with transient_tables(points.sparkSession) as persist_result:
        return persist_result(_run_median_polish(points, sweeps, layout))


def _run_median_polish(points: DataFrame, sweeps: int, layout: Layout) -> DataFrame:
    def subtract_median(df: DataFrame, group_col: str) -> DataFrame:
        with_median = layout.within(group_col).quantiles(
            df.drop("median"), "value", {"median": 0.5}
        )
        return with_median.withColumn("value", col("value") - col("median"))

    initial_cols = {
        "day": utc_date("ts"),
        "slot": minute_of_day("ts"),
        "effect": lit(0.0),
    }
    df = layout.gather(drop_missing_values(points)).withColumns(initial_cols)
    for _ in range(sweeps):
        df = subtract_median(subtract_median(df, "day"), "slot")
        df = df.withColumn("effect", col("effect") + col("median"))
    abs_residuals = df.withColumn("value", F.abs("value"))
    return (
        layout.within("slot")
        .quantiles(abs_residuals, "value", {"spread": 0.5})
        .groupBy(*layout.keys, col("slot").alias("hm"))
        .agg(
            count("*").alias("points"),
            F.max("effect").alias("seasonal"),
            F.max("spread").alias("spread"),
        )
        .withColumn("hm", slot_label("hm"))
    )
