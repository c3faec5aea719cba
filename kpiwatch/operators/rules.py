"""Anomaly detection with per-series settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from kpiwatch.functions.numeric import finite_or_null
from kpiwatch.operators import detector
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings
from kpiwatch.operators.layout import PER_METRIC, Layout

DEFAULT_CHANNEL = "default"


def tuned_scores(
    points: DataFrame,
    rules: DataFrame,
    defaults: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Score each series' latest point using its rule, and add ``channel`` and ``chart_points``.

    Rules are maintained manually, so a setting that is missing or not a positive number falls back
    to ``defaults`` instead of failing the run.
    """
    configured = _with_settings(points.join(rules, list(layout.keys), "left"), defaults)
    decomposed = detector.remove_season(_with_trend(configured, layout), layout)
    scored = detector.apply_limits(decomposed, col("sigma_k"), col("iqr_k"), layout)
    chart_points = least(col("period").cast("long") * col("periods"), col("points"))
    return detector.get_latest_points(scored).withColumn("chart_points", chart_points)


def _with_settings(df: DataFrame, defaults: DetectorSettings) -> DataFrame:
    def positive_or_default(name: str, default: float | Column) -> Column:
        return when(finite_or_null(name) > 0, col(name)).otherwise(default)

    names = ("period", "periods", "iqr_k", "sigma_k")
    settings = {
        name: positive_or_default(name, getattr(defaults, name)) for name in names
    }
    period = settings["period"]
    settings["min_periods"] = least(
        positive_or_default("min_periods", defaults.min_periods or period), period
    )
    settings["channel"] = coalesce("channel", lit(DEFAULT_CHANNEL))
    return df.withColumns(settings)


def _with_trend(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the trailing mean over each series' ``period``, at a cost independent of the period.

    Window frame bounds must be constants, so the series is split into blocks (``lap``) of
    ``period`` points. The last ``period`` points are then a prefix of one block plus a suffix of
    the previous block. That suffix starts ``period - 1`` points back, at the previous point with
    the same ``phase``.
    """
    index = col("number") - 1
    period = col("period")
    block_cols = {
        "lap": floor(index / period),
        "phase": index % greatest(period - 1, lit(1)),
    }
    terms = {"sum": zeroifnull("value"), "count": col("value").isNotNull().cast("int")}

    def combine_prefix_and_suffix(
        sums_df: DataFrame, phase_window: WindowSpec
    ) -> DataFrame:
        def sum_over_period(name: str) -> Column:
            suffix = lag(f"tail_{name}", default=0).over(phase_window)
            return col(f"head_{name}") + when(
                index % period < period - 1, suffix
            ).otherwise(0)

        total, count = map(sum_over_period, terms)
        return sums_df.withColumn(
            "trend", when(count >= col("min_periods"), total / count)
        )

    block_layout = layout.within("lap")
    indexed = layout.running(df, ["ts"], {"number": lit(1)}).withColumns(block_cols)
    with_prefixes = block_layout.running(
        indexed, ["ts"], {f"head_{name}": term for name, term in terms.items()}
    )
    with_suffixes = block_layout.running(
        with_prefixes,
        [desc("ts")],
        {f"tail_{name}": term for name, term in terms.items()},
    )
    trend_df = layout.within("phase").trailing(
        with_suffixes, 1, combine_prefix_and_suffix
    )
    detrended = (col("value") - col("trend")).alias("detrended")
    return trend_df.select(
        *df.columns, col("number").alias("position"), "trend", detrended
    )
