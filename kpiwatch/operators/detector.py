"""The seasonal anomaly detector.

Each value is decomposed into a trailing trend, a time-of-day seasonal component and a residual.
The residual is checked against two limits computed from all residuals of the series: a standard
deviation band and IQR fences. Each limit exceeded adds 1 to the score.

Input is a long-format DataFrame with one row per series and ``ts``, and a finite or null ``value``.
The layout defines the series key columns. Statistics include the scored point itself, and earlier
points are scored with look-ahead. Use ``backtest`` for point-in-time scoring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, stddev_samp, when, zeroifnull

from kpiwatch.clock import UTC_ZONE
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.numeric import sum_columns, outside
from kpiwatch.functions.timegrid import minute_of_day, slot_label
from kpiwatch.operators.layout import PER_METRIC, Layout

QUARTILES = {"q25": 0.25, "q75": 0.75}


@dataclass(frozen=True)
class DetectorSettings:
    """Trend window size and outlier thresholds for the detector.

    Attributes:
        period: Number of points in the trend window; 96 is one day of 15-minute buckets.
        periods: Number of trend windows shown in alert charts.
        iqr_k: Distance from a quartile to its fence, in interquartile ranges.
        sigma_k: Half-width of the band around the expected value, in standard deviations.
        min_periods: Minimum non-null values in the trend window; defaults to the full window.
    """

    period: int = 96
    periods: int = 3
    iqr_k: float = 1.5
    sigma_k: float = 2.0
    min_periods: int | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and not 0 < value < math.inf:
                raise ValueError(f"{name} must be a positive number, not {value}")

    @property
    def needed_values(self) -> int:
        """Minimum number of non-null values required to compute a trend."""
        return min(self.min_periods or self.period, self.period)

    @property
    def chart_points(self) -> int:
        """Number of points shown in alert charts."""
        return self.period * self.periods


DEFAULTS = DetectorSettings()

# Per-metric settings, keyed by metric name.
Overrides = Mapping[str, DetectorSettings]


def rolling_trend(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Add ``trend``, ``detrended``, the point's ``position`` and the ``previous`` point's value.

    The window is row-based rather than time-based, so it spans gaps in the series.

    Spark recomputes a sliding window sum for every row. Combining partial sums of short chunks
    takes about 20 additions instead of 96. Differencing cumulative sums would take even fewer, but
    a single huge value would degrade precision for the rest of the series.
    """
    period = settings.period
    chunk_size = next(
        size for size in range(math.isqrt(period), period + 1) if period % size == 0
    )

    def add_trend(df: DataFrame, window: WindowSpec) -> DataFrame:
        temp_cols = {
            "piece": F.sum(zeroifnull("value")).over(
                window.rowsBetween(1 - chunk_size, 0)
            ),
            "seen": F.count("value").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
        total = sum_columns(
            lag("piece", offset, 0.0).over(window)
            for offset in range(0, period, chunk_size)
        )
        non_null_count = col("seen") - lag("seen", period, 0).over(window)
        output_cols = {
            "previous": lag("value").over(window),
            "trend": when(
                non_null_count >= settings.needed_values, total / non_null_count
            ),
        }
        return df.withColumns(temp_cols).withColumns(output_cols).drop(*temp_cols)

    trend_df = layout.trailing(points, period, add_trend)
    return trend_df.withColumn("detrended", col("value") - col("trend"))


def seasonal_profile(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Return the count and mean of detrended values per series and time of day ``hm``."""
    return (
        rolling_trend(points, settings, layout)
        .groupBy(*layout.keys, minute_of_day("ts").alias("hm"))
        .agg(F.count("detrended").alias("points"), avg("detrended").alias("seasonal"))
        .withColumn("hm", slot_label("hm"))
    )


def remove_season(
    trend_df: DataFrame, layout: Layout = PER_METRIC, zone: str = UTC_ZONE
) -> DataFrame:
    """Add ``seasonal``, ``expected`` and ``residual`` to detrended points.

    Seasonality uses local time in ``zone``, since user behavior follows it across DST changes.
    """
    slotted_df = trend_df.withColumn("slot", minute_of_day("ts", zone))
    seasonal_df = layout.within("slot").totals(
        slotted_df, {"seasonal": avg("detrended")}
    )
    return seasonal_df.drop("slot").withColumns(
        {
            "expected": col("trend") + col("seasonal"),
            "residual": col("detrended") - col("seasonal"),
        }
    )


def decompose(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Decompose each value into ``trend + seasonal + residual``."""
    return remove_season(rolling_trend(points, settings, layout), layout, zone)


def sigma_limits(sigma_k: float | Column) -> tuple[Column, Column]:
    """Return the lower and upper residual limits at ``sigma_k`` standard deviations."""
    margin = col("sigma") * sigma_k
    return -margin, margin


def iqr_limits(iqr_k: float | Column) -> tuple[Column, Column]:
    """Return the lower and upper IQR fences for the residual."""
    margin = (col("q75") - col("q25")) * iqr_k
    return col("q25") - margin, col("q75") + margin


def exceeds_limits(limits: tuple[Column, Column]) -> Column:
    """Return whether the residual is outside ``limits``."""
    return outside(col("residual"), *limits)


def apply_limits(
    decomposed_df: DataFrame,
    sigma_k: float | Column,
    iqr_k: float | Column,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Add the series statistics, both limits, and each point's ``score`` from 0 to 2.

    ``sigma_low`` and ``sigma_high`` bound the value. ``residual_low`` and ``residual_high`` are
    the same band around zero; they and the fences ``iqr_low`` and ``iqr_high`` bound the residual.
    """
    agg_exprs = {"points": F.count("*"), "sigma": stddev_samp("residual")}
    stats_df = layout.quantiles(
        layout.totals(decomposed_df, agg_exprs), "residual", QUARTILES
    )
    band = sigma_limits(sigma_k)
    fences = iqr_limits(iqr_k)
    outside_band = exceeds_limits(band)
    outside_fences = exceeds_limits(fences)
    return stats_df.withColumns(
        {
            "residual_low": band[0],
            "residual_high": band[1],
            "sigma_low": col("expected") + band[0],
            "sigma_high": col("expected") + band[1],
            "iqr_low": fences[0],
            "iqr_high": fences[1],
            "outside_band": outside_band,
            "outside_fences": outside_fences,
            "flagged": outside_band | outside_fences,
            "score": outside_band.cast("int") + outside_fences.cast("int"),
        }
    )


def judge(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Decompose and score every point. Spark prunes columns that are not selected downstream."""
    decomposed_df = decompose(points, settings, layout, zone)
    return apply_limits(decomposed_df, settings.sigma_k, settings.iqr_k, layout)


def get_latest_points(scored_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` points of each series."""
    return scored_df.where(col("position") > col("points") - count)


def score_recent_points(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    overrides: Overrides | None = None,
    layout: Layout = PER_METRIC,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Return the scored points in each metric's chart window, applying any per-metric overrides."""
    overrides, metric = overrides or {}, col("metric")
    groups = [(points.where(~metric.isin(*overrides)), settings)]
    groups += [
        (points.where(metric == name), config) for name, config in overrides.items()
    ]
    return union_all(
        get_latest_points(judge(df, config, layout, zone), config.chart_points)
        for df, config in groups
    )


def fence_summary(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Return each series' quartiles, IQR fences and outlier counts ``below`` and ``above`` them."""
    is_outlier = col("outside_fences")
    residual = col("residual")
    return (
        judge(points, settings, layout)
        .groupBy(*layout.keys)
        .agg(
            F.count(residual).alias("residuals"),
            *[
                F.max(name).alias(name)
                for name in ("q25", "q75", "iqr_low", "iqr_high")
            ],
            count_if(is_outlier & (residual < col("iqr_low"))).alias("below"),
            count_if(is_outlier & (residual > col("iqr_high"))).alias("above"),
        )
    )
