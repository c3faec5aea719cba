"""Per-series regression forecasts with prediction intervals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when, zeroifnull

from kpiwatch.clock import DAY, as_utc
from kpiwatch.functions.numeric import TOLERANCE
from kpiwatch.functions.timegrid import elapsed, minute_of_day
from kpiwatch.operators.layout import PER_METRIC, Layout
from kpiwatch.operators.series import drop_missing_values

# Lookback, in half-lives, of the training errors used to estimate the prediction interval.
_BAND_HALF_LIVES = 3


def learned_forecast(
    points: DataFrame,
    cutoff: datetime,
    min_training: int = 672,
    half_life: timedelta = DAY,
    coverage: float = 0.95,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Train on the values before ``cutoff`` and return ``forecast, low, high`` for the rest.

    The daily profile is the mean at each time of day over the full training history. A level and
    an amplitude are fitted to it by weighted least squares. Weights decay with ``half_life``, so
    the forecast tracks drift and level shifts. The prediction interval is based on the ``coverage``
    quantile of recent absolute errors. Training points use leave-one-out means to avoid
    underestimating those errors.
    """
    train_value = col("known")
    shape = col("shape")
    df = layout.gather(drop_missing_values(points)).withColumns(
        {
            "known": when(col("ts") < as_utc(cutoff), col("value")),
            "slot": minute_of_day("ts"),
        }
    )
    slot_aggregates = {"slot_sum": F.sum(train_value), "slot_count": count(train_value)}
    df = layout.within("slot").totals(df, slot_aggregates)
    last_train_ts = F.max(when(train_value.isNotNull(), col("ts")))
    df = layout.totals(
        df,
        {
            "training": count(train_value),
            "mean": avg(train_value),
            "newest": last_train_ts,
        },
    )

    leave_one_out_count = col("slot_count") - train_value.isNotNull().cast("int")
    slot_mean = try_divide(
        col("slot_sum") - zeroifnull(train_value), leave_one_out_count
    )
    df = df.where(col("training") >= min_training).withColumns(
        {
            "shape": zeroifnull(slot_mean - col("mean")),
            "age": when(train_value.isNotNull(), elapsed("ts", "newest", half_life)),
        }
    )
    df = _fit_line(df, shape, train_value - col("mean"), F.pow(lit(0.5), "age"), layout)

    forecast = col("mean") + col("level") + col("amplitude") * shape
    error = when(col("age") < _BAND_HALF_LIVES, F.abs(train_value - forecast))
    df = df.withColumns({"forecast": forecast, "error": error})
    half_width = col("reach") + TOLERANCE
    return (
        layout.quantiles(df, "error", {"reach": coverage})
        .where(train_value.isNull())
        .withColumns(
            {"low": col("forecast") - half_width, "high": col("forecast") + half_width}
        )
        .select(*layout.keys, "ts", "value", "forecast", "low", "high")
    )


def _fit_line(
    df: DataFrame, x: Column, y: Column, weight: Column, layout: Layout
) -> DataFrame:
    """Add each series' weighted least-squares coefficients for ``y = level + amplitude * x``."""
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    weighted_sums = {name: F.sum(weight * term) for name, term in terms.items()}
    mean = {name: col(name) / col("weight") for name in terms}
    variance = mean["xx"] - mean["x"] * mean["x"]
    covariance = mean["xy"] - mean["x"] * mean["y"]
    has_variance = variance > (mean["xx"] + mean["yy"]) * TOLERANCE
    return (
        layout.totals(df, weighted_sums | {"weight": F.sum(weight)})
        .withColumn(
            "amplitude", when(has_variance, covariance / variance).otherwise(1.0)
        )
        .withColumn("level", mean["y"] - col("amplitude") * mean["x"])
    )
