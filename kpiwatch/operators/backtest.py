"""Backtest the detector without look-ahead: each point is scored using only the history up to it.

Each new point changes the mean of its time-of-day slot, and thus earlier residuals and quartiles.
A window function cannot express that, and a join would replicate the series once per scored point.
Instead, Spark computes the trend and a task then scores the points sequentially.

For long series, that task receives a compressed history. Points that stay far from both quartiles
contribute only their count, mean and sum of squared deviations, so they are pre-aggregated.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from kpiwatch.clock import TimeRange, as_utc, from_micros
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.numeric import TOLERANCE, sum_columns
from kpiwatch.functions.timegrid import minute_of_day
from kpiwatch.operators.arrays import per_group
from kpiwatch.operators.detector import (
    DEFAULTS,
    QUARTILES,
    DetectorSettings,
    rolling_trend,
)
from kpiwatch.operators.layout import (
    PER_METRIC,
    Layout,
    MultiTaskLayout,
    get_max_task_rows,
)

# Rank offsets from each quartile at which the quantile sketch is queried, and the sketch accuracy.
_MARGINS = [2.0**-power for power in range(16)]
_SKETCH_ACCURACY = 2**17


def backtest(
    points: DataFrame,
    span: TimeRange,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Return ``ts, value, residual, score`` for each point in ``span``, as of its own timestamp."""

    def score_series(series_pdf: pd.DataFrame) -> dict:
        series_pdf = series_pdf.sort_values(["due", "ts"])
        residuals, scores = _score_sequentially(series_pdf, settings)
        due_pdf = series_pdf[series_pdf["due"]]
        return {
            "ts": due_pdf["ts"],
            "value": due_pdf["value"],
            "residual": residuals,
            "score": scores,
        }

    trend_df = rolling_trend(points.where(col("ts") < span.end), settings, layout)
    if isinstance(layout, MultiTaskLayout):
        subspans = _split_span(trend_df, span, layout)
        history_dfs = [
            condense_history(trend_df, subspan, layout) for subspan in subspans
        ]
    else:
        history_dfs = [_history(trend_df, span, layout)]
    schema = "ts long, value double, residual double, score int"
    scored_df = union_all(
        per_group(df, layout.keys, score_series, schema) for df in history_dfs
    )
    return scored_df.withColumn("ts", timestamp_micros("ts"))


def condense_history(
    trend_df: DataFrame, span: TimeRange, layout: MultiTaskLayout
) -> DataFrame:
    """Return the points to score in ``span`` (``due``) and a weighted summary of earlier points.

    Each due point can shift a quartile by one rank, and together they shift a slot's residuals by
    at most its ``drift``. Earlier points outside those bounds can never become a quartile.
    """
    is_due, residual = col("due"), col("residual")
    prior_value = when(~is_due, col("detrended"))
    by_slot = layout.within("slot")
    df = by_slot.totals(_history(trend_df, span, layout), {"usual": avg(prior_value)})
    df = df.withColumn("residual", col("detrended") - col("usual"))
    abs_residual_sum = F.sum(when(is_due, F.abs(residual)))
    df = by_slot.totals(
        df, {"drift": zeroifnull(abs_residual_sum) / (F.count(prior_value) + 1)}
    )

    rank_error = (
        try_divide(count_if(is_due) + 2, F.count(prior_value)) + 2 / _SKETCH_ACCURACY
    )
    margin_idx = greatest(
        lit(0), least(floor(-log2(rank_error)), lit(len(_MARGINS) - 1))
    )

    def quantile_bound(quantile: float, sign: int) -> Column:
        quantiles = [
            min(max(quantile + sign * margin, 0.0), 1.0) for margin in _MARGINS
        ]
        values = percentile_approx(when(~is_due, residual), quantiles, _SKETCH_ACCURACY)
        return values[margin_idx.cast("int")] + sign * (2 * F.max("drift") + TOLERANCE)

    lower_bounds = {
        f"{name}_low": quantile_bound(q, -1) for name, q in QUARTILES.items()
    }
    upper_bounds = {
        f"{name}_high": quantile_bound(q, 1) for name, q in QUARTILES.items()
    }
    num_lower_crossed = sum_columns(
        (residual >= col(name)).cast("int") for name in lower_bounds
    )
    num_upper_crossed = sum_columns(
        (residual > col(name)).cast("int") for name in upper_bounds
    )
    summary_df = (
        layout.totals(df, lower_bounds | upper_bounds)
        .where(prior_value.isNotNull())
        .groupBy(
            *layout.keys,
            "slot",
            "due",
            num_upper_crossed,
            when(num_lower_crossed > num_upper_crossed, residual),
        )
        .agg(
            avg("detrended").alias("detrended"),
            F.count("*").alias("weight"),
            (var_pop("detrended") * F.count("*")).alias("scatter"),
        )
        .select(*layout.keys, "slot", "due", "detrended", "weight", "scatter")
        .withColumn("ts", lit(0))
    )
    return union_all([_history(trend_df, span, layout).where(is_due), summary_df])


def _history(trend_df: DataFrame, span: TimeRange, layout: Layout) -> DataFrame:
    return trend_df.where(col("ts") < span.end).select(
        *layout.keys,
        "value",
        "detrended",
        span.holds("ts").alias("due"),
        minute_of_day("ts").alias("slot"),
        unix_micros("ts").alias("ts"),
        lit(1).alias("weight"),
        lit(0.0).alias("scatter"),
    )


def _split_span(
    trend_df: DataFrame, span: TimeRange, layout: MultiTaskLayout
) -> list[TimeRange]:
    """Split ``span`` into ranges in which the points of any single series fit in one task."""
    due_df = trend_df.where(span.holds("ts"))
    counts_df = due_df.groupBy(*layout.keys).count().agg(F.max("count"), F.sum("count"))
    (max_series_rows, total_rows), row_limit = counts_df.first(), get_max_task_rows(
        trend_df.sparkSession
    )
    if (max_series_rows or 0) <= row_limit:
        return [span]
    quantiles = [
        offset / total_rows for offset in range(row_limit, total_rows, row_limit)
    ]
    split_points = due_df.agg(percentile_approx(unix_micros("ts"), quantiles)).first()[
        0
    ]
    boundaries = {as_utc(span.start), *map(from_micros, split_points), as_utc(span.end)}
    return [TimeRange(*bounds) for bounds in pairwise(sorted(boundaries))]


def _score_sequentially(
    pdf: pd.DataFrame, settings: DetectorSettings
) -> tuple[np.ndarray, ...]:
    """Return residuals and scores for the due points of one sorted series, without look-ahead."""
    is_valid = pdf["detrended"].notna().to_numpy()
    is_due = pdf["due"].to_numpy()
    columns = ("detrended", "slot", "weight", "scatter")
    detrended, slots, weights, sq_deviations = (
        pdf[name].to_numpy()[is_valid] for name in columns
    )
    weighted_values = weights * detrended
    count, total = (
        pd.DataFrame({0: weights, 1: weighted_values})
        .groupby(slots)
        .cumsum()
        .to_numpy()
        .T
    )
    online_residuals = detrended - total / count
    # Welford's update: each point's shift of its slot mean, and the running sum of squares.
    mean_shift = online_residuals * weights / np.maximum(count - weights, 1)
    sum_squares = np.cumsum(
        weights * online_residuals * (online_residuals + mean_shift) + sq_deviations
    )
    sigma = np.sqrt(sum_squares / np.maximum(np.cumsum(weights) - 1, 1))
    online_scores = (
        np.abs(online_residuals) > settings.sigma_k * sigma + TOLERANCE
    ).astype(np.int32)

    fences = _IqrFences(online_residuals[:0], weights[:0], settings.iqr_k)
    for i in np.flatnonzero(is_due[is_valid]):
        fences.note_point(slots[i], mean_shift[i])
        if (is_outlier := fences.rule_on(online_residuals[i])) is None:
            prefix, slot_ids = slice(i + 1), slots[: i + 1]
            means = (
                np.bincount(slot_ids, weighted_values[prefix])[slot_ids]
                / np.bincount(slot_ids, weights[prefix])[slot_ids]
            )
            fences = _IqrFences(
                detrended[prefix] - means, weights[prefix], settings.iqr_k
            )
            is_outlier = fences.rule_on(online_residuals[i])
        online_scores[i] += is_outlier

    residuals = np.full(len(is_valid), np.nan)
    scores = np.zeros(len(is_valid), np.int32)
    residuals[is_valid], scores[is_valid] = online_residuals, online_scores
    return residuals[is_due], scores[is_due]


class _IqrFences:
    """IQR fences from a sorted snapshot of the residuals, with error bounds for later points.

    Most points are clearly inside or outside the fences, so a series rarely needs re-sorting.
    """

    def __init__(
        self, residuals: np.ndarray, weights: np.ndarray, iqr_k: float
    ) -> None:
        order = np.argsort(residuals)
        self._ordered = residuals[order].tolist()
        self._reached = weights[order].cumsum().tolist()
        self._size = int(weights.sum())
        self._iqr_k = iqr_k
        self._added = 0
        self._drift = 0.0
        self._moved = defaultdict(float)

    def note_point(self, slot: int, mean_shift: float) -> None:
        """Update the error bounds for a new point, which shifts its slot's earlier residuals."""
        self._added += 1
        self._moved[slot] += mean_shift
        self._drift = max(self._drift, abs(self._moved[slot]))

    def rule_on(self, residual: float) -> bool | None:
        """Return whether ``residual`` is outside the fences, or None if a re-sort is needed."""
        (min_q25, max_q25), (min_q75, max_q75) = map(self._range_of, QUARTILES.values())
        if self._beyond(residual, min_q25, max_q75):
            return True
        return None if self._beyond(residual, max_q25, min_q75) else False

    def _beyond(self, residual: float, q25: float, q75: float) -> bool:
        margin = self._iqr_k * (q75 - q25) + TOLERANCE
        return residual < q25 - margin or residual > q75 + margin

    def _range_of(self, quantile: float) -> tuple[float, float]:
        """Return the quantile's bounds, assuming all added points fall below it or all above it."""
        last_index = self._size - 1
        index = quantile * (last_index + self._added)
        if not self._added <= index <= last_index:
            return -math.inf, math.inf
        return (
            self._at(index - self._added) - self._drift,
            self._at(index) + self._drift,
        )

    def _at(self, index: float) -> float:
        lower = self._ordered[bisect_right(self._reached, math.floor(index))]
        upper = self._ordered[bisect_right(self._reached, math.ceil(index))]
        return lower + index % 1 * (upper - lower)
