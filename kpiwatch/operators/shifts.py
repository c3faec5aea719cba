"""Level shift (change point) detection using binary segmentation.

The anomaly detector's trend absorbs a level shift within a day, after which it stops alerting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    var_pop,
    when,
)

from kpiwatch.functions.numeric import TOLERANCE
from kpiwatch.functions.timegrid import minute_of_day
from kpiwatch.operators.arrays import per_group
from kpiwatch.operators.layout import PER_METRIC, Layout, MultiTaskLayout
from kpiwatch.operators.series import drop_missing_values
from kpiwatch.runtime import materialize, transient_tables


def level_shifts(
    points: DataFrame,
    min_points: int = 96,
    min_gain: float = 0.1,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Split each series into constant-level segments: ``start_ts, end_ts, points, level``.

    Levels are deviations from the series' mean at the same time of day. Segments are split
    recursively at the point that most reduces the sum of squares; ties go to the earliest point.

    Args:
        min_points: Minimum number of points on each side of a split.
        min_gain: Fraction of a segment's sum of squares that a split must remove.
    """
    with_slots = layout.gather(drop_missing_values(points)).withColumn(
        "slot", minute_of_day("ts")
    )
    deseasonalized = (
        layout.within("slot")
        .totals(with_slots, {"usual": avg("value")})
        .select(
            *layout.keys,
            unix_micros("ts").alias("ts"),
            (col("value") - col("usual")).alias("x"),
        )
    )
    segment_fn = (
        _segment_across_tasks
        if isinstance(layout, MultiTaskLayout)
        else _segment_in_task
    )
    segments = segment_fn(deseasonalized, layout.keys, min_points, min_gain)
    return segments.withColumns(
        {name: timestamp_micros(name) for name in ("start_ts", "end_ts")}
    )


def _find_best_split(x: np.ndarray, min_points: int, min_gain: float) -> int | None:
    """Return the number of points left of the best split, or None if no split qualifies."""
    size, centred = len(x), x - x.mean()
    left_sizes = np.arange(min_points, size - min_points + 1)
    if not len(left_sizes):
        return None
    gains = (
        np.cumsum(centred)[left_sizes - 1] ** 2
        * size
        / left_sizes
        / (size - left_sizes)
    )
    cost = np.square(centred).sum()
    best_gain = gains.max()
    if not best_gain > min_gain * cost + TOLERANCE:
        return None
    return left_sizes[np.argmax(best_gain - gains <= TOLERANCE * abs(cost - best_gain))]


def _segment_in_task(
    rows: DataFrame, keys: tuple[str, ...], min_points: int, min_gain: float
) -> DataFrame:
    def segment_series(series: pd.DataFrame) -> dict:
        series = series.sort_values("ts")
        ts = series["ts"].to_numpy()
        x = series["x"].to_numpy()
        pending, segments = [(0, len(x))], []
        while pending:
            start, end = pending.pop()
            if split := _find_best_split(x[start:end], min_points, min_gain):
                pending += [(start, start + split), (start + split, end)]
            else:
                segments.append(
                    (ts[start], ts[end - 1], end - start, x[start:end].mean())
                )
        return dict(zip(("start_ts", "end_ts", "points", "level"), zip(*segments)))

    return per_group(
        rows,
        keys,
        segment_series,
        "start_ts long, end_ts long, points long, level double",
    )


def _segment_across_tasks(
    rows: DataFrame, keys: tuple[str, ...], min_points: int, min_gain: float
) -> DataFrame:
    """Split all segments in parallel, one recursion level per iteration."""
    layout = MultiTaskLayout((*keys, "stretch"))
    size, left_size, cost, best_gain = (
        col(name) for name in ("points", "left", "cost", "best")
    )
    is_valid_split = least(left_size, size - left_size) >= min_points
    gain = when(
        is_valid_split, F.pow("drift", 2) * size / left_size / (size - left_size)
    )
    is_best_split = (best_gain > cost * min_gain + TOLERANCE) & (
        best_gain - gain <= F.abs(cost - best_gain) * TOLERANCE
    )
    segment_aggs = {
        "start_ts": F.min("ts"),
        "end_ts": F.max("ts"),
        "points": count("*"),
        "level": avg("x"),
    }
    # The "stretch" column identifies a segment by its start offset in the series.
    rows = rows.withColumn("stretch", lit(0))
    cost_agg = {"cost": var_pop("x") * count("*")}
    running_sums = {"left": lit(1), "drift": col("x") - col("level")}
    with transient_tables(rows.sparkSession) as retain:
        while True:
            cumulative = layout.running(
                layout.totals(rows, segment_aggs | cost_agg), ["ts"], running_sums
            )
            rows = layout.totals(materialize(cumulative), {"best": F.max(gain)})
            if rows.where(is_best_split).isEmpty():
                return retain(rows.select(*keys, *segment_aggs).distinct())
            rows = layout.totals(rows, {"cut": F.min(when(is_best_split, left_size))})
            offset = when(left_size > col("cut"), col("cut")).otherwise(0)
            rows = rows.select(
                *keys, "ts", "x", (col("stretch") + offset).alias("stretch")
            )
