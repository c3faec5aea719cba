"""Evaluate the detector against manually recorded incidents.

An incident covers its metric's points from ``started_at`` (inclusive) to ``ended_at`` (exclusive).
A range join would compare every point of a series with each of its incidents. Instead, incident
boundaries are unioned and sorted with the points, and a single running sum labels them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kpiwatch.clock import MINUTE
from kpiwatch.functions.columns import alias_columns, union_all
from kpiwatch.functions.timegrid import elapsed
from kpiwatch.operators.detector import (
    DEFAULTS,
    DetectorSettings,
    exceeds_limits,
    iqr_limits,
    judge,
    sigma_limits,
)
from kpiwatch.operators.layout import Layout, apply_by_series_length, each_series

SWEPT_SIGMA_K = (2.0, 2.5, 3.0, 4.0)
SWEPT_IQR_K = (1.5, 2.0, 3.0)
CANDIDATE_SIGMA_K = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)

# Incident boundaries sort before points with the same timestamp.
_BOUNDARY_FIRST_ORDER = ("ts", "is_point")


def apply_to_labelled_series(
    points: DataFrame, incidents_df: DataFrame, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Like ``each_series``, but first flag whether each point is ``covered`` by an incident."""

    def label_and_transform(df: DataFrame, layout: Layout) -> DataFrame:
        cumulative_df = layout.running(
            df, _BOUNDARY_FIRST_ORDER, {"open": zeroifnull("step")}
        )
        labelled_df = cumulative_df.where("is_point").withColumn(
            "covered", col("open") > 0
        )
        return transform(labelled_df.drop("is_point", "step", "open"), layout=layout)

    return each_series(
        _union_incident_boundaries(points, incidents_df),
        label_and_transform,
        identity=_BOUNDARY_FIRST_ORDER,
    )


def threshold_sweep(
    points: DataFrame,
    incidents_df: DataFrame,
    sigma_ks: Sequence[float] = SWEPT_SIGMA_K,
    iqr_ks: Sequence[float] = SWEPT_IQR_K,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Compute precision and recall over all scored points for each ``sigma_k, iqr_k`` pair."""
    sigma_flags = {float(k): exceeds_limits(sigma_limits(k)) for k in sigma_ks}
    iqr_flags = {float(k): exceeds_limits(iqr_limits(k)) for k in iqr_ks}
    count_exprs = [
        _confusion_counts(
            sigma_flags[sigma_k] | iqr_flags[iqr_k], sigma_k=sigma_k, iqr_k=iqr_k
        )
        for sigma_k, iqr_k in product(sigma_flags, iqr_flags)
    ]
    return (
        _score_labelled_points(points, incidents_df, settings)
        .agg(array(*count_exprs).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("precision", try_divide("hits", "flagged"))
        .withColumn("recall", try_divide("hits", "covered"))
    )


def tune_sigma_k(
    points: DataFrame,
    incidents_df: DataFrame,
    candidates: Sequence[float] = CANDIDATE_SIGMA_K,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Select the best ``sigma_k`` by F1 per metric with an incident; ties go to the largest."""
    count_exprs = [
        _confusion_counts(exceeds_limits(sigma_limits(k)), sigma_k=float(k))
        for k in candidates
    ]
    results_df = (
        _score_labelled_points(points, incidents_df, settings)
        .where(col("sigma").isNotNull())
        .groupBy("metric")
        .agg(array(*count_exprs).alias("outcomes"))
        .select("metric", inline("outcomes"))
        .where(col("covered") > 0)
        .withColumn("f1", 2 * col("hits") / (col("flagged") + col("covered")))
    )
    best = F.max(struct("f1", "sigma_k", "flagged", "covered")).alias("best")
    return (
        results_df.groupBy("metric")
        .agg(best)
        .select("metric", "best.sigma_k", "best.f1", "best.flagged", "best.covered")
    )


def compute_detection_delays(
    points: DataFrame, incidents_df: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return each incident's point count, first flagged timestamp and detection delay."""

    def compute_boundary_stats(df: DataFrame, layout: Layout) -> DataFrame:
        """Return the remaining point count and next flagged timestamp at each incident boundary."""
        is_point = col("is_point")
        deduped_df = layout.without_copies(df.where(is_point), ["ts"])
        scored_df = judge(deduped_df, settings, layout).select(*df.columns, "flagged")
        cumulative_df = layout.running(
            union_all([scored_df, layout.gather(df.where(~is_point))]),
            [desc(name) for name in _BOUNDARY_FIRST_ORDER],
            sums={"to_come": is_point.cast("int")},
            minima={"next_flagged": when(col("flagged"), col("ts"))},
        )
        return cumulative_df.where(~is_point).select(
            "metric", "ts", "to_come", "next_flagged"
        )

    boundary_stats_df = apply_by_series_length(
        _union_incident_boundaries(points, incidents_df), compute_boundary_stats
    )
    is_within_incident = col("next_flagged") < col("ended_at")
    return (
        _incident_boundaries(incidents_df)
        .join(boundary_stats_df, ["metric", "ts"])
        .groupBy("incident_id", "started_at")
        .agg(
            F.sum(col("step") * col("to_come")).alias("points"),
            F.min(when(is_within_incident, col("next_flagged"))).alias("detected_at"),
        )
        .withColumn("delay_minutes", elapsed("started_at", "detected_at", MINUTE))
        .drop("started_at")
    )


def _confusion_counts(is_flagged: Column, **thresholds: float) -> Column:
    """Build a struct of ``thresholds`` and the flagged, covered and true-positive counts."""
    counts = {
        "flagged": count_if(is_flagged),
        "covered": count_if("covered"),
        "hits": count_if(col("covered") & is_flagged),
    }
    return struct(
        *[lit(value).alias(name) for name, value in thresholds.items()],
        *alias_columns(counts),
    )


def _incident_boundaries(incidents_df: DataFrame) -> DataFrame:
    """Emit ``step`` +1 at each start and -1 at each end; without a later end, they cancel out."""
    start = struct(col("started_at").alias("ts"), lit(1).alias("step"))
    end = struct(greatest("started_at", "ended_at").alias("ts"), lit(-1).alias("step"))
    return incidents_df.select("*", inline(array(start, end)))


def _union_incident_boundaries(points: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Union the points with the net ``step`` at each timestamp where incidents start or end."""
    steps_df = (
        _incident_boundaries(incidents_df)
        .groupBy("metric", "ts")
        .agg(F.sum("step").alias("step"))
    )
    return union_all(
        [
            points.withColumn("is_point", lit(True)),
            steps_df.withColumn("is_point", lit(False)),
        ]
    )


def _score_labelled_points(
    points: DataFrame, incidents_df: DataFrame, settings: DetectorSettings
) -> DataFrame:
    scored_df = apply_to_labelled_series(
        points, incidents_df, partial(judge, settings=settings)
    )
    return scored_df.where(col("residual").isNotNull())
