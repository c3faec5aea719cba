"""Predict the probability that a point belongs to an incident using logistic regression."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from kpiwatch.clock import as_utc
from kpiwatch.functions.columns import alias_columns
from kpiwatch.functions.numeric import TOLERANCE, sum_columns, finite_or_null
from kpiwatch.functions.timegrid import minute_of_day
from kpiwatch.operators.incidents import apply_to_labelled_series
from kpiwatch.operators.layout import Layout
from kpiwatch.operators.series import drop_missing_values
from kpiwatch.runtime import materialize

# Number of preceding values at the same time of day that are averaged into a point's baseline.
_BASELINE_DAYS = 7
# Window size, in points, of each feature based on a rolling mean of the "surprise" column.
_RECENT_POINTS = {"last_1": 1, "last_2": 2, "last_4": 4, "last_8": 8}
# Row offsets of the window that estimates the series' level before an ongoing incident began.
_CALM_WINDOW_BOUNDS = (-35, -12)
FEATURES = ("surprise", "calm", *_RECENT_POINTS)


def predict_incident_probabilities(
    points: DataFrame, incidents: DataFrame, cutoff: datetime, min_history: int = 192
) -> DataFrame:
    """Return the ``label`` and predicted ``probability`` of each value at or after ``cutoff``.

    A single model for all series is trained on the points before ``cutoff``. Features use no
    future data, and points with fewer than ``min_history`` preceding values are excluded.
    """
    build_features = partial(_build_features, min_history=min_history)
    examples = materialize(
        apply_to_labelled_series(drop_missing_values(points), incidents, build_features)
    )
    is_training = col("ts") < as_utc(cutoff)
    probability = _fit(examples.where(is_training)).alias("probability")
    return examples.where(~is_training).select("metric", "ts", "label", probability)


def _build_features(points: DataFrame, min_history: int, layout: Layout) -> DataFrame:
    """Build features from baseline residuals, scaled by the running mean absolute residual."""

    def add_residual(df: DataFrame, slot_window: WindowSpec) -> DataFrame:
        baseline = avg("value").over(slot_window.rowsBetween(-_BASELINE_DAYS, -1))
        return df.withColumn("distance", col("value") - baseline)

    def add_rolling_features(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        def rolling_mean(start: int, end: int) -> Column:
            return avg("surprise").over(time_window.rowsBetween(start, end))

        reference_mean = rolling_mean(*_CALM_WINDOW_BOUNDS)
        recent_shifts = {
            name: rolling_mean(1 - size, 0) - reference_mean
            for name, size in _RECENT_POINTS.items()
        }
        return df.withColumns({"calm": reference_mean} | recent_shifts)

    with_slot = layout.gather(points).withColumn("slot", minute_of_day("ts"))
    df = (
        layout.within("slot")
        .trailing(with_slot, _BASELINE_DAYS, add_residual)
        .drop("position")
    )
    residual = col("distance")
    running_terms = {
        "travelled": zeroifnull(F.abs(residual)),
        "steps": residual.isNotNull().cast("int"),
    }
    scale = try_divide("travelled", "steps") + TOLERANCE
    df = layout.running(df, ["ts"], running_terms).withColumn(
        "surprise", residual / scale
    )
    log_features = {
        name: log1p(F.abs(zeroifnull(finite_or_null(name)))) for name in FEATURES
    }
    return (
        layout.trailing(df, -_CALM_WINDOW_BOUNDS[0], add_rolling_features)
        .where(col("position") > min_history)
        .select(
            *layout.keys,
            "ts",
            col("covered").alias("label"),
            *alias_columns(log_features),
        )
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a constant if a class is missing."""
    num_examples, num_positives = training_df.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    vectors = training_df.select(
        array_to_vector(array(*FEATURES)).alias("features"), col("label").cast("double")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectors)
    terms = [
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-(sum_columns(terms) + model.intercept)))
