"""Detect multivariate anomalies that per-metric thresholds miss."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit, when

from kpiwatch.functions.numeric import TOLERANCE, sum_columns
from kpiwatch.runtime import materialize

JOINT_METRICS = ("feed_users", "views", "likes", "message_users")

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def compute_mahalanobis_distances(
    decomposed: DataFrame, metrics: Sequence[str] = JOINT_METRICS
) -> DataFrame:
    """Return the squared Mahalanobis ``distance`` of the residuals at each timestamp.

    Only timestamps where all ``metrics`` have a residual are included. All distances are null if
    the residual covariance matrix is undefined or singular.
    """
    metric_by_column = {
        f"residual_{index}": metric for index, metric in enumerate(metrics)
    }
    pivot_columns = [
        F.max(when(col("metric") == metric, col("residual"))).alias(name)
        for name, metric in metric_by_column.items()
    ]
    selected = decomposed.where(col("metric").isin(*metrics))
    vectors = materialize(selected.groupBy("ts").agg(*pivot_columns).dropna())
    return vectors.select(
        "ts", _squared_mahalanobis(vectors, list(metric_by_column)).alias("distance")
    )


def _squared_mahalanobis(vectors: DataFrame, columns: list[str]) -> Column:
    means, flat_covariance = vectors.agg(
        array(*[avg(name) for name in columns]),
        array(*[covar_samp(left, right) for left in columns for right in columns]),
    ).first()
    covariance = np.array(flat_covariance, dtype=float).reshape(len(columns), -1)
    stddevs = np.sqrt(np.diag(covariance))
    null_distance = lit(None).cast("double")
    if not (stddevs > TOLERANCE).all():
        return null_distance
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_distance
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centred = [col(name) - mean for name, mean in zip(columns, means)]
    whitened = [
        sum_columns(c * weight for c, weight in zip(centred, row))
        for row in whitening.tolist()
    ]
    return sum_columns(component * component for component in whitened)
