"""Model the expected click-through rate by operating system, traffic source and hour."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kpiwatch.domain import OPERATING_SYSTEMS, TRAFFIC_SOURCES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import alias_columns
from kpiwatch.functions.timegrid import hour_of_day

FACTORS = ["os", "source", "hour"]

_SCHEMA = (
    "os string, source string, hour int, views long, likes long, expected_ctr double"
)
_NEWTON_STEPS = 100


def fit_like_rates(feed: DataFrame) -> DataFrame:
    """Return views, likes and ``expected_ctr`` per known OS, known source and hour with views.

    The rate is multiplicative in the three factors and fitted by Poisson maximum likelihood. Spark
    aggregates the log to sufficient statistics (at most 2 x 2 x 24 cells), and a single task fits
    the model.
    """
    is_known_segment = col("os").isin(*OPERATING_SYSTEMS) & col("source").isin(
        *TRAFFIC_SOURCES
    )
    cells = (
        feed.where(col("time").isNotNull() & is_known_segment)
        .withColumn("hour", hour_of_day("time"))
        .groupBy(*FACTORS)
        .agg(*alias_columns(measures.reaction_counts()))
        .where(col("views") > 0)
    )
    return cells.groupBy().applyInPandas(_fit, _SCHEMA)


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit ``expected_ctr`` using damped Newton iterations on the log rates.

    Where the optimal rate is zero, each iteration divides the estimate by about e. Iterative
    proportional fitting would converge far more slowly in that case.
    """
    design = pd.get_dummies(cells[FACTORS], columns=FACTORS).to_numpy(float)
    views = cells["views"].to_numpy(float)
    likes = cells["likes"].to_numpy(float)
    rates = np.full(len(cells), likes.sum() / views.sum())
    for _ in range(_NEWTON_STEPS):
        expected_likes = views * rates
        hessian = (design.T * expected_likes) @ design
        gradient = design.T @ (likes - expected_likes)
        step = design @ np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        rates *= np.exp(step / max(1.0, np.abs(step).max()))
    return cells.assign(expected_ctr=rates)
