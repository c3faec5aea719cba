import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from kpiwatch.clock import HOUR, TimeRange
from kpiwatch.operators import alerts, detector
from kpiwatch.operators.backtest import backtest
from kpiwatch.operators.detector import DetectorSettings
from tests.helpers import at, points, collect_sorted_rows, series_rows

SIX_HOURLY_SETTINGS = DetectorSettings(period=4)
HISTORY = [
    10,
    21,
    29,
    20,
    12,
    19,
    31,
    22,
    9,
    20,
    32,
    18,
    11,
    22,
    30,
    19,
    8,
    18,
    28,
    21,
    10,
    20,
    30,
]

# Hand-computed (trend, seasonal, residual, sigma, q25, q75, score), keyed by the last value.
VERDICTS = {
    20: (20.00, 0.000, 0.000, 1.106797, -0.600, 0.75, 0),
    24: (21.00, 0.500, 2.500, 1.264911, -0.600, 0.75, 0),
    15: (18.75, -0.625, -3.125, 1.345711, -0.850, 0.75, 1),
    25: (21.25, 0.625, 3.125, 1.345711, -0.625, 0.75, 2),
    60: (30.00, 5.000, 25.000, 6.222941, -1.750, 0.75, 2),
    0: (15.00, -2.500, -12.500, 3.255764, -0.450, 1.05, 2),
}


def six_hourly(values, metric="m"):
    return series_rows(values, metric, step=6 * HOUR)


def verdicts(spark, *series):
    return detector.get_latest_points(
        detector.judge(points(spark, *series), SIX_HOURLY_SETTINGS)
    )


def test_scores_match_hand_computed_values(spark):
    latest = verdicts(
        spark, *[six_hourly([*HISTORY, last], str(last)) for last in VERDICTS]
    )
    rows = collect_sorted_rows(
        latest, "value", "trend", "seasonal", "residual", "sigma", "q25", "q75", "score"
    )
    assert rows == [
        approx((last, *VERDICTS[last]), abs=1e-6) for last in sorted(VERDICTS)
    ]


def test_short_constant_and_null_series_score_zero(spark):
    latest = verdicts(
        spark,
        six_hourly([1, 2, 900], "short"),
        six_hourly([1e12 + 0.1] * 40, "constant"),
        six_hourly([*HISTORY, None], "ends in null"),
        six_hourly([None] * 9, "all null"),
    )
    assert collect_sorted_rows(latest, "score") == [(0,)] * 4


def test_alert_deviation_is_relative_to_previous_point_not_band(spark):
    alerts_df = alerts.alert_messages(
        verdicts(
            spark,
            six_hourly([*HISTORY, 25], "above"),
            six_hourly([*HISTORY[:-1], 0, 90], "from zero"),
            six_hourly([*HISTORY, 20], "quiet"),
        )
    )
    assert collect_sorted_rows(alerts_df, "text", "deviation") == [
        (
            "Anomaly in above: down to 25.00, -16.67% against the previous value",
            approx(-1 / 6),
        ),
        ("Anomaly in from zero: up to 90.00, n/a against the previous value", None),
    ]


def test_rolling_trend_keeps_precision_after_extreme_value(spark):
    trend_df = detector.rolling_trend(
        points(spark, six_hourly([1e300, *[0.5] * 8])), SIX_HOURLY_SETTINGS
    )
    assert collect_sorted_rows(trend_df.where("position > 4"), "trend") == [(0.5,)] * 5


@settings(max_examples=8, deadline=None, database=None)
@given(
    period=st.integers(1, 30),
    min_periods=st.none() | st.integers(1, 40),
    seed=st.integers(),
)
def test_trend_matches_pandas_rolling_mean_for_any_window(
    spark, period, min_periods, seed
):
    rng = random.Random(seed)
    values = [None if rng.random() < 0.05 else rng.uniform(-50, 50) for _ in range(80)]
    detector_settings = DetectorSettings(period=period, min_periods=min_periods)
    rows = series_rows(values)
    rng.shuffle(rows)
    trend = (
        detector.rolling_trend(points(spark, rows), detector_settings)
        .orderBy("ts")
        .toPandas()["trend"]
    )
    expected = (
        pd.Series(values, dtype=float)
        .rolling(period, detector_settings.needed_values)
        .mean()
    )
    assert trend.tolist() == approx(expected.tolist(), nan_ok=True)


@pytest.mark.parametrize(
    "values",
    [
        [*HISTORY, 60, 10, None, 30, 20, 11, 19, 31, 2],
        np.random.default_rng(1).standard_t(2, 400),
        np.random.default_rng(2).poisson(0.1, 400),
    ],
    ids=["by hand", "heavy tails", "many ties"],
)
def test_backtest_matches_scoring_each_prefix_independently(spark, values):
    prefixes = [
        six_hourly(values[:count], str(count)) for count in range(1, len(values) + 1)
    ]
    full_range = TimeRange(at("2000-01-01"), at("2100-01-01"))
    backtest_df = backtest(
        points(spark, six_hourly(values)), full_range, SIX_HOURLY_SETTINGS
    )
    columns = ("ts", "value", "residual", "score")
    assert [row[1:] for row in collect_sorted_rows(backtest_df, *columns)] == [
        approx(row[1:])
        for row in collect_sorted_rows(verdicts(spark, *prefixes), *columns)
    ]


@pytest.mark.parametrize(
    "wrong", [{"period": 0}, {"sigma_k": math.nan}, {"min_periods": -1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        DetectorSettings(**wrong)
