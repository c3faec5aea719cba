"""Tests for alert handling and tuning, using known residuals so results can be checked by hand."""

from itertools import accumulate

import pytest
from pytest import approx

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from kpiwatch.operators import alerts, incidents, robust, rules, series
from kpiwatch.operators.detector import DetectorSettings, judge
from kpiwatch.operators.layout import MultiTaskLayout, SingleTaskLayout
from kpiwatch.sources.schemas import INCIDENT_LABELS, MONITOR_RULES
from tests.helpers import at, make_dataframe, points, collect_sorted_rows, series_rows

START = at("2024-01-01")
PERIOD_TWO_SETTINGS = DetectorSettings(period=2)

# Both quartiles are 0, so days 3, 4, 5 and 12 are flagged.
LOW_NOISE_RESIDUALS = [0, 0, 4, -6, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0]
# The quartiles are -1 and 1, and the standard deviation is 2.408.
NOISY_RESIDUALS = [5, -8, 3] + [1, -1] * 9


def day(offset):
    return START + offset * DAY


def series_with_residuals(residuals, metric="m"):
    """Build a daily series with the given residuals from day 1, assuming a two-point rolling trend."""
    assert sum(residuals) == 0
    return series_rows(
        accumulate((2 * r for r in residuals), initial=0), metric, step=DAY
    )


@pytest.fixture
def quiet(spark):
    return points(spark, series_with_residuals(LOW_NOISE_RESIDUALS))


@pytest.fixture
def noisy(spark):
    return points(spark, series_with_residuals(NOISY_RESIDUALS))


@pytest.fixture
def on_days_two_and_three(spark):
    overlapping_incidents = [
        (1, "m", day(2), day(4)),
        (2, "m", day(3), day(4)),
        (3, "M", day(0), day(9)),
    ]
    return make_dataframe(spark, overlapping_incidents, INCIDENT_LABELS)


def test_residual_sign_change_does_not_end_episode(quiet):
    assert collect_sorted_rows(alerts.episodes(quiet, PERIOD_TWO_SETTINGS)) == [
        ("m", day(3), day(5), 3, 6.0),
        ("m", day(12), day(12), 1, 1.0),
    ]


@pytest.mark.parametrize(
    "layout", [SingleTaskLayout(), MultiTaskLayout()], ids=["whole", "split"]
)
def test_suppressed_alert_does_not_extend_cooldown(quiet, layout):
    sent_alerts = alerts.cooldown(quiet, 2 * DAY, PERIOD_TWO_SETTINGS, layout)
    assert collect_sorted_rows(sent_alerts, "ts", "held_back") == [
        (day(3), 1),
        (day(5), 0),
        (day(12), 0),
    ]


def test_counts_concurrent_anomalies_across_series(spark):
    series_df = points(
        spark,
        series_with_residuals(LOW_NOISE_RESIDUALS),
        series_with_residuals([0, 0, 0, 2, 0, 0, 0, 0, -2], "n"),
    )
    assert collect_sorted_rows(
        alerts.count_concurrent_anomalies(judge(series_df, PERIOD_TWO_SETTINGS))
    )[1:4] == [
        (day(2), 2, 0, 0, 0.0),
        (day(3), 2, 1, 1, 0.5),
        (day(4), 2, 2, 1, 1.0),
    ]


def test_threshold_sweep_counts_points_once_and_treats_boundary_as_inlier(
    noisy, on_days_two_and_three
):
    sweep_df = incidents.threshold_sweep(
        noisy, on_days_two_and_three, [2, 4], [0.5, 3.5], PERIOD_TWO_SETTINGS
    )
    assert collect_sorted_rows(sweep_df) == [
        (2.0, 0.5, 3, 2, 2, 2 / 3, 1.0),
        (2.0, 3.5, 2, 2, 1, 0.5, 0.5),
        (4.0, 0.5, 3, 2, 2, 2 / 3, 1.0),
        (4.0, 3.5, 0, 2, 0, None, 0.0),
    ]


def test_sigma_tuning_breaks_ties_by_widest_band(noisy, on_days_two_and_three):
    tuned_df = incidents.tune_sigma_k(
        noisy, on_days_two_and_three, settings=PERIOD_TWO_SETTINGS
    )
    assert collect_sorted_rows(tuned_df) == [("m", 3.0, 2 / 3, 1, 2)]


def test_detection_delay_uses_first_anomaly_within_incident(spark, quiet):
    incident_rows = [
        (1, "m", day(2) - MINUTE / 2, day(9)),
        (2, "m", day(6), day(12)),
        (3, "m", day(3)),
    ]
    delays = incidents.compute_detection_delays(
        quiet,
        make_dataframe(spark, incident_rows, INCIDENT_LABELS),
        PERIOD_TWO_SETTINGS,
    )
    assert collect_sorted_rows(delays) == [
        (1, 7, day(3), 1440.5),
        (2, 6, None, None),
        (3, 0, None, None),
    ]


def test_iterative_sigma_clipping_removes_masked_outlier(quiet):
    clipped = robust.clipped_sigma(quiet, settings=PERIOD_TWO_SETTINGS)
    assert collect_sorted_rows(clipped) == [
        ("m", 2, 18, 2, approx(1 / 9), approx((16 / 9 / 17) ** 0.5))
    ]


def test_median_polish_is_robust_to_spike(spark):
    values = [9, 10, 14, 19, 20, 124, 29, 30, 34]
    profile = robust.median_polish(points(spark, series_rows(values, step=8 * HOUR)))
    assert collect_sorted_rows(profile, "hm", "seasonal", "spread") == [
        ("00:00", -1.0, 0.0),
        ("08:00", 0.0, 0.0),
        ("16:00", 4.0, 0.0),
    ]


def test_rules_apply_per_series_and_invalid_settings_use_defaults(spark):
    rule_rows = [("a", 3, 2, 1, None, None, "ops"), ("b", 2, 9, 2), ("c", -1, 4, 0)]
    series_df = points(
        spark, *[series_rows([1, 2, 3, None, 6], name) for name in "abcd"]
    )
    scores = rules.tuned_scores(
        series_df, make_dataframe(spark, rule_rows, MONITOR_RULES)
    )
    assert collect_sorted_rows(
        scores, "metric", "trend", "chart_points", "channel"
    ) == [
        ("a", 4.5, 3, "ops"),
        ("b", None, 4, "default"),
        ("c", 3.0, 5, "default"),
        ("d", None, 5, "default"),
    ]


def test_gaps_are_detected_from_first_value_through_last_closed_bucket(spark):
    series_df = points(spark, series_rows([None, 1, None, None, 1, 1]))
    assert collect_sorted_rows(
        series.gaps(series_df, START + 2 * HOUR + 7 * MINUTE)
    ) == [
        ("m", START + 2 * QUARTER_HOUR, START + HOUR, 2, False),
        ("m", START + 6 * QUARTER_HOUR, START + 2 * HOUR, 2, True),
    ]


def test_lag_correlations_of_alternating_series(spark):
    series_df = points(spark, series_rows([1, 5, 1, None, 1, 5, 1, 5], step=HOUR))
    assert collect_sorted_rows(
        series.lag_correlations(series_df, [1, 2, 6]), "pairs", "correlation"
    ) == [
        (2, None),
        (4, approx(1)),
        (5, approx(-1)),
    ]
