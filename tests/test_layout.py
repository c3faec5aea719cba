"""Splitting a series across multiple tasks gives the same results as processing it in one task."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from kpiwatch.clock import DAY, QUARTER_HOUR, TimeRange
from kpiwatch.models import smoothing
from kpiwatch.models.forecast import learned_forecast
from kpiwatch.operators import alerts, detector, robust
from kpiwatch.operators.arrays import per_group
from kpiwatch.operators.backtest import backtest, condense_history
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.operators.layout import (
    TASK_ROWS_SETTING,
    MultiTaskLayout,
    SingleTaskLayout,
    each_series,
)
from kpiwatch.operators.shifts import level_shifts
from kpiwatch.queries import diagnostics, learning, series
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset
from kpiwatch.runtime import shared_folder
from kpiwatch.sources.schemas import METRIC_POINTS
from tests.helpers import (
    assert_tables_equal,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    series_rows,
    setting,
    tables_left,
)

MAX_LINES = 450


@pytest.fixture
def points(spark, odd_dir):
    return Dataset(spark, odd_dir).points().distinct()


def test_oversized_series_are_deduplicated_and_split_only_if_still_too_long(spark):
    def add_layout_flags(df, layout):
        is_split = isinstance(layout, MultiTaskLayout)
        is_deduplicated = "Window" not in physical_plan(df)
        return df.withColumns({"thinned": lit(is_deduplicated), "split": lit(is_split)})

    short_rows = series_rows(range(20), "short")
    long_rows = series_rows(range(60), "long")
    df = make_dataframe(
        spark,
        short_rows * 2 + long_rows + series_rows([1, 2], "flooded") * 30,
        METRIC_POINTS,
    )
    with setting(spark, TASK_ROWS_SETTING, 50):
        counts_df = (
            each_series(df, add_layout_flags)
            .groupBy("metric", "thinned", "split")
            .count()
        )
    assert collect_sorted_rows(counts_df) == [
        ("flooded", True, False, 2),
        ("long", True, True, 60),
        ("short", False, False, 20),
    ]


def test_multi_task_layout_bounds_window_partition_size(spark, points):
    def add_running_count(df, window):
        return df.withColumn("so_far", count("*").over(window))

    with setting(spark, TASK_ROWS_SETTING, 100):
        counts_df = MultiTaskLayout().trailing(points, 10, add_running_count)
    assert counts_df.agg(F.max("so_far"), F.max("position")).first() == (110, 900)


@pytest.fixture(scope="module")
def long_series(spark):
    """Return 40,000 noisy 15-minute points with ties, a few spikes and a few nulls."""
    values = np.random.default_rng(1).standard_t(4, 40_000).round(3).tolist()
    values[100::9000] = [None] * 5
    rows = series_rows(values, start=DEFAULT_CLOCK - len(values) * QUARTER_HOUR)
    return make_dataframe(spark, rows, METRIC_POINTS)


def test_multi_task_detector_keeps_one_materialized_copy_of_points(spark, long_series):
    with setting(spark, TASK_ROWS_SETTING, 5000), tables_left(
        spark
    ) as remaining_tables:
        multi_task_df = detector.judge(long_series, layout=MultiTaskLayout())
    row_counts = sorted(
        spark.read.parquet(f"{shared_folder(spark)}/{name}").count()
        for name in remaining_tables
    )
    assert row_counts[0] < 100 and row_counts[1:] == [40_000]
    single_task_df = detector.judge(long_series)
    assert_tables_equal(
        multi_task_df.to(single_task_df.schema.toNullable()).toArrow(),
        single_task_df.toArrow(),
    )


def test_backtest_of_long_series_needs_only_condensed_history(spark, long_series):
    time_range = TimeRange.complete_days(DEFAULT_CLOCK, 1)
    settings = DetectorSettings(iqr_k=0.1, sigma_k=0.5)
    condensed_df = condense_history(
        detector.rolling_trend(long_series), time_range, MultiTaskLayout()
    )
    assert condensed_df.count() < 4000
    with setting(spark, TASK_ROWS_SETTING, 60):
        multi_task_result = backtest(
            long_series, time_range, settings, MultiTaskLayout()
        ).toArrow()
    assert_tables_equal(
        multi_task_result, backtest(long_series, time_range, settings).toArrow()
    )


def test_smoothing_respects_task_row_limit(spark, long_series, monkeypatch):
    def per_group_with_size_check(df, keys, compute, schema):
        assert df.groupBy(*keys).count().where("count > 3000").isEmpty()
        return per_group(df, keys, compute, schema)

    run_forecast = partial(
        smoothing.smoothed_forecast, long_series, level_rate=1e-4, season_rate=1e-3
    )
    monkeypatch.setattr(smoothing, "per_group", per_group_with_size_check)
    with setting(spark, TASK_ROWS_SETTING, 3000):
        assert_tables_equal(
            run_forecast(layout=MultiTaskLayout()).toArrow(), run_forecast().toArrow()
        )


def test_cooldown_suppresses_continuous_alerts_across_tasks(spark, long_series):
    apply_cooldown = partial(
        alerts.cooldown, long_series, 30 * DAY, DetectorSettings(sigma_k=0.01)
    )
    with setting(spark, TASK_ROWS_SETTING, 5000):
        multi_task_df = apply_cooldown(MultiTaskLayout())
    assert (
        "collect_list" not in physical_plan(multi_task_df)
        and multi_task_df.count() == 14
    )
    assert_tables_equal(multi_task_df.toArrow(), apply_cooldown().toArrow())


def test_level_shifts_cleans_up_intermediate_tables(spark, points):
    with tables_left(spark) as remaining_tables:
        level_shifts(points, layout=MultiTaskLayout())
    assert len(remaining_tables) == 1


@pytest.mark.parametrize(
    "operator",
    [
        detector.judge,
        partial(robust.median_polish, sweeps=1),
        partial(learned_forecast, cutoff=DEFAULT_CLOCK - DAY, min_training=9),
    ],
    ids=["judge", "median_polish", "learned_forecast"],
)
def test_operator_results_match_across_layouts(spark, points, operator):
    single_task_df = operator(points, layout=SingleTaskLayout())
    with setting(spark, TASK_ROWS_SETTING, 128):
        multi_task_df = operator(points, layout=MultiTaskLayout())
    assert_tables_equal(
        multi_task_df.to(single_task_df.schema.toNullable()).toArrow(),
        single_task_df.toArrow(),
    )


@pytest.mark.parametrize(
    "query",
    [
        series.rule_tuned_scores,
        series.alert_episodes,
        series.alert_cooldown,
        series.detector_backtest,
        diagnostics.incident_detection_delay,
        diagnostics.robust_sigma,
        diagnostics.level_shifts,
        learning.incident_classifier,
        learning.smoothed_forecast,
    ],
)
def test_query_results_are_unchanged_with_mixed_layouts(spark, odd_dir, query):
    with setting(spark, TASK_ROWS_SETTING, MAX_LINES):
        mixed_result = query(spark, odd_dir).toArrow()
    assert_tables_equal(mixed_result, query(spark, odd_dir).toArrow())
