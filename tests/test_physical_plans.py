"""Check the physical plan properties that determine whether a query scales."""

import re

import pytest

from kpiwatch.operators.detector import judge
from kpiwatch.queries import audience, diagnostics, learning, monitor, reports, series
from kpiwatch.queries.dataset import Dataset
from kpiwatch.runtime import broadcast_if_small
from tests.helpers import physical_plan, setting


def steps(df, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        reports.feed_daily,
        reports.combined_segments,
        reports.segment_pivot,
        monitor.feed_buckets,
        monitor.monitor,
        monitor.segment_monitor,
        audience.retention_by_source,
    ],
)
def test_time_filters_are_pushed_down_and_execution_stays_in_jvm(
    spark, data_dir, query
):
    plan = physical_plan(query(spark, data_dir))
    pushed_filters = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThan\(time", plan
    )
    assert len(pushed_filters) == plan.count("ReadSchema") > 0
    assert "ingested_at" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_action_shares_do_not_shuffle_by_user_id(spark, data_dir):
    plan = physical_plan(reports.action_share_by_os(spark, data_dir))
    assert not re.search(r"hashpartitioning\([^)]*user_id", plan)


def test_detector_uses_a_single_shuffle(spark, data_dir):
    assert (
        steps(judge(Dataset(spark, data_dir).table("metric_points")), "Exchange") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        series.latest_score,
        series.iqr_fences,
        series.forecast_chart,
        series.alert_episodes,
        series.alert_cooldown,
        series.detector_backtest,
        series.series_gaps,
        diagnostics.season_length_check,
        diagnostics.median_polish_profile,
        diagnostics.level_shifts,
        learning.smoothed_forecast,
        learning.learned_forecast,
    ],
)
def test_series_are_scanned_once_and_shuffled_once(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert (steps(result_df, "Scan"), steps(result_df, "Exchange")) == (1, 1)


def test_top_daily_users_applies_window_group_limit_before_shuffle(spark, data_dir):
    result_df = audience.top_daily_users(spark, data_dir)
    assert re.search(r"row_number\(\), 11, Partial", physical_plan(result_df))
    assert steps(result_df, "Scan") == 1


def test_join_side_is_broadcast_only_within_size_limit(spark):
    def build_join(limit_bytes):
        return spark.range(10).join(
            broadcast_if_small(spark.range(1000), limit_bytes), "id"
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert [
            steps(build_join(limit), "BroadcastExchange") for limit in (100, 100_000)
        ] == [0, 1]
