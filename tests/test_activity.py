import pytest
from pyspark.sql.functions import lit

from kpiwatch.clock import TimeRange
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.operators import activity, monitoring, shares
from kpiwatch.operators.layout import TASK_ROWS_SETTING
from kpiwatch.queries import reports, reports_sql
from tests.helpers import (
    assert_tables_equal,
    at,
    collect_sorted_rows,
    run_sql,
    setting,
    write_logs,
)
from tests.small_logs import CLOCK, JAN_7, JAN_8, JAN_9

WEEK = TimeRange.complete_days(CLOCK, 7)


def test_daily_metrics_cover_complete_days_only(spark, logs):
    feed = activity.feed_daily(logs.read(spark, FEED, WEEK))
    messages = activity.message_daily(logs.read(spark, MESSAGES, WEEK))
    assert collect_sorted_rows(feed) == [(JAN_8, 2, 1, 2, 0.5), (JAN_9, 2, 1, 3, 0.33)]
    assert collect_sorted_rows(messages) == [
        (JAN_7, 1, 1),
        (JAN_8, 2, 2),
        (JAN_9, 2, 3),
    ]


def test_day_over_day_change_is_null_after_missing_day(spark, logs):
    changes = activity.day_over_day(
        activity.feed_daily(logs.read(spark, FEED)), {"v": "views"}
    )
    by_day = [
        change for _, change in collect_sorted_rows(changes, "event_date", "change_pct")
    ]
    assert by_day == [None, None, 50.0, -33.33]


def test_feed_buckets_exclude_open_bucket(spark, logs):
    buckets = activity.feed_buckets(
        logs.read(spark, FEED, TimeRange.lookback(CLOCK, 21))
    )
    assert collect_sorted_rows(buckets.drop("date")) == [
        (at("2024-01-02 23:45"), "23:45", 1, 1, 0, 1, 0, 0.0),
        (at("2024-01-08 10:00"), "10:00", 1, 1, 1, 2, 0, 1.0),
        (at("2024-01-08 10:15"), "10:15", 1, 1, 0, 0, 1, 0.0),
        (at("2024-01-09 10:00"), "10:00", 2, 3, 0, 1, 2, 0.0),
        (at("2024-01-09 10:15"), "10:15", 1, 0, 1, 0, 1, None),
        (at("2024-01-10 10:45"), "10:45", 1, 1, 0, 1, 0, 0.0),
    ]


def test_anonymous_views_count_by_day_but_not_by_bucket(spark, tmp_path):
    feed = write_logs(tmp_path, [(at("2024-01-09 10:00"), None, "view")]).read(
        spark, FEED
    )
    assert collect_sorted_rows(activity.feed_daily(feed), "dau", "views") == [(0, 1)]
    assert collect_sorted_rows(activity.feed_buckets(feed), "feed_users", "views") == [
        (0, 0)
    ]


def test_gaps_are_zero_filled_through_last_closed_bucket(spark, tmp_path):
    events = write_logs(tmp_path, [(at("2024-01-10 10:20"), 1, "view")]).events(spark)
    buckets = monitoring.fill_gaps(
        monitoring.aggregate_service_buckets(events), lit(CLOCK)
    )
    series = monitoring.unpivot_to_series(buckets)
    assert collect_sorted_rows(
        series.where("metric = 'views'"), "ts", "value", "filled"
    ) == [
        (at("2024-01-10 10:15"), 1.0, False),
        (at("2024-01-10 10:30"), 0.0, True),
        (at("2024-01-10 10:45"), 0.0, True),
    ]
    assert collect_sorted_rows(series.where("metric = 'ctr' AND filled"), "value") == [
        (None,),
        (None,),
    ]


def test_ctr_decomposition_attributes_segment_shift_to_mix_effect(spark, tmp_path):
    def make_feed_rows(day, os, views, likes):
        actions = ["view"] * views + ["like"] * likes
        return [(at(f"{day} 10:00"), 1, action, os, None) for action in actions]

    rows = make_feed_rows(JAN_7, "iOS", 4, 2) + make_feed_rows(JAN_7, "Android", 4, 0)
    rows += make_feed_rows(JAN_8, "iOS", 6, 3) + make_feed_rows(JAN_8, "Android", 2, 0)
    rows += make_feed_rows(JAN_9, "iOS", 6, 3) + make_feed_rows(JAN_9, "Android", 2, 1)
    assert collect_sorted_rows(
        activity.decompose_ctr_change(write_logs(tmp_path, rows).read(spark, FEED))
    ) == [
        (JAN_7, 0.25, None, None, None),
        (JAN_8, 0.375, 0.25, 0.125, 0.0),
        (JAN_9, 0.5, 0.375, 0.0, 0.125),
    ]


def test_segment_join_keeps_only_dates_in_both_logs(spark, logs):
    segment_dfs = [
        activity.segments(logs.read(spark, service, WEEK))
        for service in (FEED, MESSAGES)
    ]
    pair_counts = (
        activity.join_service_segments(*segment_dfs).groupBy("event_date").count()
    )
    assert collect_sorted_rows(pair_counts) == [(JAN_8, 2), (JAN_9, 6)]


@pytest.mark.parametrize(
    ("measure", "paired", "expected"),
    [
        ("actions", False, [3 / 5, 4 / 7]),
        ("actions", True, [3 / 7, 8 / 17]),
        ("dau", False, [1 / 2, 3 / 5]),
        ("dau", True, [1 / 3, 1 / 2]),
    ],
)
def test_feed_share(spark, logs, measure, paired, expected):
    segments = activity.segments(logs.events(spark, WEEK), "service")
    feed = shares.shares(segments, measure, paired=paired).where("service = 'feed'")
    assert collect_sorted_rows(feed, "event_date", "share") == list(
        zip([JAN_8, JAN_9], expected)
    )


def test_shares_are_null_on_day_without_known_segments(spark, tmp_path):
    event_time = at("2024-01-09 10:00")
    logs = write_logs(
        tmp_path,
        [(event_time, 1, "view", "Web", "ads")],
        [(event_time, 1, None, "ads")],
    )
    layers = shares.shares(
        activity.segments(logs.events(spark), "service"), "actions", "os"
    )
    assert (
        collect_sorted_rows(layers, "amount", "share", "y_low", "y_high")
        == [(0, None, None, None)] * 4
    )


def test_share_chart_rejects_missing_label():
    with pytest.raises(ValueError, match="4 layers but 3 labels"):
        shares.ShareChart("by_os", "actions", "os", ("a", "b", "c"))


def test_stacked_series_matches_sql_above_task_row_limit(spark, odd_dir):
    with setting(spark, TASK_ROWS_SETTING, 5):
        layers = reports.stacked_series(spark, odd_dir).toArrow()
    assert_tables_equal(layers, run_sql(reports_sql.ACTIONS_BY_CITY_SERIES, odd_dir))
