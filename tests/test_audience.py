from datetime import date, timedelta
from itertools import accumulate

import pytest

from kpiwatch.clock import DAY, MINUTE
from kpiwatch.domain import FEED
from kpiwatch.operators import audience
from kpiwatch.operators.sessions import aggregate_daily_sessions
from tests.helpers import at, collect_sorted_rows, write_logs
from tests.small_logs import JAN_9, message, view

NEW_YEAR = at("2024-01-01 12:00")


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def events(spark, tmp_path):
    """User 1 has views on Jan 1, 2 and 9 and a message on Jan 2; user 2 has messages on Jan 1 and 8."""
    feed = [view(NEW_YEAR + days * DAY, 1) for days in (0, 0, 1, 8)] + [
        view(NEW_YEAR, None)
    ]
    messages = [
        message(NEW_YEAR + days * DAY, user) for days, user in [(1, 1), (0, 2), (7, 2)]
    ]
    return write_logs(tmp_path, feed, messages).events(spark)


def test_user_of_both_services_counts_once(events):
    assert collect_sorted_rows(audience.compute_overlap(events))[:2] == [
        (january(1), 1, 1, 0, 2),
        (january(2), 0, 0, 1, 1),
    ]


def test_wau_window_includes_exactly_six_preceding_days(events):
    for window_days, expected_users in [(7, 2), (6, 1)]:
        messages = audience.count_rolling_active_users(events, window_days).where(
            "scope = 'messages'"
        )
        assert collect_sorted_rows(messages, "event_date", "dau", "wau")[-1] == (
            january(8),
            1,
            expected_users,
        )


def test_growth_accounting_reconciles_with_dau(events):
    growth = audience.growth(events, january(9))
    daily_rows = collect_sorted_rows(
        growth, "event_date", "dau", "new", "retained", "returned", "lost"
    )
    assert daily_rows == [
        (january(1), 2, 2, 0, 0, 0),
        (january(2), 1, 0, 1, 0, 1),
        (january(3), 0, 0, 0, 0, 1),
        (january(8), 1, 0, 0, 1, 0),
        (january(9), 1, 0, 0, 1, 1),
    ]
    net_changes = [new + returned - lost for _, _, new, _, returned, lost in daily_rows]
    assert list(accumulate(net_changes)) == [row[1] for row in daily_rows]


def test_session_ends_after_exactly_30_idle_minutes_but_not_at_midnight(
    spark, tmp_path
):
    session_start = at("2024-01-01 23:50")
    session_end = session_start + 30 * MINUTE - timedelta(microseconds=1)
    feed = [
        view(session_start, 1),
        view(session_end + 30 * MINUTE, 1),
        view(session_start, 2),
        view(session_start, 2),
    ]
    events = write_logs(
        tmp_path, [*feed, view(session_start, None)], [message(session_end, 1)]
    ).events(spark)
    half_duration = pytest.approx(1799.999999 / 2, abs=1e-9)
    assert collect_sorted_rows(aggregate_daily_sessions(events)) == [
        (january(1), 2, 2, 4, 1, half_duration, half_duration),
        (january(2), 1, 1, 1, 0, 0.0, 0.0),
    ]


def test_retention_counts_each_user_once_per_day(events):
    by_day = collect_sorted_rows(audience.retention(events), "day_number", "retention")
    assert by_day == [(0, 1.0), (1, 0.5), (7, 0.5), (8, 0.5)]


def test_tied_top_users_are_ordered_by_id(spark, logs):
    top_users = collect_sorted_rows(
        audience.get_top_users(logs.read(spark, FEED), count=1)
    )
    assert (JAN_9, 1, 1, 2, 0.5, 1.0) in top_users
    assert (january(10), 1, 3, 2, 1.0, None) in top_users
