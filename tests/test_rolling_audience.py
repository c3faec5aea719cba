"""Tests for rolling active user counts computed from a stream's bitmaps."""

import random
from datetime import date

import pytest

from kpiwatch.clock import DAY, start_of_day
from kpiwatch.streaming.figures import DailyKpiStream
from tests.helpers import physical_plan, collect_sorted_rows, write_logs
from tests.small_logs import view

DAYS = [date(2024, 1, 25) + n * DAY for n in (0, 1, 2, 4, 5, 7, 8, 9, 20)]
# IDs on both sides of 64-bit bitmap word boundaries, and at the int64 limits.
USERS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 10**12, 2**63 - 1]


@pytest.fixture(scope="module")
def played(spark, tmp_path_factory):
    """Process two batches of random visits and return the job and the user IDs by day."""
    base_dir = tmp_path_factory.mktemp("rolling")
    rng = random.Random(5)
    users_by_day = {}
    for _ in range(2):
        visits = [(rng.choice(DAYS), rng.choice(USERS)) for _ in range(30)]
        logs = write_logs(
            base_dir, [view(start_of_day(day), user_id) for day, user_id in visits]
        )
        job = DailyKpiStream(spark, logs, str(base_dir / "job"))
        job.catch_up()
        for day, user_id in visits:
            if user_id is not None:
                users_by_day.setdefault(day, set()).add(user_id)
    return job, users_by_day


def expected_audience_counts(users_by_day, window_days):
    def users_on(day, lag):
        return users_by_day.get(day - lag * DAY, set())

    def users_in_window(day):
        return set().union(*(users_on(day, lag) for lag in range(window_days)))

    return [
        (
            d,
            len(users_on(d, 0)),
            len(users_on(d, 0) & users_on(d, 1)),
            len(users_in_window(d)),
        )
        for d in sorted(users_by_day)
    ]


@pytest.mark.parametrize("days", [1, 2, 7, 28])
def test_rolling_audience_matches_set_based_reference(played, days):
    job, users_by_day = played
    assert collect_sorted_rows(job.rolling_audience(days)) == expected_audience_counts(
        users_by_day, days
    )


def test_rolling_audience_prunes_files_by_date_and_shuffles_bitmaps_once(played):
    (job, users_by_day), start_date, end_date = played, DAYS[4], DAYS[5]
    audience_df = job.rolling_audience(3, start_date, end_date)
    assert collect_sorted_rows(audience_df) == [
        row
        for row in expected_audience_counts(users_by_day, 3)
        if start_date <= row[0] <= end_date
    ]
    scanned_days = [
        day
        for day in DAYS
        if any(str(day) in file for file in audience_df.inputFiles())
    ]
    assert scanned_days == DAYS[3:6]
    assert physical_plan(job.rolling_audience()).count("hashpartitioning(word") == 1


def test_rolling_audience_is_empty_without_data_and_rejects_zero_days(
    spark, logs, tmp_path
):
    job = DailyKpiStream(spark, logs, str(tmp_path / "job"))
    assert job.rolling_audience().isEmpty()
    with pytest.raises(ValueError, match="at least one day"):
        job.rolling_audience(0)
