"""Local dates and times in the business time zone, across daylight saving time (DST) transitions."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import lit

from kpiwatch.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    TimeRange,
    to_local_date,
    start_of_day,
    get_timezone,
)
from kpiwatch.folders import Folder
from kpiwatch.functions import timegrid
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.plans.report import run_daily_report
from kpiwatch.plans.user_store import UserActivityStore
from kpiwatch.sinks.revisions import SettingsChanged
from kpiwatch.streaming.figures import DailyKpiStream
from kpiwatch.streaming.monitor import MonitorStream
from tests.helpers import assert_tables_equal, at, collect_sorted_rows, write_logs
from tests.odd_tables import TICK
from tests.small_logs import CLOCK, message, view

NEW_YORK = "America/New_York"


@pytest.mark.parametrize(
    ("zone", "day", "quarters"),
    [
        (NEW_YORK, date(2025, 3, 9), 92),
        (NEW_YORK, date(2024, 11, 3), 100),
        ("America/Havana", date(2025, 3, 9), 92),
        ("America/Havana", date(2024, 11, 3), 100),
        ("Australia/Lord_Howe", date(2024, 10, 6), 94),
        ("Asia/Kathmandu", date(2025, 3, 9), 96),
        ("UTC", date(2025, 3, 9), 96),
    ],
)
def test_python_and_spark_day_boundaries_match_even_if_midnight_is_skipped_or_repeated(
    spark, zone, day, quarters
):
    day_range = TimeRange.complete_days(start_of_day(day + DAY, zone), 1, zone)
    assert (day_range.end - day_range.start, to_local_date(day_range.start, zone)) == (
        quarters * QUARTER_HOUR,
        day,
    )
    boundaries = (
        day_range.start - TICK,
        day_range.start,
        day_range.end - TICK,
        day_range.end,
    )
    columns = [timegrid.local_date(lit(ts), zone) for ts in boundaries]
    columns += [
        timegrid.midnight(lit(day), zone),
        timegrid.quarters_in_day(lit(day), zone),
    ]
    actual = collect_sorted_rows(spark.range(1).select(*columns))
    assert actual == [(day - DAY, day, day, day + DAY, day_range.start, quarters)]


def test_report_covers_all_25_hours_of_previous_local_day(spark, tmp_path, destination):
    start = at("2024-11-03 04:00")
    end = at("2024-11-04 05:00")
    events = list(enumerate([start - TICK, start, start + 2 * HOUR, end - TICK, end]))
    logs = write_logs(
        tmp_path,
        *(
            [make_row(ts, user_id) for user_id, ts in events]
            for make_row in (view, message)
        ),
    )
    for run_time in (at("2024-11-04 16:00"), at("2024-11-05 04:59")):
        run_daily_report(spark, run_time, logs, destination, zone=NEW_YORK)

    outbox_df = destination.outbox(spark).read().where("subject = 'feed'")
    ((run_id, ts, text),) = collect_sorted_rows(outbox_df, "run_id", "ts", "text")
    assert (run_id, ts) == ("report-20241104", start) and "2024-11-03\nDAU: 3" in text
    charts_df = destination.charts(spark).read()
    assert collect_sorted_rows(charts_df.where("chart = 'feed_dau'"), "x", "y") == [
        (start - DAY, 1),
        (start, 3),
    ]
    assert set(collect_sorted_rows(charts_df, "x")) == {(start - DAY,), (start,)}


def test_daily_peak_after_dst_change_is_anomalous_in_utc_but_not_local_time(
    spark, tmp_path, destination
):
    """Traffic peaks daily at 09:00 New York time, which shifts by one hour in UTC on 9 March."""
    peak_ts = at("2025-03-09 13:00")
    buckets = [peak_ts - n * QUARTER_HOUR for n in range(5 * 96)]
    peak_buckets = [
        ts
        for ts in buckets
        if f"{ts.astimezone(get_timezone(NEW_YORK)):%H:%M}" == "09:00"
    ]
    baseline_rows = [
        view(ts, user_id)
        for n, ts in enumerate(buckets)
        for user_id in range(1 + (n + 3) % 7)
    ]
    logs = write_logs(
        tmp_path, baseline_rows + [view(ts, 1) for ts in peak_buckets] * 40
    )
    run_time = peak_ts + QUARTER_HOUR
    columns = ("metric", "ts", "expected", "score")

    utc_stream = MonitorStream(
        spark, logs, str(tmp_path / "utc"), destination, run_time
    )
    local_stream = MonitorStream(
        spark, logs, str(tmp_path / "local"), destination, run_time, zone=NEW_YORK
    )
    for stream, expected_score in ((utc_stream, 2), (local_stream, 0)):
        stream.follow([run_time + stream.wait])
        assert collect_sorted_rows(
            stream.read().where("metric = 'views'"), "score"
        ) == [(expected_score,)]
    assert collect_sorted_rows(
        destination.revisions(spark), "revision", "is_current"
    ) == [(1, True)]
    batch_df = run_monitor(spark, run_time, logs, destination, zone=NEW_YORK)
    assert_tables_equal(
        batch_df.select(*columns).toArrow(),
        local_stream.read().select(*columns).toArrow(),
    )


@pytest.mark.parametrize("job", [run_daily_report, run_monitor])
@pytest.mark.parametrize("zone", ["Mars/Olympus", "America", ""])
def test_unknown_timezone_is_rejected_before_any_write(
    spark, logs, destination, job, zone
):
    with pytest.raises(ValueError, match=f"unknown time zone '{zone}'"):
        job(spark, CLOCK, logs, destination, zone=zone)
    assert not Folder(spark, destination.folder).exists()


def test_stream_and_store_group_25_hour_day_under_one_date(spark, tmp_path):
    start = at("2024-11-03 04:00")
    end = at("2024-11-04 05:00")
    visits = [(start - TICK, 1), (start, 1), (end - TICK, 1), (end - TICK, 2), (end, 2)]
    logs = write_logs(tmp_path, [view(*visit) for visit in visits])
    expected = [(date(2024, 11, day), dau) for day, dau in ((2, 1), (3, 2), (4, 1))]

    stream = DailyKpiStream(spark, logs, str(tmp_path / "job"), NEW_YORK)
    stream.catch_up()
    assert collect_sorted_rows(stream.read(), "event_date", "dau") == expected
    table_name = f"users_{uuid.uuid4().hex}"
    store = UserActivityStore(spark, table_name, str(tmp_path / "store"), 2, NEW_YORK)
    store.apply(logs.events(spark), 1)
    assert (
        collect_sorted_rows(store.daily_audiences(), "event_date", "feed_users")
        == expected
    )


@pytest.mark.parametrize("kind", ["days", "monitor", "users"])
def test_persisted_state_rejects_timezone_change(
    spark, logs, destination, tmp_path, kind
):
    state_dir = str(tmp_path / "state")
    table_name = f"users_{uuid.uuid4().hex}"
    open_state = {
        "days": lambda zone: DailyKpiStream(spark, logs, state_dir, zone),
        "monitor": lambda zone: MonitorStream(
            spark, logs, state_dir, destination, CLOCK, zone=zone
        ),
        "users": lambda zone: UserActivityStore(
            spark, table_name, state_dir, zone=zone
        ),
    }[kind]
    with pytest.raises(ValueError, match="unknown time zone"):
        open_state("Mars/Olympus")
    open_state(NEW_YORK)
    with pytest.raises(
        SettingsChanged, match="begun with zone America/New_York, not UTC"
    ):
        open_state("UTC")
    open_state(NEW_YORK)
