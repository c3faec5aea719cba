"""Streaming tests for late data, clock skew, and crashes between a batch's write and commit."""

import itertools
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from kpiwatch.domain import FEED
from kpiwatch.folders import Folder
from kpiwatch.operators.activity import feed_daily
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.operators.layout import TASK_ROWS_SETTING
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sources.formats import write_files
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXPORT_LINES, METRIC_POINTS
from kpiwatch.streaming.closed_buckets import MessageBucketStream
from kpiwatch.streaming.exports import ExportStream
from kpiwatch.streaming.figures import (
    DailyKpiStream,
    FeedBucketStream,
    ServiceShareStream,
)
from kpiwatch.streaming.monitor import MonitorStream
from kpiwatch.streaming.scores import SeriesScoreStream
from tests import odd_tables
from tests.helpers import (
    add_file,
    at,
    collect_sorted_rows,
    series_rows,
    setting,
    stop,
    tables_left,
    write_logs,
)
from tests.small_logs import JAN_9, LAST_BUCKET, logs_with_spike, message, view

TEN_AM = at("2024-01-09 10:00")
NEXT_YEAR = TEN_AM + 366 * DAY


def crash_and_recover(job):
    """Fail after a batch is written but before Spark commits it, then restart to replay it."""
    original_store = job.store
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", lambda *args: stop(original_store(*args)))
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up()
    job.catch_up()


def test_replayed_batch_does_not_double_count_users(spark, tmp_path):
    logs = write_logs(tmp_path, [view(TEN_AM, 1), view(TEN_AM, None)])
    job = DailyKpiStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    write_logs(tmp_path, [view(TEN_AM, 1), view(TEN_AM + HOUR, 2)])
    crash_and_recover(job)
    write_logs(tmp_path, [view(TEN_AM, 2)])
    job.catch_up()
    assert collect_sorted_rows(job.read(), "event_date", "dau", "views") == [
        (JAN_9, 2, 5)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_single_run_reads_text_files_in_multiple_batches(
    spark, logs, tmp_path, file_format
):
    feed_df = logs.read(spark, FEED)
    source = Source(str(tmp_path / "files"), file_format, {"maxFilesPerTrigger": "1"})
    write_files(feed_df.repartition(3), source.location, file_format)
    job = DailyKpiStream(spark, replace(logs, feed=source), str(tmp_path / "job"))
    job.catch_up()
    assert job.table.snapshot().last_batch == 2
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(feed_daily(feed_df))


def test_cross_service_user_is_matched_across_batches(spark, tmp_path):
    logs = write_logs(tmp_path, [view(TEN_AM, 1), view(TEN_AM, 2)])
    job = ServiceShareStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    write_logs(
        tmp_path,
        [view(TEN_AM, 1)],
        [message(TEN_AM + 59 * MINUTE, 1), message(TEN_AM, 3)],
    )
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [(TEN_AM, 3, 2, 0.6, 1)]


def test_arbitrarily_late_rows_are_counted_without_state_store(spark, tmp_path):
    old_ts = TEN_AM - 400 * DAY
    logs = write_logs(
        tmp_path, [view(old_ts, 1), view(TEN_AM, 1), view(NEXT_YEAR, 1, TEN_AM)]
    )
    job = FeedBucketStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    write_logs(
        tmp_path, [view(TEN_AM, 2), view(old_ts, 1, TEN_AM), view(old_ts, 4, TEN_AM)]
    )
    with tables_left(spark) as remaining_tables:
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert collect_sorted_rows(job.read(), "ts", "feed_users", "views") == [
        (old_ts, 2, 3),
        (TEN_AM, 2, 2),
        (NEXT_YEAR, 1, 1),
    ]
    assert not query.lastProgress.stateOperators and not remaining_tables


def test_crash_before_table_commit_does_not_lose_users(spark, tmp_path, monkeypatch):
    job = DailyKpiStream(
        spark, write_logs(tmp_path, [view(TEN_AM, 1)]), str(tmp_path / "job")
    )
    job.catch_up()
    write_logs(tmp_path, [view(TEN_AM, 1), view(TEN_AM, 2)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Folder, "publish_text", stop)
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.read(), "dau", "views") == [(2, 3)]


def test_bucket_is_written_once_at_its_deadline(spark, tmp_path):
    deadline = TEN_AM + 25 * MINUTE
    tick = odd_tables.TICK
    initial_rows = [
        message(TEN_AM, 1),
        message(NEXT_YEAR, 9, TEN_AM),
        message(TEN_AM + QUARTER_HOUR, 5),
    ]
    logs = write_logs(tmp_path, messages=initial_rows)
    job = MessageBucketStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    write_logs(
        tmp_path,
        messages=[message(TEN_AM, user_id, deadline - tick) for user_id in (1, 2)],
    )
    job.catch_up()
    assert job.read().isEmpty()

    write_logs(tmp_path, messages=[message(None, 3, deadline)])
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [(TEN_AM, 2, 3, 0)]

    write_logs(tmp_path, messages=[message(TEN_AM, 4, deadline)])
    crash_and_recover(job)
    assert collect_sorted_rows(job.read()) == [(TEN_AM, 2, 3, 0)]
    assert collect_sorted_rows(job.late_rows.read(), "time", "user_id") == [(TEN_AM, 4)]


def test_monitor_waits_for_both_logs_and_alerts_once(spark, tmp_path, destination):
    feed_rows, message_rows = logs_with_spike()
    check_time = LAST_BUCKET + QUARTER_HOUR
    logs = write_logs(
        tmp_path, [*feed_rows, view(LAST_BUCKET, 1, arrival=check_time)], message_rows
    )
    job = MonitorStream(
        spark, logs, str(tmp_path / "job"), destination, first_check=check_time
    )
    job.catch_up()
    assert job.read().isEmpty()

    write_logs(tmp_path, messages=[message(check_time, 1)])
    crash_and_recover(job)
    assert job.read().count() == 9

    job.follow([check_time + QUARTER_HOUR + job.wait])
    views_df = job.read().where("metric = 'views'")
    assert collect_sorted_rows(views_df, "checked_at", "ts", "value", "score") == [
        (check_time, LAST_BUCKET, 52.0, 2),
        (check_time + QUARTER_HOUR, LAST_BUCKET, 53.0, 2),
    ]
    outbox_df = destination.outbox(spark).read()
    assert collect_sorted_rows(outbox_df.where("subject = 'views'"), "ts", "value") == [
        (LAST_BUCKET, 52.0)
    ]
    assert destination.charts(spark).read().count() == outbox_df.count() * 288 * 10
    assert destination.manifest(spark).read().count() == outbox_df.count() * 3


def test_running_monitor_alerts_on_feed_while_messages_source_is_idle(
    spark, tmp_path, destination
):
    feed_rows, message_rows = logs_with_spike()
    check_time = LAST_BUCKET + QUARTER_HOUR
    logs = write_logs(
        tmp_path,
        feed_rows,
        [row for row in message_rows if row[0] < check_time - 3 * HOUR],
    )
    job = MonitorStream(
        spark, logs, str(tmp_path / "job"), destination, check_time, wait=5 * MINUTE
    )

    def fake_clock():
        yield check_time + 4 * MINUTE
        assert job.read().isEmpty()
        yield check_time + 5 * MINUTE

    job.follow(fake_clock())
    assert job.read().count() == 9
    assert collect_sorted_rows(destination.outbox(spark).read(), "subject") == [
        ("actions_ios",),
        ("views",),
    ]


def test_running_monitor_alerts_on_a_total_outage(spark, tmp_path, destination):
    logs = write_logs(tmp_path, *logs_with_spike())
    check_time = LAST_BUCKET + 2 * QUARTER_HOUR
    job_dir = str(tmp_path / "job")
    job = MonitorStream(
        spark, logs, job_dir, destination, check_time, check_time, fill_gaps=True
    )
    job.follow(check_time + step * 2 * MINUTE for step in itertools.count())
    user_alerts_df = destination.outbox(spark).read().where("subject LIKE '%users'")
    assert (
        collect_sorted_rows(user_alerts_df, "ts", "value")
        == [(check_time - QUARTER_HOUR, 0.0)] * 2
    )


def test_restarted_monitor_delivers_original_check_results(
    spark, tmp_path, destination, monkeypatch
):
    logs = write_logs(tmp_path, *logs_with_spike())
    check_time = LAST_BUCKET + QUARTER_HOUR
    job = MonitorStream(spark, logs, str(tmp_path / "job"), destination, check_time)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Destination, "post", stop)
        job.follow([check_time + job.wait])
    write_logs(tmp_path, [view(LAST_BUCKET, 1)])
    job.follow([check_time + QUARTER_HOUR + job.wait])
    assert collect_sorted_rows(job.read().where("metric = 'views'"), "value") == [
        (52.0,),
        (53.0,),
    ]
    assert collect_sorted_rows(destination.outbox(spark).read(), "value") == [
        (51.0,),
        (52.0,),
    ]


def test_series_stream_expires_old_points_and_accepts_late_points(spark, tmp_path):
    rows = series_rows([5] * 19 + [50], step=6 * HOUR)
    input_dir = tmp_path / "points"
    add_file(input_dir, [*rows[:10], *series_rows([1], "m\0untouched")], METRIC_POINTS)
    job = SeriesScoreStream(
        spark,
        Source(str(input_dir)),
        str(tmp_path / "job"),
        DetectorSettings(period=4),
        days=3,
    )
    job.catch_up()
    add_file(input_dir, rows[-1:] * 3, METRIC_POINTS)
    crash_and_recover(job)
    assert collect_sorted_rows(job.read(), "metric", "points") == [
        ("m", 7),
        ("m\0untouched", 1),
    ]

    add_file(input_dir, rows, METRIC_POINTS)
    job.catch_up()
    assert collect_sorted_rows(job.read().where("metric = 'm'")) == [(*rows[-1], 16, 2)]
    assert collect_sorted_rows(job.kept_points().where("metric = 'm'")) == rows[4:]


def test_stream_splits_long_series_without_leaking_temp_tables(spark, tmp_path):
    rows = series_rows([5] * 299 + [50])
    input_dir = tmp_path / "points"
    add_file(input_dir, rows, METRIC_POINTS)
    job = SeriesScoreStream(spark, Source(str(input_dir)), str(tmp_path / "job"))
    with setting(spark, TASK_ROWS_SETTING, 100), tables_left(spark) as remaining_tables:
        job.catch_up()
    assert (collect_sorted_rows(job.read()), remaining_tables) == (
        [(*rows[-1], 300, 2)],
        [],
    )


def test_export_line_counts_are_correct_after_crash_recovery(spark, tmp_path):
    lines = odd_tables.EXPORT_LINES
    input_dir = tmp_path / "lines"
    add_file(input_dir, lines[3:], EXPORT_LINES)
    job = ExportStream(spark, Source(str(input_dir)), str(tmp_path / "job"))
    crash_and_recover(job)
    add_file(input_dir, lines[:3], EXPORT_LINES)
    job.catch_up()
    assert job.read().groupBy().sum("line_count").first()[0] == len(lines)
    assert collect_sorted_rows(job.read().where("status = 'ok'"), "first_line_id") == [
        (0,),
        (1,),
    ]
    assert job.tables.accepted[FEED].read().count() == 5
    assert job.tables.quarantine.read().count() == len(lines) - 9
