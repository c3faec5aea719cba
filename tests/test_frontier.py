"""Tests that finalization waits for unread files, so file order and batch size don't affect results."""

import os
import random
import time
import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, TimeRange
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.operators.replay import replay_monitor
from kpiwatch.sources.formats import write_files
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import SOURCE_FILE_COLUMN, log_schema
from kpiwatch.streaming.closed_buckets import MessageBucketStream
from kpiwatch.streaming.frontier import ArrivalFrontier, Progress
from kpiwatch.streaming.monitor import MonitorStream
from tests.helpers import (
    add_file,
    assert_tables_equal,
    at,
    collect_sorted_rows,
    write_logs,
)
from tests.odd_tables import TICK
from tests.small_logs import LAST_BUCKET, logs_with_spike, message, view

TEN_AM = at("2024-01-09 10:00")
CHECK_TIME = LAST_BUCKET + QUARTER_HOUR


def backlog(log_dir, service, batches):
    """Write one file per batch and return a source that reads one per trigger, in reverse order."""
    for age_minutes, rows in enumerate(batches):
        mtime = time.time() - 60 * age_minutes
        file = add_file(log_dir / service, rows, log_schema(service, "ingested_at"))
        os.utime(file, (mtime, mtime))
    return Source(str(log_dir / service), options={"maxBytesPerTrigger": "1"})


def as_batch(spark, logs):
    df = logs.read(spark, MESSAGES, extra=["ingested_at", SOURCE_FILE_COLUMN])
    return df.withColumn("service", lit(MESSAGES))


def test_reversed_single_file_batches_close_same_buckets_without_data_loss(
    spark, tmp_path
):
    rng = random.Random(1)
    event_times = [TEN_AM + rng.randrange(180) * MINUTE for _ in range(400)]
    delays = [MINUTE] * 6 + [12 * MINUTE, 40 * MINUTE]
    rows = [
        message(t, rng.choice([None, *range(30)]), t + rng.choice(delays))
        for t in event_times
    ]
    rows = sorted(
        [*rows, message(TEN_AM + 366 * DAY, 1, TEN_AM)], key=lambda row: row[-1]
    )
    batches = [
        [message(None, 1, TEN_AM)],
        *(rows[n : n + 101] for n in range(0, 401, 101)),
        [],
    ]
    source = backlog(tmp_path / "a b%20c", MESSAGES, batches)
    job = MessageBucketStream(spark, Logs(source, source), str(tmp_path / "job"))
    job.catch_up()

    on_time_users, late_users = {}, []
    for event_time, user, _, _, ingested_at in rows:
        ts = event_time.replace(minute=event_time.minute // 15 * 15)
        (
            on_time_users.setdefault(ts, [])
            if ingested_at < ts + 25 * MINUTE
            else late_users
        ).append(user)
    closed_buckets = {
        ts: users
        for ts, users in on_time_users.items()
        if ts + 25 * MINUTE <= rows[-1][-1]
    }
    assert job.buckets.snapshot().last_batch == len(batches) - 1
    assert collect_sorted_rows(
        job.buckets.read(), "ts", "message_users", "messages_ios", "log_rows"
    ) == [
        (ts, len(set(users) - {None}), len(users) - users.count(None), len(users))
        for ts, users in sorted(closed_buckets.items())
    ]
    open_buckets = sorted(
        (ts, len(users))
        for ts, users in on_time_users.items()
        if ts not in closed_buckets
    )
    assert collect_sorted_rows(job.open_buckets(), "ts", "log_rows") == open_buckets
    assert job.late_rows.read().count() == len(late_users) > 0


def test_on_time_row_in_file_restored_after_bucket_closes_goes_to_late_rows(
    spark, tmp_path
):
    logs = write_logs(
        tmp_path, messages=[message(TEN_AM, 1), message(TEN_AM + HOUR, 1)]
    )
    job = MessageBucketStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    restored_file = add_file(
        tmp_path / MESSAGES, [message(TEN_AM, 2)], log_schema(MESSAGES, "ingested_at")
    )
    os.utime(restored_file, (TEN_AM.timestamp(), TEN_AM.timestamp()))
    job.catch_up()
    assert collect_sorted_rows(job.read(), "ts", "message_users") == [(TEN_AM, 1)]
    assert collect_sorted_rows(job.late_rows.read(), "time", "user_id") == [(TEN_AM, 2)]


@pytest.mark.parametrize("by_the_clock", [False, True])
def test_reversed_single_file_batches_match_replay_scores(
    spark, tmp_path, destination, by_the_clock
):
    """User 7's late row is read first, but an earlier row was ingested in time for the check."""
    last_check = CHECK_TIME + QUARTER_HOUR

    def make_source(service, history, make_row):
        latest_rows = [make_row(CHECK_TIME, user) for user in (1, 2, 8)]
        later_batch = [
            make_row(LAST_BUCKET, 7, CHECK_TIME),
            *latest_rows,
            make_row(CHECK_TIME, 9, last_check),
        ]
        return backlog(
            tmp_path, service, [[*history, make_row(LAST_BUCKET, 7)], later_batch]
        )

    logs = Logs(*map(make_source, SERVICES, logs_with_spike(), (view, message)))
    state_dir = str(tmp_path / "job")
    job = MonitorStream(
        spark,
        logs,
        state_dir,
        destination,
        CHECK_TIME,
        last_check,
        fill_gaps=by_the_clock,
    )
    if by_the_clock:
        job.follow([last_check + HOUR])
    else:
        job.catch_up()

    runs = spark.range(1).select(
        explode(lit([CHECK_TIME, last_check])).alias("started_at")
    )
    events = logs.events(spark, extra=["ingested_at"])
    events = events.withColumn("ingested_at", col("ingested_at") + TICK)
    replay_df = replay_monitor(events, runs)
    columns = ("checked_at", "metric", "ts", "value", "expected", "score")
    replay_df = replay_df.withColumnRenamed("started_at", "checked_at").select(*columns)
    assert_tables_equal(job.read().select(*columns).toArrow(), replay_df.toArrow())
    assert collect_sorted_rows(job.read().where("metric = 'feed_users'"), "value") == [
        (3.0,),
        (3.0,),
    ]


def test_single_query_runs_consecutive_checks_while_both_logs_are_idle(
    spark, tmp_path, destination
):
    logs = write_logs(tmp_path, *logs_with_spike())
    run_ids = set()
    job = MonitorStream(
        spark, logs, str(tmp_path / "job"), destination, CHECK_TIME, fill_gaps=True
    )

    def generate_clock_ticks():
        for check_count in range(1, 4):
            yield CHECK_TIME + (check_count - 1) * QUARTER_HOUR + job.wait
            assert job.read().count() == 9 * check_count
            run_ids.update(query.runId for query in spark.streams.active)

    job.follow(generate_clock_ticks())
    assert len(run_ids) == 1 and not spark.streams.active
    views = job.read().where("metric = 'views'")
    assert collect_sorted_rows(views, "filled", "value") == [
        (False, 52.0),
        (True, 0.0),
        (True, 0.0),
    ]


@pytest.mark.parametrize("kind", ["parquet", "csv", "table"])
def test_frontier_is_earliest_unread_arrival_and_persists_across_restarts(
    spark, tmp_path, kind
):
    messages = [message(TEN_AM + hours * HOUR, hours) for hours in range(4)]
    logs = write_logs(tmp_path, messages=messages)
    df = logs.read(spark, MESSAGES, extra=["ingested_at"])
    source_dir = str(tmp_path / "é files")
    for users in ((0, 3), (1,), (2,)):
        partition_path = f"{source_dir}/part={users[0]}"
        partition_df = df.where(col("user_id").isin(*users))
        write_files(partition_df, partition_path, "csv" if kind == "csv" else "parquet")
    source = Source(source_dir, kind)
    if kind == "table":
        source = Source(f"log_{uuid.uuid4().hex}", kind)
        spark.catalog.createTable(source.location, source_dir)
        spark.catalog.recoverPartitions(source.location)
    logs = replace(logs, messages=source)

    def restart_and_advance(*users):
        frontier = ArrivalFrontier(spark, logs, [MESSAGES], str(tmp_path / "files"))
        frontier.advance(as_batch(spark, logs).where(col("user_id").isin(*users)))
        assert (
            frontier.progress(FEED) == Progress()
            and SOURCE_FILE_COLUMN in frontier.stream().columns
        )
        return frontier.progress(MESSAGES)

    assert restart_and_advance(0, 3) == Progress(
        TEN_AM + 3 * HOUR, unread=TEN_AM + HOUR
    )
    assert restart_and_advance(1).settled == TEN_AM + 2 * HOUR
    assert restart_and_advance(2) == Progress(TEN_AM + 3 * HOUR, unread=None)


def test_deleted_unread_file_does_not_block_frontier(spark, tmp_path, monkeypatch):
    logs = write_logs(tmp_path, messages=[message(TEN_AM + HOUR, 1)])
    remaining_files = logs.messages.files(spark)
    write_logs(tmp_path, messages=[message(TEN_AM, 2)])
    frontier = ArrivalFrontier(spark, logs, [MESSAGES], str(tmp_path / "files"))
    batch = as_batch(spark, logs).where("user_id = 1")
    frontier.advance(batch)
    assert frontier.progress(MESSAGES).settled == TEN_AM
    monkeypatch.setattr(Source, "files", lambda *_: remaining_files)
    frontier.advance(batch)
    assert frontier.progress(MESSAGES).settled == TEN_AM + HOUR


@pytest.mark.parametrize(
    ("newest", "unread", "settled"),
    [
        (None, None, None),
        (60, None, 50),
        (60, 20, 20),
        (60, 55, 50),
        (60, 90, 80),
        (None, 30, 20),
    ],
)
def test_frontier_trails_latest_arrival_by_at_least_file_lag(newest, unread, settled):
    newest, unread, settled = (
        n and TEN_AM + n * MINUTE for n in (newest, unread, settled)
    )
    assert Progress(newest, unread, 10 * MINUTE).settled == settled


def test_bucket_stays_open_for_delayed_file_within_file_lag(spark, tmp_path):
    logs = write_logs(
        tmp_path, messages=[message(TEN_AM, 1), message(TEN_AM + 30 * MINUTE, 1)]
    )
    job = MessageBucketStream(spark, logs, str(tmp_path / "job"), file_lag=10 * MINUTE)
    job.catch_up()
    assert job.read().isEmpty()

    delayed_row = message(TEN_AM, 2, TEN_AM + 24 * MINUTE)
    write_logs(tmp_path, messages=[delayed_row, message(TEN_AM + 35 * MINUTE, 1)])
    job.catch_up()
    assert collect_sorted_rows(job.read(), "ts", "message_users") == [(TEN_AM, 2)]
    assert job.restatements().isEmpty()


def test_clock_triggered_check_waits_for_delayed_file(spark, tmp_path, destination):
    feed, messages = logs_with_spike()
    logs = write_logs(
        tmp_path,
        [*feed[:-50], view(CHECK_TIME, 1)],
        [*messages, message(CHECK_TIME, 1)],
    )
    job = MonitorStream(
        spark, logs, str(tmp_path / "job"), destination, CHECK_TIME, file_lag=5 * MINUTE
    )
    job.follow([CHECK_TIME + 4 * MINUTE])
    assert job.read().isEmpty()

    write_logs(tmp_path, [view(LAST_BUCKET, 1, CHECK_TIME - TICK)] * 50)
    job.follow([CHECK_TIME + 5 * MINUTE])
    assert collect_sorted_rows(
        job.read().where("metric = 'views'"), "value", "score"
    ) == [(52.0, 2)]


def test_restatements_deduplicate_late_users_and_leave_stored_buckets_unchanged(
    spark, tmp_path
):
    late_arrival = TEN_AM + HOUR
    old_bucket = TEN_AM - 40 * DAY
    on_time_rows = [
        message(TEN_AM, 1),
        message(TEN_AM, 2),
        message(TEN_AM + QUARTER_HOUR, 1),
    ]
    logs = write_logs(
        tmp_path,
        messages=[
            *on_time_rows,
            message(TEN_AM, 2, late_arrival),
            message(TEN_AM, -70, late_arrival),
        ],
    )
    job = MessageBucketStream(spark, logs, str(tmp_path / "job"))
    job.catch_up()
    late_events = [(TEN_AM, -70), (TEN_AM, None), (old_bucket, 1), (None, 1)]
    write_logs(
        tmp_path,
        messages=[
            message(event_time, user, late_arrival) for event_time, user in late_events
        ],
    )
    job.catch_up()

    columns = (
        "ts",
        "message_users",
        "missed_users",
        "messages_ios",
        "missed_ios",
        "late_rows",
    )
    expected = [(old_bucket, 1, 1, 1, 1, 1), (TEN_AM, 3, 1, 5, 3, 4)]
    assert collect_sorted_rows(job.restatements(), *columns) == expected
    assert (
        collect_sorted_rows(job.restatements(TimeRange.of_day(TEN_AM.date())), *columns)
        == expected[1:]
    )
    assert collect_sorted_rows(job.read(), "ts", "message_users") == [
        (TEN_AM, 2),
        (TEN_AM + QUARTER_HOUR, 1),
    ]
