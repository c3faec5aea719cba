"""Tests that stored tables stay correct when loads are repeated, reordered or interrupted."""

import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day

from kpiwatch.clock import TimeRange
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.folders import Folder
from kpiwatch.plans.audience_store import AudienceStore
from kpiwatch.plans.bucket_store import BucketStore
from kpiwatch.plans.expiry import LogExpiry
from kpiwatch.plans.exports import ExportTables
from kpiwatch.plans.kpi_history import KpiHistory
from kpiwatch.plans.log_store import LogStore
from kpiwatch.plans.metric_history import MetricHistory
from kpiwatch.queries import loading_sql
from kpiwatch.queries.dataset import Dataset
from kpiwatch.sinks.tables import Table
from tests import odd_tables
from tests.helpers import (
    Stopped,
    assert_tables_equal,
    at,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    stop,
    write_logs,
)
from tests.small_logs import CLOCK, JAN_7, JAN_8, JAN_9


def files_of(df, path_fragment):
    return sorted(path for path in df.inputFiles() if path_fragment in path)


def test_reload_day_overwrites_only_target_partition(spark, logs, tmp_path):
    store = LogStore(spark, f"log_{uuid.uuid4().hex}")
    store.create(logs, str(tmp_path / "store"))
    feed_files = files_of(store.read(), "service=feed")

    corrected_logs = write_logs(
        tmp_path / "corrected", messages=[(at("2024-01-09 08:00"), 9, "iOS")]
    )
    store.reload_day(corrected_logs, MESSAGES, JAN_9)
    store.reload_day(corrected_logs, MESSAGES, JAN_8)
    messages_df = store.read().where("service = 'messages'")
    assert collect_sorted_rows(
        messages_df, "event_date", "user_id", "action", "os"
    ) == [
        (JAN_7, 2, None, "Android"),
        (JAN_9, 9, None, "iOS"),
    ]
    assert feed_files and files_of(store.read(), "service=feed") == feed_files

    day_df = store.logs().read(spark, FEED, TimeRange.of_day(JAN_9))
    assert collect_sorted_rows(day_df) == collect_sorted_rows(
        logs.read(spark, FEED, TimeRange.of_day(JAN_9))
    )
    (partition_filters,) = re.findall("PartitionFilters.*", physical_plan(day_df))
    assert "= feed" in partition_filters and "2024-01-09" in partition_filters


def test_retry_completes_interrupted_cleanup(spark, logs, tmp_path, monkeypatch):
    store = LogStore(spark, f"log_{uuid.uuid4().hex}")
    store.create(logs, str(tmp_path / "store"))
    expiry = LogExpiry(store, str(tmp_path / "archive"))
    retention_days = {FEED: 1, MESSAGES: 2}
    metrics_before = collect_sorted_rows(
        expiry.daily_figures().drop("archived", "raw_rows")
    )
    files_before = sorted((tmp_path / "store").rglob("*"))
    original_detach = LogStore.detach_day
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            LogStore, "detach_day", lambda *args: stop(original_detach(*args))
        )
        expiry.clean_up(CLOCK, retention_days)
    assert collect_sorted_rows(
        expiry.daily_figures().where("archived"), "raw_rows"
    ) == [(0,), (1,), (3,)]
    assert collect_sorted_rows(
        expiry.removable_files(), "service", day("event_date")
    ) == [(FEED, 2)]

    assert expiry.clean_up(CLOCK, retention_days) == [(FEED, JAN_8), (MESSAGES, JAN_7)]
    assert (
        collect_sorted_rows(expiry.daily_figures().drop("archived", "raw_rows"))
        == metrics_before
    )
    min_dates_df = store.read().groupBy("service").agg(F.min("event_date"))
    assert collect_sorted_rows(min_dates_df) == [(FEED, JAN_9), (MESSAGES, JAN_8)]
    assert sorted((tmp_path / "store").rglob("*")) == files_before


def test_partial_and_late_loads_preserve_existing_audiences(spark, tmp_path):
    noon = at("2024-01-09 12:00")
    store = AudienceStore(spark, str(tmp_path / "store"))
    feed_batch = {"feed": [(noon, 1), (noon, 2)]}
    late_batch = {"feed": [(noon, 2), (noon, 4)]}
    for batch_id, batch in enumerate(
        [feed_batch, {"messages": [(noon, 3)]}, late_batch, late_batch]
    ):
        store.summarise(write_logs(tmp_path / str(batch_id), **batch).events(spark))
    audiences = collect_sorted_rows(store.audiences(), "scope", "dau_estimate")
    assert audiences == [("app", 4), ("feed", 3), ("messages", 1)]


def test_overlapping_exports_are_deduplicated(spark, odd_dir, tmp_path):
    lines_df = Dataset(spark, odd_dir).table("export_lines")
    tables = ExportTables(spark, str(tmp_path))
    tables.load(lines_df.where("line_id BETWEEN 1 AND 15"))
    tables.load(lines_df)
    assert collect_sorted_rows(tables.accepted[FEED].read(), "line_id") == [
        (n,) for n in range(5)
    ]
    assert collect_sorted_rows(tables.accepted[MESSAGES].read(), "line_id") == [
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(tables.quarantine.read()) == [
        (*line, status)
        for line, (_, _, status) in zip(odd_tables.EXPORT_LINES, odd_tables.DUMP_LINES)
        if status not in ("ok", "header")
    ]


def test_retried_late_load_updates_its_partition_idempotently(
    spark, logs, tmp_path, monkeypatch
):
    history = KpiHistory(spark, str(tmp_path / "history"))
    history.apply(logs.events(spark), 1)
    jan_9_files = files_of(history.figures.read(), "2024-01-09")
    late_rows = [(at("2024-01-08 12:00"), user_id, "view") for user_id in (1, 7)]
    late_df = write_logs(tmp_path / "late", late_rows).events(spark)

    original_replace = Table.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Table, "replace_partitions", lambda *args: stop(original_replace(*args))
        )
        history.apply(late_df, 2)
    for _ in range(2):
        history.apply(late_df, 2)

    assert collect_sorted_rows(
        history.figures.read().where(col("event_date") == JAN_8)
    ) == [
        (FEED, JAN_8, 3, 5, 1, 4, 0.25, 2),
        (MESSAGES, JAN_8, 2, 2, None, None, None, 1),
    ]
    assert jan_9_files and files_of(history.figures.read(), "2024-01-09") == jan_9_files


def test_repair_upserts_only_buckets_with_late_rows(spark, tmp_path):
    def make_row(event_time, user_id, arrival_time):
        return (
            at(f"2024-01-09 {event_time}"),
            user_id,
            "view",
            None,
            None,
            at(f"2024-01-09 {arrival_time}"),
        )

    rows = [
        make_row("10:01", 1, "10:02"),
        make_row("10:03", 1, "10:15"),
        make_row("10:04", 2, "12:00"),
    ]
    rows += [make_row("10:16", 1, "10:29:59.999999"), make_row("10:31", 3, "11:00")]
    feed_df = write_logs(tmp_path, rows).read(spark, FEED, extra=["ingested_at"])
    store = BucketStore(spark, str(tmp_path / "buckets"))
    store.store_timely(feed_df)

    assert collect_sorted_rows(
        store.repair(feed_df), "ts", "late_rows", "users_before", "users_after"
    ) == [
        (at("2024-01-09 10:00"), 2, 1, 2),
        (at("2024-01-09 10:30"), 1, 0, 1),
    ]
    assert [row[1:] for row in collect_sorted_rows(store.table.read())] == [
        (2, 3, 0),
        *[(1, 1, 0)] * 2,
    ]
    repaired_snapshot = store.table.snapshot()
    store.repair(feed_df)
    assert store.table.snapshot() == repaired_snapshot
    recent_repairs_df = store.repair(feed_df, since=at("2024-01-09 11:30"))
    assert collect_sorted_rows(recent_repairs_df, "ts", "users_after") == [
        (at("2024-01-09 10:00"), 2)
    ]


def test_revision_merge_is_order_independent_and_atomic(
    spark, odd_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    revisions_df = dataset.table("metric_revisions")
    is_latest = col("revised_at") == odd_tables.NOW
    history = MetricHistory(spark, str(tmp_path))
    history.revise(revisions_df.where(is_latest))
    history.add_points(dataset.table("metric_points"))

    rows_before = collect_sorted_rows(history.read())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish_text", stop)
        history.revise(revisions_df)
    assert collect_sorted_rows(history.read()) == rows_before

    history.revise(revisions_df.where(~is_latest))
    merged_snapshot = history.table.snapshot()
    history.revise(revisions_df)
    assert history.table.snapshot() == merged_snapshot
    assert_tables_equal(
        history.read().toArrow(), run_sql(loading_sql.METRIC_REVISION_MERGE, odd_dir)
    )
