"""Tests that micro-batch I/O scales with the affected data and file counts stay low over time."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, explode, lit, year

from kpiwatch.clock import DAY, HOUR, QUARTER_HOUR
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.runtime import PARQUET_TIMESTAMP_SETTINGS
from kpiwatch.sinks.layers import MAX_LAYERS, LayeredTable, select_layers_to_compact
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.sources.readers import Source
from kpiwatch.streaming.figures import DailyKpiStream, FeedBucketStream
from kpiwatch.streaming.members import MembershipIndex
from kpiwatch.streaming.playback import deliver_parts
from kpiwatch.streaming.running import RunningAggregates
from kpiwatch.streaming.scores import SeriesScoreStream
from tests.helpers import (
    at,
    points,
    collect_sorted_rows,
    rows_scanned,
    series_rows,
    stop,
    write_logs,
)
from tests.small_logs import view

TEN_AM = at("2024-01-09 10:00")


def views(users_df, ts):
    """Build a batch with one view event at ``ts`` for each ``id`` in ``users_df``."""
    literal_columns = {"ts": lit(ts), "action": lit("view"), "os": lit("iOS")}
    return users_df.withColumnRenamed("id", "user_id").withColumns(literal_columns)


def spy_on(monkeypatch, target, method_name):
    """Patch a method and return a list that records the result of each call."""
    original = getattr(target, method_name)
    results = []

    def wrapper(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, method_name, wrapper)
    return results


def test_compaction_bounds_layer_count_and_write_amplification():
    layer_sizes, rewritten_rows = {}, 0
    for new_layer in range(1, 1441):
        compacted_rows = sum(
            layer_sizes.pop(layer)
            for layer in select_layers_to_compact(list(layer_sizes), new_layer)
        )
        layer_sizes[new_layer], rewritten_rows = (
            compacted_rows + 1,
            rewritten_rows + compacted_rows,
        )
        assert len(layer_sizes) <= MAX_LAYERS and sum(layer_sizes.values()) == new_layer
    assert rewritten_rows < 6 * 1440


def test_layers_compact_per_group_and_replay_is_idempotent(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "id long, day int", col("day"), ("id",))
    table.add(spark.range(2).withColumn("day", col("id").cast("int")), ["0", "1"], 0)
    day_0_files = table.read(["0"]).inputFiles()
    for batch_id in (1, 2, 2, 3):
        batch_df = spark.range(1, 3).withColumn("day", lit(1))
        table.add(batch_df, ["1"], batch_id, lambda merged_df: merged_df.distinct())
    assert table.groups() == {"0": [1], "1": [4]}
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 1)]
    assert table.read(["0"]).inputFiles() == day_0_files


def test_user_counts_are_exact_for_boundary_ids_after_compaction(spark, logs, tmp_path):
    job = FeedBucketStream(spark, logs, str(tmp_path / "job"))
    users_by_bucket = defaultdict(set)
    boundary_ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        32767,
        32768,
        2**23,
        2**63 - 1,
    ]
    for batch_id in range(5):
        user_ids, ts = (
            boundary_ids[batch_id::2] + [None],
            TEN_AM + batch_id % 3 // 2 * QUARTER_HOUR,
        )
        job.store(
            views(spark.range(1).select(explode(lit(user_ids)).alias("id")), ts),
            batch_id,
        )
        users_by_bucket[ts].update(user_ids[:-1])
    assert collect_sorted_rows(job.read(), "ts", "feed_users") == [
        (ts, len(users_by_bucket[ts])) for ts in sorted(users_by_bucket)
    ]
    assert len(job.figures.members.table.read().inputFiles()) == 2


def test_single_row_batch_scans_fraction_of_membership_index(
    spark, logs, tmp_path, monkeypatch
):
    job = FeedBucketStream(spark, logs, str(tmp_path / "job"))
    num_users = 200_000
    sparse_users_df = spark.range(0, 64 * num_users, 64)
    periods = (TEN_AM, TEN_AM + HOUR, TEN_AM - DAY)
    job.store(
        views(sparse_users_df, TEN_AM).withColumn("ts", explode(lit(list(periods)))), 0
    )
    lookups = spy_on(monkeypatch, MembershipIndex, "read")
    for batch_id, user_id in enumerate((6400, 6401), start=1):
        job.store(views(spark.range(user_id, user_id + 1), TEN_AM), batch_id)
    assert collect_sorted_rows(job.read().where(col("ts") == TEN_AM), "feed_users") == [
        (num_users + 1,)
    ]
    assert [0 < rows_scanned(lookup_df) < num_users / 4 for lookup_df in lookups] == [
        True,
        True,
    ]


def test_compares_only_bitmap_words_that_may_contain_counted_users(
    spark, tmp_path, monkeypatch
):
    def make_batch(*rows):
        return spark.createDataFrame(
            list(rows), "ts timestamp, arrival int, user_id long"
        )

    schema = "ts timestamp, arrival int, users long, rows long"
    keys = ("ts", "arrival")
    table = SnapshotTable(spark, f"{tmp_path}/figures", schema, keys, year("ts"))
    counts = {"rows": count("*")}
    audience_filters = {"users": lit(True)}
    aggregates = RunningAggregates(
        table, f"{tmp_path}/members", counts, audience_filters, "arrival"
    )
    comparisons = spy_on(monkeypatch, RunningAggregates, "_compared")
    aggregates.add(
        make_batch((TEN_AM, 2, None), *[(TEN_AM, 2, 64 * n) for n in range(50)]), 0
    )
    assert not comparisons

    eleven_am, noon = TEN_AM + HOUR, TEN_AM + 2 * HOUR
    existing_period_rows = [
        (TEN_AM, 1, 0),
        (TEN_AM, 1, None),
        (TEN_AM, 2, 64),
        (TEN_AM, 2, 65),
    ]
    aggregates.add(
        make_batch(
            *existing_period_rows, (eleven_am, 2, 0), (noon, 2, 7), (noon, 3, 7)
        ),
        1,
    )
    assert len(comparisons) == 1
    assert collect_sorted_rows(table.read()) == [
        (TEN_AM, 1, 1, 2),
        (TEN_AM, 2, 50, 53),
        (eleven_am, 2, 1, 1),
        (noon, 2, 1, 1),
        (noon, 3, 0, 1),
    ]


def test_deliver_parts_writes_int64_timestamps_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    list(
        deliver_parts(
            {str(tmp_path): [session.range(1, numPartitions=1).select(lit(TEN_AM))]}
        )
    )
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).schema.column(0).physical_type == "INT64"
    assert [session.conf.get(key, None) for key in PARQUET_TIMESTAMP_SETTINGS] == [None]


def test_consecutive_user_ids_use_one_bit_each(spark, logs, tmp_path):
    job = DailyKpiStream(spark, logs, str(tmp_path / "job"))
    job.store(views(spark.range(64_000), TEN_AM), 0)
    assert (job.read().first().dau, job.figures.members.table.read().count()) == (
        64_000,
        1000,
    )


def test_crash_on_membership_write_does_not_double_count_users(
    spark, tmp_path, monkeypatch
):
    job = DailyKpiStream(
        spark, write_logs(tmp_path, [view(TEN_AM, 1)]), str(tmp_path / "job")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(MembershipIndex, "add", stop)
        job.catch_up()
    write_logs(tmp_path, [view(TEN_AM, 1), view(TEN_AM, 2)])
    job.catch_up()
    assert collect_sorted_rows(job.read(), "dau", "views") == [(2, 3)]


def test_single_point_reads_one_shard_without_rewriting_history(
    spark, tmp_path, monkeypatch
):
    job = SeriesScoreStream(spark, Source("unused"), str(tmp_path / "job"))
    job.store(
        points(spark, *[series_rows([1, 2, 3], f"metric {n}") for n in range(60)]), 0
    )
    files_before = set(job.history.read().inputFiles())
    reads = spy_on(monkeypatch, LayeredTable, "read")
    late_rows = series_rows([4], "metric 7", at("2023-12-31"))
    job.store(points(spark, late_rows), 1)

    (shard_df,) = reads
    (new_file,) = set(shard_df.inputFiles()) - files_before
    assert len(files_before) == 8 and len(shard_df.inputFiles()) == 2
    assert set(job.history.read().inputFiles()) == files_before | {new_file}
    assert (
        collect_sorted_rows(spark.read.parquet(new_file), "metric", "ts", "value")
        == late_rows
    )
    assert collect_sorted_rows(job.read().groupBy("points").count()) == [
        (3, 59),
        (4, 1),
    ]


def test_history_compaction_drops_expired_and_duplicate_points(spark, tmp_path):
    job_dir = str(tmp_path / "job")
    rows = series_rows(range(10), step=DAY)
    job = SeriesScoreStream(
        spark, Source("unused"), job_dir, DetectorSettings(period=2), days=2
    )
    for batch_id, batch_rows in enumerate([rows[:5], rows[5:], rows[3:], rows[-1:]]):
        job.store(points(spark, batch_rows), batch_id)
    assert (
        collect_sorted_rows(job.history.read())
        == collect_sorted_rows(job.kept_points())
        == rows[-3:]
    )
