from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kpiwatch.folders import Folder
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.sinks.tables import Table
from tests.helpers import Stopped, collect_sorted_rows, stop

SCHEMA = "id int, day int, value long"


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return spark.sql(f"VALUES {', '.join(map(str, values))}").toDF(
            "id", "day", "value"
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("day",))


@pytest.fixture
def snapshots(spark, tmp_path):
    return SnapshotTable(
        spark, str(tmp_path / "table"), SCHEMA, ("id", "day"), col("day")
    )


def test_unwritten_tables_are_empty(table, snapshots):
    for df in (table.read(), snapshots.read()):
        assert (df.columns, df.count()) == (["id", "day", "value"], 0)


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace_partitions(rows((1, 1, 10), (2, 2, 20), (3, 2, 30)))
    table.replace_partitions(rows((2, 2, 21)))
    assert collect_sorted_rows(table.read()) == [(1, 1, 10), (2, 2, 21)]


def test_insert_missing_does_not_update_existing_rows(table, rows):
    table.insert_missing(rows((1, 1, 10), (3, 1, 30)), ["id"])
    table.insert_missing(rows((1, 1, 11), (2, 1, 20), (3, 1, 31), (4, 2, 40)), ["id"])
    table.insert_missing(rows((1, 1, 10)).limit(0), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, 1, 10),
        (2, 1, 20),
        (3, 1, 30),
        (4, 2, 40),
    ]


def test_insert_missing_is_idempotent_with_escaped_partition_values(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), "id long, name string", ("name",))
    df = spark.range(2).withColumn("name", lit("a/b=c: 100%"))
    for _ in range(2):
        table.insert_missing(df, ["id"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_table_requires_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="whole folder"):
        Table(spark, str(tmp_path), SCHEMA, ())


def test_upsert_rewrites_only_affected_partitions(snapshots, rows):
    snapshots.upsert(rows((1, 1, 10), (2, 2, 20), (3, 2, 30)))
    dirs_before = snapshots.snapshot().folders
    previous_snapshot_df = snapshots.read()
    snapshots.upsert(rows((2, 2, 21), (4, 3, 40)))
    dirs_after = snapshots.snapshot().folders
    assert collect_sorted_rows(snapshots.read()) == [
        (1, 1, 10),
        (2, 2, 21),
        (3, 2, 30),
        (4, 3, 40),
    ]
    assert [day for day in dirs_before if dirs_before[day] == dirs_after[day]] == ["1"]
    assert collect_sorted_rows(previous_snapshot_df) == [
        (1, 1, 10),
        (2, 2, 20),
        (3, 2, 30),
    ]


def test_upsert_failure_before_commit_leaves_table_unchanged(
    snapshots, rows, monkeypatch
):
    snapshots.upsert(rows((1, 1, 10)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish_text", stop)
        snapshots.upsert(rows((1, 1, 11), (2, 2, 20)))
    assert collect_sorted_rows(snapshots.read()) == [(1, 1, 10)]
    snapshots.upsert(rows((1, 1, 12)))
    assert collect_sorted_rows(snapshots.read()) == [(1, 1, 12)]
    (active_file,) = snapshots.read().inputFiles()
    assert [folder in active_file for folder in snapshots.superseded()] == [
        False,
        False,
    ]


def test_cleanup_removes_only_old_versions_written_by_current_run(snapshots, rows):
    snapshots.upsert(rows((1, 1, 0)))
    restarted_table = replace(snapshots, grace_versions=1)
    restarted_table.upsert(rows((1, 1, 1), (2, 2, 1)))
    (previous_run_dir,) = restarted_table.superseded()
    for value in range(2, 6):
        previous_snapshot_df = restarted_table.read()
        restarted_table.upsert(rows((1, 1, value)))
    assert (
        len(restarted_table.superseded()) == 2
        and previous_run_dir in restarted_table.superseded()
    )
    assert collect_sorted_rows(previous_snapshot_df) == [(1, 1, 4), (2, 2, 1)]


def test_replayed_batch_is_applied_once(snapshots, rows):
    def sum_by_key(existing_df, batch_df):
        return (
            existing_df.unionByName(batch_df)
            .groupBy("id", "day")
            .agg(F.sum("value").alias("value"))
        )

    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        snapshots.merge(rows((1, 1, 10)), sum_by_key, batch_id)
        assert snapshots.snapshot().version == batch_id + 1
    assert collect_sorted_rows(snapshots.read()) == [(1, 1, 50)]


def test_publishing_existing_version_raises(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")
