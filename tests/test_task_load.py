"""Test that the task count scales with the row count, keeping rows sorted and grouped per task bounded."""

import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.operators.layout import TASK_ROWS_SETTING, each_series
from kpiwatch.queries.catalog import all_queries
from kpiwatch.runtime import ROWS_PER_TASK_SETTING, num_partitions_for_rows
from kpiwatch.sinks.layers import LayeredTable
from kpiwatch.sources.readers import Source
from kpiwatch.streaming.figures import ServiceShareStream
from kpiwatch.streaming.scores import SeriesScoreStream
from tests.helpers import (
    at,
    physical_plan,
    points,
    collect_sorted_rows,
    series_rows,
    setting,
)

ROWS_PER_TASK = 200


def shuffle_partition_counts(df, key):
    matches = re.findall(
        rf"hashpartitioning\([^)]*\b{key}#\d+L?, (\d+)\)", physical_plan(df)
    )
    return [int(count) for count in matches]


def max_tasks_per_stage(spark, action):
    """Run the action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def max_rows_per_file(df):
    """Return the maximum row count per file. Each file is sorted by a single task."""
    rows_per_file = df.select(input_file_name().alias("file")).groupBy("file").count()
    return rows_per_file.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("series, long_points", [(100, 0), (800, 0), (800, 600)])
def test_rows_per_task_are_bounded_regardless_of_series_count(
    spark, series, long_points
):
    def add_partition_id(df, layout):
        return df.withColumn("task", spark_partition_id())

    short_series = [series_rows(range(10), f"metric {n}") for n in range(series)]
    points_df = points(spark, *short_series, series_rows(range(long_points), "long"))
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK), setting(
        spark, TASK_ROWS_SETTING, 500
    ):
        partition_sizes = (
            each_series(points_df, add_partition_id)
            .where("metric != 'long'")
            .groupBy("task")
            .count()
        )
        max_rows, total_rows = partition_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert max_rows < 2 * ROWS_PER_TASK and total_rows == 10 * series


def test_rows_per_task_must_be_positive(spark):
    with setting(spark, ROWS_PER_TASK_SETTING, 0), pytest.raises(
        ValueError, match=ROWS_PER_TASK_SETTING
    ):
        num_partitions_for_rows(spark, 1)


@pytest.mark.parametrize(
    "name",
    [
        "median_polish_profile",
        "rule_tuned_scores",
        "series_gaps",
        "decompose",
        "latest_score",
        "sigma_band",
        "learned_forecast",
        "residual_chart",
        "threshold_sweep",
        "approx_iqr_fences",
        "level_shifts",
        "robust_sigma",
        "alert_messages",
        "forecast_chart",
    ],
)
def test_series_shuffles_use_one_partition_count_scaled_to_input(spark, data_dir, name):
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK):
        partition_counts = shuffle_partition_counts(
            all_queries()[name](spark, data_dir), "metric"
        )
    assert len(set(partition_counts)) == 1 and partition_counts[0] > 100


@pytest.mark.parametrize(
    "name", ["incident_classifier", "kpi_segment_totals", "correlated_groups"]
)
def test_materialized_steps_scale_task_count_with_input(spark, data_dir, name):
    with setting(spark, ROWS_PER_TASK_SETTING, 1500):
        assert (
            max_tasks_per_stage(
                spark, lambda: all_queries()[name](spark, data_dir).count()
            )
            > 16
        )


def test_series_scoring_scales_task_count_with_batch_size(spark, tmp_path):
    job = SeriesScoreStream(spark, Source("unused"), str(tmp_path))
    batch_df = points(
        spark, *[series_rows(range(10), f"metric {n}") for n in range(800)]
    )
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK), setting(
        spark, TASK_ROWS_SETTING, 500
    ):
        assert (
            max_tasks_per_stage(spark, lambda: job.store(batch_df, 0))
            >= 8000 / ROWS_PER_TASK
        )
    assert job.read().where("points = 10").count() == 800


@pytest.mark.parametrize("series, length", [(200, 10), (1, 2000)])
def test_large_history_shard_is_sorted_across_multiple_tasks(
    spark, tmp_path, series, length
):
    job = SeriesScoreStream(spark, Source("unused"), str(tmp_path), shards=2)
    batch_df = points(
        spark, *[series_rows(range(length), f"metric {n}") for n in range(series)]
    )
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK):
        job.store(batch_df, 0)
    assert max_rows_per_file(job.history.read()) < 2 * ROWS_PER_TASK
    assert collect_sorted_rows(job.history.read()) == collect_sorted_rows(batch_df)
    assert collect_sorted_rows(job.read(), "points") == [(length,)] * series


def test_layer_compaction_sorts_across_multiple_tasks(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "id long, day int", col("day"), ("id",))
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK):
        for start in range(0, 4 * ROWS_PER_TASK, ROWS_PER_TASK):
            table.add(
                spark.range(start, start + ROWS_PER_TASK).withColumn("day", lit(1)),
                ["1"],
            )
    assert table.groups() == {"1": [4]}
    assert max_rows_per_file(table.read()) < 2 * ROWS_PER_TASK
    assert collect_sorted_rows(table.read()) == [
        (n, 1) for n in range(4 * ROWS_PER_TASK)
    ]


def test_returning_user_comparison_scales_task_count_with_batch_size(
    spark, logs, tmp_path
):
    job = ServiceShareStream(spark, logs, str(tmp_path / "job"))
    users_df = (
        spark.range(0, 64 * 8000, 64)
        .toDF("user_id")
        .withColumn("ts", lit(at("2024-01-09")))
    )
    job.store(users_df.withColumn("service", lit(FEED)), 0)
    returning_users_df = users_df.withColumn("service", lit(MESSAGES))
    with setting(spark, ROWS_PER_TASK_SETTING, ROWS_PER_TASK):
        assert (
            max_tasks_per_stage(spark, lambda: job.store(returning_users_df, 1))
            >= 8000 / ROWS_PER_TASK
        )
    assert collect_sorted_rows(job.read().drop("ts")) == [(8000, 8000, 0.5, 8000)]
