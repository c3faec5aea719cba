"""Queries that replay the stored tables through the streaming jobs.

Each table is replayed in full, in three batches. The job stops after each batch and restarts
from its checkpoint for the next. Each query returns the job's final stored output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kpiwatch.clock import DAY, HOUR, as_utc, floor_time
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.queries.dataset import DEFAULT_CLOCK, DEFAULT_ZONE, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.streaming.closed_buckets import MessageBucketStream
from kpiwatch.streaming.exports import ExportStream
from kpiwatch.streaming.figures import (
    DailyKpiStream,
    FeedBucketStream,
    ServiceShareStream,
)
from kpiwatch.streaming.monitor import MonitorStream
from kpiwatch.streaming.playback import split_at, split_evenly, replay
from kpiwatch.streaming.scores import SeriesScoreStream

PARTS = 3

# Cutoffs for the first two batches of each log, as offsets before the clock. They are staggered
# so that the feed is ahead after the first batch and the messenger after the second.
_PART_ENDS: Mapping[str, Sequence[timedelta]] = {
    FEED: (8 * DAY, 7 * HOUR),
    MESSAGES: (9 * DAY, 4 * HOUR),
}


def stream_feed_buckets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the feed's closed 15-minute buckets, updated with late-arriving rows."""
    sources = _create_log_sources(spark)
    job = FeedBucketStream(spark, sources, scratch_folder(spark, "feed-buckets"))
    replay(
        job, _split_logs_by_arrival(Dataset(spark, data_dir), sources, [FEED], clock)
    )
    return job.closed_by(clock)


def stream_message_buckets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return 15-minute messenger buckets, each written once after a 10-minute grace period."""
    sources = _create_log_sources(spark)
    job = MessageBucketStream(spark, sources, scratch_folder(spark, "message-buckets"))
    replay(
        job,
        _split_logs_by_arrival(Dataset(spark, data_dir), sources, [MESSAGES], clock),
    )
    return job.read()


def stream_bucket_restatements(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return restated totals and initially missed counts for messenger buckets with late rows."""
    sources = _create_log_sources(spark)
    job = MessageBucketStream(spark, sources, scratch_folder(spark, "message-buckets"))
    replay(
        job,
        _split_logs_by_arrival(Dataset(spark, data_dir), sources, [MESSAGES], clock),
    )
    return job.restatements()


def stream_backlog_accounting(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count each bucket's messages as closed, open or late after a worst-case backlog.

    All input is written before the job starts, newest first, and spans multiple micro-batches.
    """
    sources = _create_log_sources(spark)
    ((input_dir, batches),) = _split_logs_by_arrival(
        Dataset(spark, data_dir), sources, [MESSAGES], clock
    ).items()
    for batch_df in reversed(batches):
        batch_df.write.parquet(input_dir, mode="append")
    read_options = {
        "maxFilesPerTrigger": str(math.ceil(len(sources.messages.files(spark)) / PARTS))
    }
    backlog_sources = Logs(sources.feed, Source(input_dir, options=read_options))
    job = MessageBucketStream(
        spark, backlog_sources, scratch_folder(spark, "message-backlog")
    )
    job.catch_up()
    return job.accounting()


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the feed's daily KPIs, including the current day."""
    sources = _create_log_sources(spark)
    job = DailyKpiStream(spark, sources, scratch_folder(spark, "daily-kpis"))
    replay(
        job, _split_logs_by_arrival(Dataset(spark, data_dir), sources, [FEED], clock)
    )
    return job.read()


def stream_local_audience(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return exact feed DAU, 7-day active users and day-over-day retained users by local date."""
    sources = _create_log_sources(spark)
    job = DailyKpiStream(spark, sources, scratch_folder(spark, "daily-kpis"), zone)
    replay(
        job, _split_logs_by_arrival(Dataset(spark, data_dir), sources, [FEED], clock)
    )
    return job.rolling_audience()


def stream_service_shares(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return hourly shares and audience overlap for the two services."""
    sources = _create_log_sources(spark)
    job = ServiceShareStream(spark, sources, scratch_folder(spark, "service-shares"))
    replay(
        job, _split_logs_by_arrival(Dataset(spark, data_dir), sources, SERVICES, clock)
    )
    return job.read()


def stream_monitor(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return streaming anomaly scores for each 15-minute bucket from midnight to ``clock``."""
    sources = _create_log_sources(spark)
    output_dir = scratch_folder(spark, "monitor-stream")
    destination = Destination(output_dir, channel="alerts")
    job = MonitorStream(
        spark, sources, output_dir, destination, floor_time(clock, DAY), clock
    )
    replay(
        job, _split_logs_by_arrival(Dataset(spark, data_dir), sources, SERVICES, clock)
    )
    job.follow([clock + job.wait])
    return job.read().drop("filled")


def stream_series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest anomaly score after replaying its points out of order."""
    points_df = Dataset(spark, data_dir).table("metric_points")
    source = _create_input_source(spark)
    job = SeriesScoreStream(spark, source, scratch_folder(spark, "series-scores"))
    replay(
        job, {source.location: split_evenly(points_df, F.hash("metric", "ts"), PARTS)}
    )
    return job.read()


def stream_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export lines, and return line counts by file and status."""
    lines_df = Dataset(spark, data_dir).table("export_lines")
    source = _create_input_source(spark)
    job = ExportStream(spark, source, scratch_folder(spark, "export-stream"))
    replay(job, {source.location: split_evenly(lines_df, col("line_id"), PARTS)})
    return job.read()


def _create_input_source(spark: SparkSession) -> Source:
    return Source(scratch_folder(spark, "inbox"))


def _create_log_sources(spark: SparkSession) -> Logs:
    return Logs(_create_input_source(spark), _create_input_source(spark))


def _split_logs_by_arrival(
    data: Dataset, sources: Logs, services: Sequence[str], clock: datetime
) -> dict[str, list[DataFrame]]:
    """Map each service's input directory to its log batches, ordered by ingestion time."""

    def split_log(service: str) -> list[DataFrame]:
        log_df = data.logs.read(data.spark, service, extra=["ingested_at"])
        cutoffs = [as_utc(clock) - offset for offset in _PART_ENDS[service]]
        return split_at(log_df, col("ingested_at"), cutoffs)

    return {
        sources.source(service).location: split_log(service) for service in services
    }
