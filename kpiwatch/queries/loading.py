"""Queries for data ingestion, storage, repair and quality checks."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kpiwatch.clock import DAY, HOUR, TimeRange, floor_time
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import union_all
from kpiwatch.operators import quality, sketches
from kpiwatch.plans.bucket_store import BucketStore
from kpiwatch.plans.expiry import LogExpiry
from kpiwatch.plans.exports import ExportTables
from kpiwatch.plans.kpi_history import KpiHistory
from kpiwatch.plans.log_store import LogStore
from kpiwatch.plans.metric_history import MetricHistory
from kpiwatch.queries.dataset import DEFAULT_CLOCK, Dataset
from kpiwatch.runtime import scratch_folder
from kpiwatch.sources.exports import header_lines
from kpiwatch.sources.formats import write_files
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXTRA_LOG_COLUMNS, log_schema
from kpiwatch.streaming.playback import split_at

FILE_FORMATS = ("csv", "json", "orc")


def export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export lines twice and return the stored and header lines with their status."""
    lines = Dataset(spark, data_dir).table("export_lines")
    tables = ExportTables(spark, scratch_folder(spark, "exports"))
    for _ in range(2):
        tables.load(lines)
    all_lines = union_all([tables.read(), header_lines(lines)])
    return all_lines.select("line_id", "status", *log_schema(FEED).names)


def log_file_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the message log through CSV, JSON Lines and ORC, and profile each copy."""
    messages = Dataset(spark, data_dir).messages(extra=list(EXTRA_LOG_COLUMNS))

    def round_trip(file_format: str) -> DataFrame:
        source = Source(scratch_folder(spark, file_format), file_format)
        write_files(messages, source.location, file_format)
        df = source.read(spark, log_schema(MESSAGES, *EXTRA_LOG_COLUMNS))
        return df.withColumn("format", lit(file_format))

    copies = union_all(map(round_trip, FILE_FORMATS))
    return copies.groupBy("format", "city", "source", "os").agg(
        count("*").alias("row_count"),
        measures.count_distinct_users().alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def log_partitioned_store(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Store both logs partitioned by service and date, and profile each partition.

    The feed partition from four days ago is reloaded before profiling.
    """
    logs = Dataset(spark, data_dir).logs
    store = LogStore(spark, f"activity_log_{uuid.uuid4().hex}")
    store.create(logs, scratch_folder(spark, "log-store"))
    store.reload_day(logs, FEED, TimeRange.complete_days(clock, 4).first_day)
    by_partition = store.read().groupBy("service", "event_date")
    return by_partition.agg(
        count("*").alias("row_count"),
        measures.count_distinct_users().alias("users"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def log_expiry(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Store both logs, expire old partitions, and return daily metrics including archived days.

    Retention cleanup runs once as of yesterday and twice as of today.
    """
    store = LogStore(spark, f"activity_log_{uuid.uuid4().hex}")
    store.create(Dataset(spark, data_dir).logs, scratch_folder(spark, "log-store"))
    expiry = LogExpiry(store, scratch_folder(spark, "log-archive"))
    for run_time in (clock - DAY, clock, clock):
        expiry.clean_up(run_time)
    metric_cols = ("raw_rows", "dau", "actions", "likes", "views")
    return expiry.daily_figures().select(
        "service", "event_date", "archived", *metric_cols
    )


def daily_kpi_upsert(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the stored daily KPIs after upserting three batches, with the second applied twice.

    Batches are split by ingestion time at three and two days before ``clock``, truncated to the
    hour. The last batch holds all remaining rows.
    """
    events = Dataset(spark, data_dir).events(extra=["ingested_at"])
    cutoffs = [floor_time(clock, HOUR) - days * DAY for days in (3, 2)]
    batches = split_at(events, col("ingested_at"), cutoffs)
    history_dir = scratch_folder(spark, "kpi-history")
    for batch_id in (1, 2, 2, 3):
        KpiHistory(spark, history_dir).apply(batches[batch_id - 1], batch_id)
    return KpiHistory(spark, history_dir).figures.read()


def bucket_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store feed buckets from on-time rows, backfill late rows twice, and return the changes."""
    feed = Dataset(spark, data_dir).feed(extra=["ingested_at"])
    store = BucketStore(spark, scratch_folder(spark, "buckets"))
    store.store_timely(feed)
    changes = store.repair(feed)
    store.repair(feed)
    return changes


def metric_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metric history after merging all revisions twice."""
    dataset = Dataset(spark, data_dir)
    history = MetricHistory(spark, scratch_folder(spark, "metric-history"))
    history.add_points(dataset.table("metric_points"))
    for _ in range(2):
        history.revise(dataset.table("metric_revisions"))
    return history.read()


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown values, future timestamps and duplicates by log and ingestion date."""
    return quality.audit(Dataset(spark, data_dir).events(extra=list(EXTRA_LOG_COLUMNS)))


def lateness_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows the monitor would miss for each grace period after a bucket closes."""
    return quality.compute_lateness_loss(
        Dataset(spark, data_dir).events(extra=["ingested_at"])
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of ingestion delay."""
    return sketches.estimate_arrival_delays(
        Dataset(spark, data_dir).events(extra=["ingested_at"])
    )
