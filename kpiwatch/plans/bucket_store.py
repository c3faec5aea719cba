"""Stores 15-minute feed metrics and recomputes them when late rows arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from kpiwatch.clock import as_utc
from kpiwatch.functions import measures
from kpiwatch.functions.columns import alias_columns
from kpiwatch.functions.timegrid import bucket_end, utc_date
from kpiwatch.operators.activity import with_time_bucket, drop_null_users
from kpiwatch.runtime import broadcast_if_small, materialize
from kpiwatch.sinks.snapshots import SnapshotTable

_MEASURES = ("users", "views", "likes")


class BucketStore:
    """Users, views and likes per 15-minute bucket. Rows ingested once it has closed are late."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "ts timestamp, users long, views long, likes long"
        self.table = SnapshotTable(spark, path, schema, ("ts",), utc_date("ts"))

    def store_timely(self, feed: DataFrame) -> None:
        """Upsert bucket metrics computed from on-time rows only."""
        self.table.upsert(_buckets(feed.where(~_is_late())))

    def repair(self, feed: DataFrame, since: datetime | None = None) -> DataFrame:
        """Recompute buckets with late rows, and return their stored metrics before and after.

        ``feed`` must contain all rows for the buckets it covers, for example whole days. Only
        buckets whose metrics changed are written, so a rerun writes nothing. Pass the time of the
        last repair as ``since`` to recompute only buckets that received late rows since then.
        """
        if since:
            late_rows = with_time_bucket(
                feed.where(_is_late() & (col("ingested_at") >= as_utc(since)))
            )
            affected_buckets = broadcast_if_small(late_rows.select("ts").distinct())
            feed = with_time_bucket(feed).join(affected_buckets, "ts", "left_semi")
        recomputed = materialize(_buckets(feed).where(col("late_rows") > 0))
        partitions = self.table.partitions_of(recomputed)
        existing = self.table.read(partitions)
        self.table.upsert(recomputed.join(existing, ["ts", *_MEASURES], "left_anti"))

        before_names = {name: f"{name}_before" for name in _MEASURES}
        after_names = {name: f"{name}_after" for name in _MEASURES}
        return (
            recomputed.select("ts", "late_rows")
            .join(self.table.read(partitions).withColumnsRenamed(after_names), "ts")
            .join(existing.withColumnsRenamed(before_names), "ts", "left")
            .select("ts", "late_rows", *before_names.values(), *after_names.values())
            .fillna(0)
        )


def _is_late() -> Column:
    return col("ingested_at") >= bucket_end("time")


def _buckets(feed: DataFrame) -> DataFrame:
    aggs = {"users": measures.count_distinct_users(), "late_rows": count_if(_is_late())}
    return (
        with_time_bucket(drop_null_users(feed))
        .groupBy("ts")
        .agg(*alias_columns(aggs | measures.action_counts()))
    )
