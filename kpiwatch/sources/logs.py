"""Readers for the feed and message activity logs, the main input of most jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kpiwatch.clock import EPOCH, TimeRange, as_utc, to_micros
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import log_schema


def union_logs(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union both logs and add a ``service`` column. ``action`` is null for messages."""
    return feed_df.withColumn("service", lit(FEED)).unionByName(
        messages_df.withColumn("service", lit(MESSAGES)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Logs:
    """Sources for the feed log and the message log."""

    feed: Source
    messages: Source

    def source(self, service: str) -> Source:
        """Return the log source for ``service``."""
        return {FEED: self.feed, MESSAGES: self.messages}[service]

    def arrived_before(self, cutoff: datetime) -> Logs:
        """Return a point-in-time view of the logs: rows with ``ingested_at`` before ``cutoff``."""
        condition = (
            f"ingested_at < timestamp_micros({to_micros(as_utc(cutoff) - EPOCH)})"
        )
        return Logs(self.feed.where(condition), self.messages.where(condition))

    def read(
        self,
        spark: SparkSession,
        service: str,
        time_range: TimeRange | None = None,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Read one service's rows in ``time_range``, with its standard and ``extra`` columns."""
        return self.source(service).read(spark, log_schema(service, *extra), time_range)

    def events(
        self,
        spark: SparkSession,
        time_range: TimeRange | None = None,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Read and union both services' rows in ``time_range``."""
        return union_logs(
            *[self.read(spark, service, time_range, extra) for service in SERVICES]
        )

    def stream(
        self, spark: SparkSession, service: str, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read one service's log as a streaming DataFrame."""
        return self.source(service).stream(spark, log_schema(service, *extra))
