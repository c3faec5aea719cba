"""Incrementally updated tables of feed metrics and service shares, including late-arriving rows."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, trunc

from kpiwatch.clock import DAY, HOUR, QUARTER_HOUR, UTC_ZONE, floor_time, get_timezone
from kpiwatch.domain import FEED, MESSAGES, SERVICES
from kpiwatch.functions import measures
from kpiwatch.functions.timegrid import bucket_start, local_date, midnight, utc_date
from kpiwatch.operators.activity import drop_null_users
from kpiwatch.sinks.revisions import pin_settings
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.sources.logs import Logs, union_logs
from kpiwatch.streaming.job import StreamJob
from kpiwatch.streaming.running import RunningAggregates


class _PeriodMetricsStream(StreamJob):
    """Aggregates metrics per period of length ``step``, with no limit on allowed lateness."""

    step: timedelta

    def __init__(self, spark: SparkSession, logs: Logs, folder: str) -> None:
        super().__init__(spark, folder)
        self.logs = logs
        audiences = self._audiences()
        counts = self._counts()
        schema = ", ".join(
            ["ts timestamp", *[f"{name} long" for name in (*audiences, *counts)]]
        )
        month = trunc(utc_date("ts"), "month")
        self.table = SnapshotTable(spark, f"{folder}/figures", schema, ("ts",), month)
        self.figures = RunningAggregates(
            self.table, f"{folder}/members", counts, audiences
        )

    @abstractmethod
    def _audiences(self) -> Mapping[str, Column]:
        """Return the row predicate for each distinct-user metric. See ``RunningAggregates``."""

    @abstractmethod
    def _counts(self) -> Mapping[str, Column]:
        """Return the aggregate expression for each additive count. See ``RunningAggregates``."""

    def stream(self) -> DataFrame:
        return self._follow(FEED)

    def _follow(self, service: str) -> DataFrame:
        events_df = (
            self.logs.stream(self.spark, service).dropna(subset="time").drop("source")
        )
        return events_df.withColumn("ts", self._period())

    def _period(self) -> Column:
        return bucket_start("time", self.step)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.add(batch_df, batch_id)


class FeedBucketStream(_PeriodMetricsStream):
    """Feed metrics per 15-minute bucket."""

    step = QUARTER_HOUR

    def _audiences(self) -> Mapping[str, Column]:
        return {"feed_users": lit(True)}

    def _counts(self) -> Mapping[str, Column]:
        return measures.bucket_counts()

    def read(self) -> DataFrame:
        return self.table.read().withColumn("ctr", measures.click_through_rate())

    def closed_by(self, as_of: datetime) -> DataFrame:
        """Return the stored buckets that ended at or before ``as_of``."""
        return self.read().where(col("ts") < floor_time(as_of, self.step))


class DailyKpiStream(_PeriodMetricsStream):
    """Daily feed metrics in ``zone``, including today. The time zone must not change on restart."""

    step = DAY

    def __init__(
        self, spark: SparkSession, logs: Logs, folder: str, zone: str = UTC_ZONE
    ) -> None:
        super().__init__(spark, logs, folder)
        self.zone = get_timezone(zone).key
        pin_settings(spark, folder, zone=self.zone)

    def _period(self) -> Column:
        """Key each local date by its UTC midnight, so that stored days are evenly spaced."""
        return midnight(local_date("time", self.zone))

    def _audiences(self) -> Mapping[str, Column]:
        return {"dau": lit(True)}

    def _counts(self) -> Mapping[str, Column]:
        return measures.reaction_counts()

    def read(self) -> DataFrame:
        event_date = utc_date("ts").alias("event_date")
        ctr = measures.click_through_rate().alias("ctr")
        return self.table.read().select(event_date, "dau", "likes", "views", ctr)

    def rolling_audience(
        self,
        window_days: int = 7,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Return ``dau``, ``retained`` and ``wau`` per day. See ``MembershipIndex.rolling``."""
        return self.figures.members.rolling("dau", window_days, first_day, last_day)


class ServiceShareStream(_PeriodMetricsStream):
    """Hourly row counts per service, the feed's share of rows, and the count of users active in both."""

    step = HOUR

    def stream(self) -> DataFrame:
        return drop_null_users(union_logs(*map(self._follow, SERVICES)))

    def _audiences(self) -> Mapping[str, Column]:
        return {
            "feed_users": col("service") == FEED,
            "message_users": col("service") == MESSAGES,
            "app_users": lit(True),
        }

    def _counts(self) -> Mapping[str, Column]:
        return {
            "feed_rows": count_if(col("service") == FEED),
            "message_rows": count_if(col("service") == MESSAGES),
        }

    def read(self) -> DataFrame:
        feed_rows = col("feed_rows")
        message_rows = col("message_rows")
        user_overlap = col("feed_users") + col("message_users") - col("app_users")
        feed_share = (feed_rows / (feed_rows + message_rows)).alias("feed_share")
        return self.table.read().select(
            "ts", feed_rows, message_rows, feed_share, user_overlap.alias("both_users")
        )
