"""Daily activity per user, for querying histories and exact user counts without the raw logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from kpiwatch.clock import UTC_ZONE, get_timezone
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.folders import Folder
from kpiwatch.functions import measures
from kpiwatch.functions.columns import ColumnOrName, alias_columns
from kpiwatch.operators.activity import with_event_date, drop_null_users
from kpiwatch.sinks.revisions import pin_settings

_COUNTS = ("feed_actions", "views", "likes", "messages_sent")
_BUCKETS_METADATA_KEY = "buckets"


class UserActivityStore:
    """A catalog table with one row per load, user and day, bucketed by user.

    Bucketing co-locates each user's rows, so history and audience queries avoid a shuffle by user.
    Each load is pre-aggregated by user and day before repartitioning, so heavy users do not cause
    skew. Reopening the same ``folder`` in any session reuses the existing store.

    Args:
        buckets: Number of buckets, fixed at creation. Defaults to the cluster's core count.
            It also limits read parallelism, so allow for growth.
        zone: Time zone of the stored dates. Also fixed at creation, and must be passed every time.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_name: str,
        folder: str,
        buckets: int | None = None,
        zone: str = UTC_ZONE,
    ) -> None:
        self.spark = spark
        self.name = table_name
        self.zone = get_timezone(zone).key
        pin_settings(spark, folder, zone=self.zone)
        self._loads = Folder(spark, f"{folder}/loads")
        root = Folder(spark, folder)
        if not root.exists(_BUCKETS_METADATA_KEY):
            root.publish_text(
                _BUCKETS_METADATA_KEY,
                str(buckets or spark.sparkContext.defaultParallelism),
            )
        self.buckets = int(root.read_text(_BUCKETS_METADATA_KEY))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the store in {folder} has {self.buckets} buckets, not {buckets}"
            )
        if not spark.catalog.tableExists(table_name):
            self._register(f"{folder}/days")

    def apply(self, events: DataFrame, load: int) -> None:
        """Write one numbered load of events from both logs, skipping it if already committed.

        Rows with a null timestamp or user ID are dropped. Other loads are not read or rewritten.
        A partially written load is overwritten on retry.
        """
        if self._loads.exists(str(load)):
            return
        count_exprs = measures.reaction_counts() | {
            "feed_actions": count_if(col("service") == FEED),
            "messages_sent": count_if(col("service") == MESSAGES),
        }
        grouped = with_event_date(drop_null_users(events), self.zone).groupBy(
            "user_id", "event_date"
        )
        daily_activity = grouped.agg(*alias_columns(count_exprs))
        rows = daily_activity.select(
            "user_id", "event_date", *_COUNTS, _week("event_date")
        )
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (load = {load:d}, week) TABLE {{rows}}",
            args={"table": self.name},
            rows=rows.repartition(self.buckets, "user_id"),
        )
        self._loads.publish_text(str(load), "")

    def loads(self) -> list[int]:
        """Return the IDs of the committed loads in ascending order."""
        return sorted(map(int, self._loads.names()))

    def days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return activity counts per ``user_id, event_date`` within optional inclusive date bounds.

        The bounds prune week partitions. Filtering the result on a user also prunes buckets.
        """
        df = self.spark.table(self.name)
        if start_date:
            df = df.where(
                (col("week") >= _week(lit(start_date))) & (df.event_date >= start_date)
            )
        if end_date:
            df = df.where((col("week") <= end_date) & (df.event_date <= end_date))
        return df.groupBy("user_id", "event_date").agg(
            *[F.sum(c).alias(c) for c in _COUNTS]
        )

    def histories(self) -> DataFrame:
        """Return each user's first and last date, active days per service and overall, and totals."""
        date_exprs = {
            "first_date": F.min("event_date"),
            "last_date": F.max("event_date"),
            "feed_days": count_if(col("feed_actions") > 0),
            "message_days": count_if(col("messages_sent") > 0),
            "active_days": count("*"),
        }
        total_exprs = {
            name: F.sum(name) for name in ("views", "likes", "messages_sent")
        }
        return (
            self.days().groupBy("user_id").agg(*alias_columns(date_exprs | total_exprs))
        )

    def audience(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return one row of exact ``feed_users, message_users, app_users`` for a date range."""
        return _audiences(self.days(start_date, end_date), [])

    def daily_audiences(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the same counts as ``audience`` for each ``event_date`` with active users."""
        return _audiences(self.days(start_date, end_date), ["event_date"])

    def _register(self, location: str) -> None:
        Folder(self.spark, location).create()
        counts_ddl = ", ".join(f"{name} long" for name in _COUNTS)
        self.spark.sql(
            f"""
            CREATE TABLE IDENTIFIER(:table)
                (user_id long, event_date date, {counts_ddl}, load int, week date)
            USING parquet PARTITIONED BY (load, week)
            CLUSTERED BY (user_id) SORTED BY (user_id, event_date) INTO {self.buckets} BUCKETS
            LOCATION :location
            """,
            args={"table": self.name, "location": location},
        )
        self.spark.catalog.recoverPartitions(self.name)


def _week(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "week").alias("week")


def _audiences(daily_activity: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    activity_cols = {"feed_users": "feed_actions", "message_users": "messages_sent"}
    active_flags = {
        audience: F.max(count_col) > 0 for audience, count_col in activity_cols.items()
    }
    count_exprs = {audience: count_if(audience) for audience in activity_cols} | {
        "app_users": count("*")
    }
    return (
        daily_activity.groupBy("user_id", *group_keys)
        .agg(*alias_columns(active_flags))
        .groupBy(*group_keys)
        .agg(*alias_columns(count_exprs))
    )
