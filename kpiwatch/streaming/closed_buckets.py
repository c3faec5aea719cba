"""Append-only message metrics per time bucket, finalized after a fixed grace period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, unix_micros, zeroifnull

from kpiwatch.clock import QUARTER_HOUR, TimeRange, from_micros
from kpiwatch.domain import MESSAGES
from kpiwatch.functions import measures
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.timegrid import shifted, utc_date
from kpiwatch.operators.activity import with_time_bucket
from kpiwatch.sinks.layers import LayeredTable
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.sinks.tables import Table
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.schemas import log_schema
from kpiwatch.streaming.frontier import NO_LAG, ArrivalFrontier
from kpiwatch.streaming.job import StreamJob
from kpiwatch.streaming.running import RunningAggregates

_BUCKET_SCHEMA = "ts timestamp, message_users long, messages_ios long, messages_android long, log_rows long"
_MISSED_COLUMN_NAMES = {
    "message_users": "missed_users",
    "messages_ios": "missed_ios",
    "messages_android": "missed_android",
    "log_rows": "late_rows",
}


class MessageBucketStream(StreamJob):
    """Appends each bucket once the ingestion watermark reaches its deadline (end plus ``wait``).

    Every row with a non-null time is either counted in ``log_rows`` of a closed or open bucket, or
    written to ``late_rows``. A row is late if it was ingested at or after its deadline, or if its
    file appeared after the bucket was closed. The result is independent of file order and batch
    size, and is unaffected by files that appear up to ``file_lag`` after their rows were ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        logs: Logs,
        folder: str,
        wait: timedelta = timedelta(minutes=10),
        file_lag: timedelta = NO_LAG,
    ) -> None:
        super().__init__(spark, folder)
        self.wait = wait
        log_ddl = log_schema(MESSAGES, "ingested_at").toDDL()
        month = trunc(utc_date("ts"), "month")
        self.frontier = ArrivalFrontier(
            spark, logs, [MESSAGES], f"{folder}/files", file_lag
        )
        self.buckets = LayeredTable(
            spark, f"{folder}/buckets", _BUCKET_SCHEMA, month, ("ts",)
        )
        self.late_rows = Table(
            spark, f"{folder}/late_rows", f"{log_ddl}, batch long", ("batch",)
        )
        self._timely = RunningAggregates(
            SnapshotTable(spark, f"{folder}/timely", _BUCKET_SCHEMA, ("ts",), month),
            f"{folder}/members",
            measures.os_counts("messages") | {"log_rows": count("*")},
            {"message_users": lit(True)},
        )

    def stream(self) -> DataFrame:
        return self.frontier.stream()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, closing buckets last so that a retry classifies rows identically."""
        if batch_id <= self.buckets.snapshot().last_batch:
            return
        bucketed_df = with_time_bucket(batch_df)
        is_open = self._is_open()
        is_on_time = is_open & (
            col("ingested_at") < shifted("ts", QUARTER_HOUR + self.wait)
        )
        late_df = bucketed_df.where(~is_on_time.eqNullSafe(True))
        self.late_rows.replace_partitions(late_df.withColumn("batch", lit(batch_id)))
        self._timely.add(bucketed_df.where(is_on_time), batch_id)
        self.frontier.advance(batch_df)
        if watermark := self.frontier.progress(MESSAGES).settled:
            self._close_through(watermark - QUARTER_HOUR - self.wait, is_open, batch_id)

    def read(self) -> DataFrame:
        return self.buckets.read().drop("log_rows")

    def open_buckets(self) -> DataFrame:
        """Return the partial aggregates of buckets that are not yet closed."""
        return self._timely.table.read(self._open_months()).where(self._is_open())

    def accounting(self) -> DataFrame:
        """Return the ``closed_rows``, ``open_rows`` and ``late_rows`` counts for each ``ts``."""
        dfs_by_status = {
            "closed_rows": self.buckets.read(),
            "open_rows": self.open_buckets(),
            "late_rows": with_time_bucket(self.late_rows.read()).withColumn(
                "log_rows", lit(1)
            ),
        }
        count_dfs = [
            df.select("ts", df.log_rows.alias(name))
            for name, df in dfs_by_status.items()
        ]
        totals = [zeroifnull(F.sum(name)).alias(name) for name in dfs_by_status]
        return union_all(count_dfs).groupBy("ts").agg(*totals)

    def restatements(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return corrected metrics for buckets with late rows, and the undercount of each metric.

        Uses the late rows and the membership index, so the log is not rescanned. A late sender who
        also had an on-time message does not count as missed. ``time_range`` filters on bucket start.
        """
        late_df = with_time_bucket(self.late_rows.read())
        restated_df = self._timely.preview(
            late_df.where(time_range.holds("ts")) if time_range else late_df
        )
        missed_cols = [
            col(f"{metric}_gain").alias(name)
            for metric, name in _MISSED_COLUMN_NAMES.items()
        ]
        return restated_df.select("ts", *_MISSED_COLUMN_NAMES, *missed_cols)

    def _close_through(self, cutoff: datetime, is_open: Column, batch_id: int) -> None:
        months = [
            month for month in self._open_months() if month <= cutoff.date().isoformat()
        ]
        due_df = self._timely.table.read(months).where(is_open & (col("ts") <= cutoff))
        self.buckets.add(due_df, months, batch_id)

    def _open_months(self) -> list[str]:
        last_closed_month = max(self.buckets.groups(), default="")
        return [
            month
            for month in self._timely.table.partitions()
            if month >= last_closed_month
        ]

    def _is_open(self) -> Column:
        """Return a predicate that is true when ``ts`` is after the latest closed bucket."""
        if not (months := self.buckets.groups()):
            return lit(True)
        (last_closed_micros,) = (
            self.buckets.read([max(months)]).agg(unix_micros(F.max("ts"))).first()
        )
        return col("ts") > from_micros(last_closed_micros)
