"""Log retention: archives daily metrics, then detaches partitions that jobs no longer read."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kpiwatch.clock import TimeRange
from kpiwatch.domain import FEED
from kpiwatch.functions import measures
from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.operators.monitoring import LOOKBACK_DAYS
from kpiwatch.plans.log_store import LogStore
from kpiwatch.runtime import staged
from kpiwatch.sinks.tables import Table

_DAY_KEY = ["event_date", "service"]


class LogExpiry:
    """Expires log store partitions and maintains an archive of their daily metrics."""

    def __init__(self, store: LogStore, archive_path: str) -> None:
        schema = "service string, event_date date, dau long, actions long, likes long, views long"
        self.store = store
        self.archive = Table(store.spark, archive_path, schema, ("service",))

    def clean_up(
        self, as_of: datetime, retention_days: Mapping[str, int] = LOOKBACK_DAYS
    ) -> list[tuple[str, date]]:
        """Archive and then detach partitions more than ``retention_days`` before ``as_of``'s date.

        Rows with a null date are retained, and archived metrics are never overwritten. A retry
        completes an interrupted run. No files are deleted: the returned (service, day) pairs
        identify the directories that storage lifecycle rules may now remove.
        """
        cutoffs = {
            name: lit(TimeRange.lookback(as_of, n).first_day)
            for name, n in retention_days.items()
        }
        expired_rows = self.store.read().where(
            col("event_date") < as_map(cutoffs)[col("service")]
        )
        with staged(
            _aggregate_daily_metrics(expired_rows), self.store.spark
        ) as metrics:
            self.archive.insert_missing(metrics, _DAY_KEY)
            expired_partitions = sorted(
                map(tuple, metrics.select("service", "event_date").collect())
            )
        for service, day in expired_partitions:
            self.store.detach_day(service, day)
        return expired_partitions

    def daily_figures(self) -> DataFrame:
        """Return all daily metrics, with an ``archived`` flag and the store's ``raw_rows`` count.

        An archived day that still has raw rows indicates an interrupted cleanup.
        """
        archived = self.archive.read()
        live = _aggregate_daily_metrics(self.store.read())
        with_raw_counts = archived.join(
            live.select(*_DAY_KEY, "raw_rows"), _DAY_KEY, "left"
        ).fillna(0, "raw_rows")
        unarchived = live.join(archived, _DAY_KEY, "left_anti").withColumn(
            "archived", lit(False)
        )
        return unarchived.unionByName(with_raw_counts.withColumn("archived", lit(True)))

    def removable_files(self) -> DataFrame:
        """List ``service, event_date, path, bytes`` for files that lifecycle rules may delete.

        Their partitions are archived and detached, so jobs no longer read them.
        """
        attached = self.store.read().select(*_DAY_KEY).distinct()
        detached = (
            self.archive.read().select(*_DAY_KEY).join(attached, _DAY_KEY, "left_anti")
        )
        return self.store.files().join(detached, ["service", "event_date"], "left_semi")


def _aggregate_daily_metrics(events: DataFrame) -> DataFrame:
    aggs = {
        "raw_rows": F.count("*"),
        "dau": measures.count_distinct_users(),
        "actions": measures.count_user_actions(),
    }
    is_feed = col("service") == FEED
    aggs |= {
        name: when(is_feed, count) for name, count in measures.reaction_counts().items()
    }
    return events.groupBy(*_DAY_KEY).agg(*alias_columns(aggs))
