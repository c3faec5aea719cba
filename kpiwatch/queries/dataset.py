"""Readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.clock import TimeRange
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.operators.layout import each_series
from kpiwatch.operators.series import with_finite_values
from kpiwatch.sources import schemas
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source

# Default as-of timestamp for queries, fixed so that results are reproducible.
DEFAULT_CLOCK = datetime(2025, 3, 24, 11, 7, tzinfo=UTC)
# Default time zone for queries that use local dates.
DEFAULT_ZONE = "America/New_York"

_SCHEMAS = {
    "export_lines": schemas.EXPORT_LINES,
    "metric_points": schemas.METRIC_POINTS,
    "metric_revisions": schemas.METRIC_REVISIONS,
    "monitor_rules": schemas.MONITOR_RULES,
    "incident_labels": schemas.INCIDENT_LABELS,
    "job_runs": schemas.JOB_RUNS,
}


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema."""

    spark: SparkSession
    folder: str

    @property
    def logs(self) -> Logs:
        """The feed and message log sources."""
        return Logs(self._source("feed_actions"), self._source("message_actions"))

    def feed(
        self, span: TimeRange | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read the feed log."""
        return self.logs.read(self.spark, FEED, span, extra)

    def messages(
        self, span: TimeRange | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read the message log."""
        return self.logs.read(self.spark, MESSAGES, span, extra)

    def events(
        self, span: TimeRange | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Return the union of both logs, with a ``service`` column identifying each row's log."""
        return self.logs.events(self.spark, span, extra)

    def table(self, name: str) -> DataFrame:
        """Read a non-log table without transforming it."""
        return self._source(name).read(self.spark, _SCHEMAS[name])

    def points(self) -> DataFrame:
        """Read the metric points, keeping duplicates and replacing non-finite values with null."""
        return with_finite_values(self.table("metric_points"))

    def each_series(
        self, operator: Callable[..., DataFrame], **options: object
    ) -> DataFrame:
        """Apply a series operator to the deduplicated points of each metric."""
        return each_series(self.points(), partial(operator, **options))

    def _source(self, name: str) -> Source:
        return Source(f"{self.folder}/{name}.parquet")
