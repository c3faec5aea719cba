"""Output tables consumed by chat bots and dashboards.

A run produces a fixed number of messages and fixed-length charts, regardless of log volume. Every
row is tagged with its run and revision, and no revision modifies another's rows. Read a table
through ``Destination.delivered`` to see only completed revisions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from kpiwatch.folders import Folder
from kpiwatch.functions.columns import union_all
from kpiwatch.functions.timegrid import utc_date
from kpiwatch.runtime import empty_dataframe, run_concurrently
from kpiwatch.sinks.revisions import REVISION_SCHEMA, Run
from kpiwatch.sinks.tables import Table

_REVISION_KEY_SCHEMA = "run_id string, channel string, revision int"
TEXT_SCHEMA = (
    f"{_REVISION_KEY_SCHEMA}, subject string, ts timestamp, text string, "
    "score int, value double, previous double, direction string, deviation double, day date"
)
CHART_SCHEMA = (
    f"{_REVISION_KEY_SCHEMA}, subject string, chart string, series string, "
    "x timestamp, y double, y_low double, y_high double"
)
MANIFEST_SCHEMA = (
    f"{_REVISION_KEY_SCHEMA}, part string, subject string, ts timestamp, item string, position int, "
    "kind string, title string, x_label string, y_label string, legend string, points long"
)
VERDICT_SCHEMA = (
    f"{_REVISION_KEY_SCHEMA}, metric string, ts timestamp, value double, expected double, score int, "
    "alert_change string"
)

SUMMARY = "summary"
ALERT = "alert"
WITHDRAWAL = "withdrawal"
_KINDS = (SUMMARY, ALERT, WITHDRAWAL)

REVISION_KEY = ("run_id", "channel", "revision")
_TOPIC = ("subject", "ts", "channel")


@dataclass(frozen=True)
class Destination:
    """A job's output folder and the channel that receives its messages."""

    folder: str
    channel: str = "default"

    @property
    def revisions_folder(self) -> str:
        """The folder containing one JSON commit marker per completed revision."""
        return f"{self.folder}/revisions"

    def outbox(self, spark: SparkSession) -> Table:
        """Return the outbox table. ``subject`` is a service or metric, ``ts`` its day or bucket."""
        return Table(
            spark,
            f"{self.folder}/outbox",
            f"{TEXT_SCHEMA}, kind string",
            ("kind", "day"),
        )

    def texts_of_days(self, spark: SparkSession, days: Collection[date]) -> DataFrame:
        """Read messages whose ``ts`` falls on the given UTC dates, pruning other partitions."""
        return union_all(self._texts(spark, kind).read(days) for kind in _KINDS)

    def charts(self, spark: SparkSession) -> Table:
        """Return the chart points table. Only stacked charts have ``y_low`` and ``y_high``."""
        return self._by_revision(spark, "charts", CHART_SCHEMA)

    def manifest(self, spark: SparkSession) -> Table:
        """Return the table of display order, titles and labels for messages and charts."""
        return self._by_revision(spark, "manifest", MANIFEST_SCHEMA)

    def verdicts(self, spark: SparkSession) -> Table:
        """Return the table of scheduled check results per revision and metric, alerting or not."""
        return self._by_revision(spark, "check_verdicts", VERDICT_SCHEMA)

    def revisions(self, spark: SparkSession) -> DataFrame:
        """Return metadata for completed revisions, flagging each run's latest as ``is_current``."""
        completed_df = empty_dataframe(spark, REVISION_SCHEMA)
        if Folder(spark, self.revisions_folder).exists():
            completed_df = spark.read.json(self.revisions_folder, REVISION_SCHEMA)
        latest_revision = F.max("revision").over(
            Window.partitionBy("run_id", "channel")
        )
        return completed_df.withColumn("is_current", col("revision") == latest_revision)

    def delivered(self, table: Table) -> DataFrame:
        """Return the rows of completed revisions in ``table``, joined with revision metadata."""
        return table.read().join(self.revisions(table.spark), list(REVISION_KEY))

    def run(self, spark: SparkSession, run_id: str) -> Run:
        """Return the ``Run`` that tracks the revisions of ``run_id`` on this channel."""
        return Run(
            spark, run_id, self.channel, f"{self.folder}/runs", self.revisions_folder
        )

    def unclaimed(self, texts_df: DataFrame, kind: str) -> DataFrame:
        """Drop messages whose subject and timestamp were already posted by another run.

        This prevents duplicate alerts when a later run evaluates the same bucket. Reruns are
        explicitly requested, so their messages are never suppressed.
        """
        outgoing_df = self._addressed(texts_df)
        posted_df = self._texts(texts_df.sparkSession, kind).near(outgoing_df, _TOPIC)
        run_ids_df = posted_df.groupBy(*_TOPIC).agg(
            collect_set("run_id").alias("authors")
        )
        can_post = "authors is null or array_contains(authors, run_id) or revision > 1"
        return (
            outgoing_df.join(run_ids_df, list(_TOPIC), "left")
            .where(can_post)
            .select(*texts_df.columns)
        )

    def deliver(
        self,
        texts_by_kind: Mapping[str, DataFrame],
        points_df: DataFrame,
        manifest_df: DataFrame,
        verdicts: DataFrame | None = None,
    ) -> None:
        """Write a revision's outputs concurrently. They are uncommitted until it is complete."""
        spark = points_df.sparkSession
        outputs = {self.charts(spark): points_df, self.manifest(spark): manifest_df}
        if verdicts is not None:
            outputs[self.verdicts(spark)] = verdicts
        writes = [
            partial(self.post, texts_df, kind)
            for kind, texts_df in texts_by_kind.items()
        ]
        run_concurrently(
            spark, writes + [partial(self._store, *pair) for pair in outputs.items()]
        )

    def post(self, texts_df: DataFrame, kind: str) -> None:
        """Append messages (``run_id, revision, subject, ts, text``) not already in the outbox."""
        outbox = self._texts(texts_df.sparkSession, kind)
        outbox.insert_missing(
            self._addressed(texts_df), (*_TOPIC, "run_id", "revision")
        )

    def _store(self, table: Table, df: DataFrame) -> None:
        """Write each ``run_id, revision`` in ``df``, overwriting rows from earlier attempts."""
        table.replace_partitions(df.withColumn("channel", lit(self.channel)))

    def _by_revision(self, spark: SparkSession, name: str, schema: str) -> Table:
        return Table(
            spark, f"{self.folder}/{name}", schema, REVISION_KEY, small_writes=True
        )

    def _texts(self, spark: SparkSession, kind: str) -> Table:
        """Return a separate table per kind, so the report and monitor jobs can run concurrently."""
        folder = f"{self.folder}/outbox/kind={kind}"
        return Table(spark, folder, TEXT_SCHEMA, ("day",), small_writes=True)

    def _addressed(self, texts_df: DataFrame) -> DataFrame:
        return texts_df.withColumns(
            {"channel": lit(self.channel), "day": utc_date("ts")}
        )
