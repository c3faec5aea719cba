"""Stores the history of metric points and merges inserts, updates and deletes into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from kpiwatch.functions.timegrid import utc_date
from kpiwatch.operators.series import with_finite_values
from kpiwatch.sinks.snapshots import SnapshotTable

_KEY = ["metric", "ts"]
_SCHEMA = (
    "metric string, ts timestamp, value double, "
    "deleted boolean, revised_at timestamp, revision_id long"
)


class MetricHistory:
    """A table with one row per metric point, partitioned by day.

    Each row records the revision that produced it, and deleted points are kept as tombstones, so
    an out-of-order revision can never overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA, tuple(_KEY), utc_date("ts"))

    def add_points(self, raw_points: DataFrame) -> None:
        """Insert points that are not already in the history."""

        def insert_missing(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.unionByName(incoming.join(existing, _KEY, "left_anti"))

        points = (
            with_finite_values(raw_points)
            .dropDuplicates(_KEY)
            .withColumn("deleted", lit(False))
        )
        self.table.merge(points.to(StructType.fromDDL(_SCHEMA)), insert_missing)

    def revise(self, revisions: DataFrame) -> None:
        """Upsert the latest revision of each point, unless the stored revision is as new or newer."""
        latest = F.max(struct(_revision_order().alias("rank"), "deleted", "value"))
        latest_revisions = (
            with_finite_values(revisions)
            .groupBy(*_KEY)
            .agg(latest.alias("won"))
            .select(*_KEY, "won.rank.*", "won.deleted", "won.value")
        )
        applied_revisions = (
            self.table.read(self.table.partitions_of(revisions))
            .where(col("revision_id").isNotNull())
            .select(*_KEY, _revision_order().alias("applied"))
        )
        is_newer = col("applied").isNull() | (_revision_order() > col("applied"))
        self.table.upsert(
            latest_revisions.join(applied_revisions, _KEY, "left").where(is_newer)
        )

    def read(self) -> DataFrame:
        """Return all non-deleted points; ``revision_id`` is null for points never revised."""
        return (
            self.table.read()
            .where(~col("deleted"))
            .select(*_KEY, "value", "revision_id")
        )


def _revision_order() -> Column:
    return struct("revised_at", "revision_id")
