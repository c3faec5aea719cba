"""Daily sketches for estimating distinct users over any date range without rescanning the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hll_union_agg

from kpiwatch.operators import sketches
from kpiwatch.sinks.snapshots import SnapshotTable

_KEY = ("service", "event_date")


class AudienceStore:
    """Stores one bounded-size HyperLogLog sketch per service and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "service string, event_date date, sketch binary"
        self.table = SnapshotTable(spark, path, schema, _KEY, col("event_date"))

    def summarise(self, events: DataFrame) -> None:
        """Merge the users in ``events`` into the stored sketches.

        ``events`` may be any subset of the logs, such as one service or only late rows. Adding the
        same user again has no effect, so loads are idempotent.
        """

        def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            merged_sketch = hll_union_agg("sketch").alias("sketch")
            return existing.unionByName(incoming).groupBy(*_KEY).agg(merged_sketch)

        self.table.merge(sketches.build_audience_sketches(events), merge_sketches)

    def audiences(self, window_days: int = 7) -> DataFrame:
        """Estimate active users for each day and for the ``window_days`` days ending on it."""
        return sketches.rolling_audience(self.table.read(), window_days)
