"""Maintain each metric's latest score from a stream of late, out-of-order and duplicate points."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest

from kpiwatch.clock import DAY
from kpiwatch.functions.timegrid import bucket_start, shifted
from kpiwatch.operators.detector import (
    DEFAULTS,
    DetectorSettings,
    judge,
    get_latest_points,
)
from kpiwatch.operators.layout import each_series
from kpiwatch.operators.series import with_finite_values
from kpiwatch.runtime import broadcast_if_small, staged, transient_tables
from kpiwatch.sinks.layers import LayeredTable
from kpiwatch.sinks.snapshots import SnapshotTable, hash_shard
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import METRIC_POINTS
from kpiwatch.streaming.job import StreamJob

_POINT_KEY = ("metric", "ts")
_VERDICT_SCHEMA = "metric string, ts timestamp, value double, points long, score int"


class SeriesScoreStream(StreamJob):
    """Rescores a metric's latest point whenever any point arrives for that metric.

    The query is stateless. Points are appended to ``history``, sharded by metric, and each batch
    reads only the shards of its own metrics. Retention starts at midnight ``days`` days before a
    metric's latest point. Older points are ignored, even if resent, and are deleted when their
    layer is next compacted. ``shards`` must not change across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        points: Source,
        folder: str,
        settings: DetectorSettings = DEFAULTS,
        days: int = 21,
        shards: int = 8,
    ) -> None:
        super().__init__(spark, folder)
        self.points = points
        self.settings = settings
        self.days = days
        shard_col = hash_shard("metric", shards)
        history_schema = METRIC_POINTS.toDDL()
        self.history = LayeredTable(
            spark, f"{folder}/history", history_schema, shard_col, _POINT_KEY
        )
        self.verdicts = SnapshotTable(
            spark, f"{folder}/verdicts", _VERDICT_SCHEMA, ("metric",), shard_col
        )

    def stream(self) -> DataFrame:
        return with_finite_values(self.points.stream(self.spark, METRIC_POINTS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.verdicts.snapshot().last_batch:
            return
        metrics_df = batch_df.groupBy("metric").agg(F.max("ts").alias("arrived"))
        with transient_tables(self.spark), staged(
            metrics_df, self.spark
        ) as affected_df:
            shards_agg = collect_set(self.verdicts.partition.cast("string"))
            shards, min_metric, max_metric = affected_df.agg(
                shards_agg, F.min("metric"), F.max("metric")
            ).first()
            if shards:
                prev_verdicts_df = self.verdicts.read(shards)
                self.history.add(
                    batch_df,
                    shards,
                    batch_id,
                    partial(self._kept, verdicts=prev_verdicts_df),
                )
                points = self.history.read(shards).where(
                    col("metric").between(min_metric, max_metric)
                )
                self.verdicts.replace(
                    shards,
                    self._renewed(prev_verdicts_df, affected_df, points),
                    batch_id,
                )

    def read(self) -> DataFrame:
        return self.verdicts.read()

    def kept_points(self) -> DataFrame:
        """Return the deduplicated points within the retention window."""
        return self._kept(self.history.read(), self.verdicts.read())

    def _renewed(
        self, verdicts: DataFrame, affected_df: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Return ``verdicts`` with the metrics in ``affected_df`` rescored from ``points``."""
        joined_df = affected_df.join(verdicts, "metric", "left")
        latest_ts_df = joined_df.select(
            "metric", greatest("arrived", "ts").alias("newest")
        )
        series_df = points.join(broadcast_if_small(latest_ts_df), "metric").where(
            ~self._is_forgotten()
        )
        scored_df = each_series(
            series_df.drop("newest"), partial(judge, settings=self.settings)
        )
        unchanged_df = verdicts.join(affected_df, "metric", "left_anti")
        return unchanged_df.union(
            get_latest_points(scored_df).select(*unchanged_df.columns)
        )

    def _kept(self, points: DataFrame, verdicts: DataFrame) -> DataFrame:
        latest_ts_df = verdicts.select("metric", col("ts").alias("newest"))
        deduped_df = points.dropDuplicates(list(_POINT_KEY)).join(
            latest_ts_df, "metric", "left"
        )
        return deduped_df.where(~self._is_forgotten()).drop("newest")

    def _is_forgotten(self) -> Column:
        retention_cutoff = shifted(bucket_start("newest", DAY), -self.days * DAY)
        return (col("ts") < retention_cutoff).eqNullSafe(True)
