"""Streaming ingestion of export lines, with line counts per file and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.columns import union_all
from kpiwatch.plans.exports import ExportTables
from kpiwatch.runtime import staged
from kpiwatch.sinks.snapshots import SnapshotTable, hash_shard
from kpiwatch.sources.exports import parse_lines
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXPORT_LINES
from kpiwatch.streaming.job import StreamJob

_LINE_COUNT_KEY = ("file_name", "status")
_LINE_COUNT_SCHEMA = "file_name string, status string, line_count long, first_line_id long, latest_time timestamp"


class ExportStream(StreamJob):
    """Runs each micro-batch through the batch loader. The streaming query itself is stateless."""

    def __init__(
        self, spark: SparkSession, lines: Source, folder: str, shards: int = 8
    ) -> None:
        super().__init__(spark, folder)
        self.lines = lines
        self.tables = ExportTables(spark, folder)
        self.tally = SnapshotTable(
            spark,
            f"{folder}/tally",
            _LINE_COUNT_SCHEMA,
            _LINE_COUNT_KEY,
            hash_shard("file_name", shards),
        )

    def stream(self) -> DataFrame:
        return self.lines.stream(self.spark, EXPORT_LINES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(parse_lines(batch_df), self.spark) as parsed_df:
            self.tables.store(parsed_df)
            stat_exprs = (
                "1 AS line_count",
                "line_id AS first_line_id",
                "time AS latest_time",
            )
            self.tally.merge(
                _merge_line_counts(parsed_df.selectExpr(*_LINE_COUNT_KEY, *stat_exprs)),
                _merge_line_counts,
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.tally.read()


def _merge_line_counts(*tallies: DataFrame) -> DataFrame:
    return (
        union_all(tallies)
        .groupBy(*_LINE_COUNT_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_line_id").alias("first_line_id"),
            F.max("latest_time").alias("latest_time"),
        )
    )
