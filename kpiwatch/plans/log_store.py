"""Stores both logs in one catalog table, partitioned by service and event date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kpiwatch.clock import TimeRange
from kpiwatch.domain import SERVICES
from kpiwatch.functions.timegrid import utc_date
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXTRA_LOG_COLUMNS

_PARTITION_COLUMNS = ("service", "event_date")


@dataclass(frozen=True)
class LogStore:
    """A catalog table that supports partition pruning by date and reloading individual days."""

    spark: SparkSession
    name: str

    def create(self, logs: Logs, path: str) -> None:
        """Create the table from both logs. Rows without a time go to the null date partition.

        Logs are ordered by arrival, so most rows in a task share a date and are written without a
        shuffle. Only rows ingested on a different date are rebalanced, to avoid small files.
        """
        events = logs.events(self.spark, extra=list(EXTRA_LOG_COLUMNS))
        events = events.withColumn("event_date", utc_date("time"))
        is_same_day = col("event_date").eqNullSafe(utc_date("ingested_at"))
        late_events = events.where(~is_same_day).hint("rebalance", *_PARTITION_COLUMNS)
        rows = events.where(is_same_day).unionByName(late_events)
        rows.write.saveAsTable(
            self.name, "parquet", partitionBy=list(_PARTITION_COLUMNS), path=path
        )

    def reload_day(self, logs: Logs, service: str, day: date) -> None:
        """Overwrite one partition with the current source data, even if that is empty."""
        rows = logs.read(
            self.spark, service, TimeRange.of_day(day), list(EXTRA_LOG_COLUMNS)
        )
        partition = _partition_spec(service, day)
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({partition}) SELECT * FROM {{rows}}",
            args={"table": self.name},
            rows=rows.to(self.read().drop(*_PARTITION_COLUMNS).schema),
        )

    def detach_day(self, service: str, day: date) -> None:
        """Drop one partition from the catalog without deleting its files."""
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not an external table, so its files would be deleted"
            )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS PARTITION ({_partition_spec(service, day)})",
            args={"table": self.name},
        )

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self.spark.table(self.name)

    def files(self) -> DataFrame:
        """List ``service, event_date, path, bytes`` for all data files, including detached ones."""
        metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table)", args={"table": self.name}
        )
        location = metadata.where("col_name = 'Location'").first()["data_type"]
        data_files = self.spark.read.load(
            location, "binaryFile", pathGlobFilter="*.parquet"
        )
        return data_files.select(
            *_PARTITION_COLUMNS, "path", col("length").alias("bytes")
        )

    def logs(self) -> Logs:
        """Return the stored logs as sources that any job can read."""

        def build_source(service: str) -> Source:
            condition = f"service = '{service}'"
            return Source(
                self.name, "table", day_column="event_date", condition=condition
            )

        return Logs(*map(build_source, SERVICES))


def _partition_spec(service: str, day: date) -> str:
    return f"service = '{service}', event_date = '{day.isoformat()}'"
