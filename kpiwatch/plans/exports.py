"""Loads raw export lines into typed log tables and quarantines invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kpiwatch.domain import SERVICES
from kpiwatch.functions.columns import union_all
from kpiwatch.operators.activity import with_event_date
from kpiwatch.runtime import staged
from kpiwatch.sinks.tables import Table
from kpiwatch.sources.exports import HEADER, OK, parse_lines
from kpiwatch.sources.schemas import log_schema


class ExportTables:
    """One table of valid rows per service, plus a quarantine table. All include ``line_id``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        def build_log_table(service: str) -> Table:
            schema = f"line_id long, {log_schema(service).toDDL()}, event_date date"
            return Table(spark, f"{base_path}/{service}", schema, ("event_date",))

        self.spark = spark
        self.accepted = {service: build_log_table(service) for service in SERVICES}
        self.quarantine = Table(
            spark,
            f"{base_path}/quarantine",
            "line_id long, service string, file_name string, line string, status string",
            ("status",),
        )

    def load(self, lines: DataFrame) -> None:
        """Parse ``lines`` once and write the results."""
        with staged(parse_lines(lines), self.spark) as parsed:
            self.store(parsed)

    def store(self, parsed: DataFrame) -> None:
        """Insert valid lines and quarantine invalid ones, skipping headers and existing lines."""
        status = col("status")
        for service, table in self.accepted.items():
            valid_rows = parsed.where((status == OK) & (col("service") == service))
            table.insert_missing(with_event_date(valid_rows), ["line_id"])
        self.quarantine.insert_missing(
            parsed.where(~status.isin(OK, HEADER)), ["line_id"]
        )

    def read(self) -> DataFrame:
        """Return all accepted and quarantined lines with their status."""
        accepted = union_all(table.read() for table in self.accepted.values())
        return union_all(
            [accepted.withColumn("status", lit(OK)), self.quarantine.read()]
        )
