"""Tracks an ingestion-time watermark: the point up to which a stream has processed every log row.

Spark splits a backlog into micro-batches by file modification time. Files written concurrently are
not in ingestion order, so reading one row does not imply that earlier rows have been read. Final
output, such as a closed bucket or an anomaly result, must wait for the earliest unprocessed row.

Files that are still being written are not visible. When several loaders publish independently,
``file_lag`` is the maximum delay between a row's ingestion and its file becoming visible, and the
watermark trails the latest ingestion time by at least that much.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from kpiwatch.clock import from_micros
from kpiwatch.functions.columns import union_all
from kpiwatch.sinks.layers import LayeredTable
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.schemas import SOURCE_FILE_COLUMN

NO_LAG = timedelta(0)

_ARRIVAL = ("ingested_at", SOURCE_FILE_COLUMN)
_LEDGER_SCHEMA = "service string, file string, read boolean, arrival long"


@dataclass(frozen=True)
class Progress:
    """A log's latest processed (``newest``) and earliest unprocessed (``unread``) ingestion times."""

    newest: datetime | None = None
    unread: datetime | None = None
    file_lag: timedelta = NO_LAG

    @property
    def settled(self) -> datetime | None:
        """The watermark: the log has reached this time, and all rows ingested earlier are processed."""
        if not (timestamps := [ts for ts in (self.newest, self.unread) if ts]):
            return None
        visibility_cutoff = max(timestamps) - self.file_lag
        return min(visibility_cutoff, self.unread or visibility_cutoff)


class _LedgerEntry(NamedTuple):
    """A file and its ingestion time in microseconds: the latest if ``read``, else the earliest."""

    service: str
    file: str
    read: bool
    arrival: int | None


class ArrivalFrontier:
    """Streams the logs of ``services`` and tracks their watermarks in a file ledger.

    Files delivered together may be processed in any order, across any number of micro-batches. A
    file deferred to a later batch has its ``ingested_at`` column scanned once in advance. The ledger
    has one row per file, like the file listing Spark already performs for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        logs: Logs,
        services: Sequence[str],
        folder: str,
        file_lag: timedelta = NO_LAG,
    ) -> None:
        if file_lag < NO_LAG:
            raise ValueError("file_lag must not be negative")
        self.spark = spark
        self.logs = logs
        self.services = services
        self.file_lag = file_lag
        self._ledger = LayeredTable(
            spark, folder, _LEDGER_SCHEMA, col("service"), ("file",)
        )
        self._entries: dict[tuple[str, str], _LedgerEntry] = {}
        self._version = 0

    def stream(self) -> DataFrame:
        """Stream the log rows with ``service``, ``ingested_at`` and their source file path."""
        return union_all(
            self.logs.stream(self.spark, service, _ARRIVAL).withColumn(
                "service", lit(service)
            )
            for service in self.services
        )

    def advance(self, batch_df: DataFrame) -> None:
        """Mark a complete micro-batch from ``stream`` as processed, and discover pending files.

        A pending file that has been deleted no longer holds back the watermark.
        """
        updates = _collect_ledger_entries(batch_df, True, F.max("ingested_at"))
        entries = [*self._current().values(), *updates]
        for service in self.services:
            entries_by_file = {
                entry.file: entry for entry in entries if entry.service == service
            }
            current_files = self.logs.source(service).files(self.spark)
            if new_files := current_files - entries_by_file.keys():
                updates += self._read_ahead(service, sorted(new_files))
            deleted = [
                entries_by_file[file] for file in entries_by_file.keys() - current_files
            ]
            updates += [
                entry._replace(read=True, arrival=None)
                for entry in deleted
                if not entry.read
            ]
        if updates:
            arrow_table = pa.Table.from_pylist([entry._asdict() for entry in updates])
            updates_df = self.spark.createDataFrame(arrow_table, _LEDGER_SCHEMA)
            self._ledger.add(updates_df, sorted({entry.service for entry in updates}))
            self._remember(updates)

    def progress(self, service: str) -> Progress:
        """Return the progress of one service's log as of the last ``advance`` call."""
        entries = [
            entry for entry in self._current().values() if entry.service == service
        ]
        timestamped = [entry for entry in entries if entry.arrival is not None]
        latest_read = max(
            (entry.arrival for entry in timestamped if entry.read), default=None
        )
        earliest_unread = min(
            (entry.arrival for entry in timestamped if not entry.read), default=None
        )
        timestamps = (
            micros if micros is None else from_micros(micros)
            for micros in (latest_read, earliest_unread)
        )
        return Progress(*timestamps, self.file_lag)

    def _read_ahead(self, service: str, files: list[str]) -> list[_LedgerEntry]:
        """Return an entry per pending file. Empty files have no ``arrival`` and never block progress."""
        df = self.logs.read(self.spark, service, extra=_ARRIVAL).where(
            col(SOURCE_FILE_COLUMN).isin(files)
        )
        entries = _collect_ledger_entries(
            df.withColumn("service", lit(service)), False, F.min("ingested_at")
        )
        empty_files = set(files) - {entry.file for entry in entries}
        return entries + [
            _LedgerEntry(service, file, False, None) for file in empty_files
        ]

    def _current(self) -> dict[tuple[str, str], _LedgerEntry]:
        """Return the ledger entries, cached so that a running job loads them only once."""
        if self._version != self._ledger.snapshot().version:
            self._remember(
                [
                    _LedgerEntry(**row)
                    for row in self._ledger.read().toArrow().to_pylist()
                ]
            )
        return self._entries

    def _remember(self, entries: list[_LedgerEntry]) -> None:
        self._entries |= {
            entry[:2]: entry for entry in sorted(entries, key=lambda e: e.read)
        }
        self._version = self._ledger.snapshot().version


def _collect_ledger_entries(
    df: DataFrame, is_read: bool, arrival_agg: Column
) -> list[_LedgerEntry]:
    files_df = df.groupBy("service", SOURCE_FILE_COLUMN).agg(
        lit(is_read), unix_micros(arrival_agg)
    )
    return [_LedgerEntry(*row) for row in files_df.collect()]
