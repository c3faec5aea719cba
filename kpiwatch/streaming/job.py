"""Base classes for streaming jobs, providing checkpointing and run modes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kpiwatch.clock import to_micros
from kpiwatch.folders import Folder
from kpiwatch.runtime import is_local, set_defaults

# Prevents jobs started from different threads from picking up each other's session config.
_START_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 0.2


class StreamJob(ABC):
    """A streaming job whose checkpoint and output tables are stored under one ``folder``.

    Spark may replay the last micro-batch after a restart, so ``store`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._progress_folder = f"{folder}/progress"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return self._start(self.store, **trigger)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _input(self) -> DataFrame:
        return self.stream()

    def _start(
        self, on_batch: Callable[[DataFrame, int], None], **trigger: str | bool
    ) -> StreamingQuery:
        writer = self._input().writeStream.foreachBatch(on_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        with _START_LOCK, _local_shuffle_partitions(self.spark):
            return writer.start(checkpointLocation=self._progress_folder)


class HeartbeatStreamJob(StreamJob):
    """A streaming job that also runs scheduled work, even when no new data arrives.

    The query includes a heartbeat: a second source that adds no rows but forces a micro-batch on
    every trigger.
    """

    @abstractmethod
    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, which may be empty."""

    @abstractmethod
    def act(self, now: datetime | None) -> bool:
        """Run due work and return whether all of it is done. ``now`` is None without a clock."""

    def is_finished(self) -> bool:
        """Return whether the job is complete, with no future work to schedule."""
        return False

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take(batch_df, batch_id)
        self.act(None)

    def follow(
        self, clock: Iterable[datetime], interval: timedelta = timedelta(0)
    ) -> None:
        """Trigger a micro-batch every ``interval``, taking each batch's time from ``clock``.

        The query stops when the job is finished, or when ``clock`` is exhausted and all work due
        by its last tick is done.
        """
        ticks, stop_event = iter(clock), threading.Event()
        now = next(ticks, None)
        ticks = chain([now], ticks)
        # The first batch after a restart may be a replay, which excludes data that arrived since.
        may_be_replay = Folder(self.spark, self._progress_folder).exists()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal now, may_be_replay
            if may_be_replay or stop_event.is_set():
                may_be_replay = False
                self.take(batch_df, batch_id)
                return
            tick = next(ticks, None)
            now = tick or now
            self.take(batch_df, batch_id)
            if (self.act(now) and not tick) or self.is_finished():
                stop_event.set()

        query = self._start(
            process_batch, processingTime=f"{to_micros(interval)} microseconds"
        )
        try:
            while not stop_event.wait(_POLL_INTERVAL_SECONDS):
                if not query.isActive:
                    query.awaitTermination()
                    return
        finally:
            query.stop()

    def _input(self) -> DataFrame:
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.stream().unionByName(
            heartbeat_df.where("false").select(), allowMissingColumns=True
        )


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to one shuffle partition per core in local mode.

    A streaming query keeps the configuration it was started with.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    applied_keys = set_defaults(spark, shuffle_conf if is_local(spark) else {})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
