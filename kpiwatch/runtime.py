"""Spark session setup, shared scratch storage, and materialization of intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.types import StructType

from kpiwatch.folders import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK_SETTING = "spark.kpiwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Unlike the default INT96, this encoding is fast to write and read, and has the min/max
# statistics needed for predicate pushdown on timestamps.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_SMALL_ROW_COUNT = 5000
_TRANSIENT_FOLDER: ContextVar[str | None] = ContextVar("transient_folder", default=None)
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One job generates more classes than the default 100, and streams reuse them in each batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **PARQUET_TIMESTAMP_SETTINGS,
    # The detector is CPU-intensive, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
# Clean up shuffle files right after a write instead of waiting for garbage collection.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept custom sessions."""
    builder = SparkSession.builder.appName("kpiwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def lent_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like ``set_defaults``, but unset the applied settings on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kpiwatch-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning, and gives the
    optimizer accurate size statistics. It is deleted only if created inside ``transient_tables``.
    """
    spark = frame.sparkSession
    parent_dir = _TRANSIENT_FOLDER.get() or shared_folder(spark)
    return _write_and_read(frame, spark, f"{parent_dir}/result-{uuid.uuid4().hex}")


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[Materializer]:
    """On exit, delete all tables that ``materialize`` wrote in the block, including nested calls.

    Use the yielded function to materialize results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with _temporary_folder(spark) as folder:
        token = _TRANSIENT_FOLDER.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _TRANSIENT_FOLDER.reset(token)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    with _temporary_folder(spark) as folder:
        yield lambda frame: _write_and_read(
            frame, spark, f"{folder}/{uuid.uuid4().hex}"
        )


@contextmanager
def staged(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``frame`` and delete it on exit, so long-running jobs do not accumulate files.

    It is read back with ``spark`` because micro-batch sessions disable adaptive query execution.
    """
    with workspace(spark) as materializer:
        yield materializer(frame)


def broadcast_if_small(
    frame: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``frame`` if its measured size is within ``limit_bytes``.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    Inputs with only a few rows are inlined in the plan instead of being materialized.
    """
    head = frame.limit(_SMALL_ROW_COUNT + 1).toArrow()
    if head.num_rows <= _SMALL_ROW_COUNT and head.nbytes <= limit_bytes:
        return broadcast(frame.sparkSession.createDataFrame(head, frame.schema))
    frame = materialize(frame)
    size_bytes = frame.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(frame) if (size_bytes or 0) <= limit_bytes else frame


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run small jobs concurrently to improve cluster utilization. Wait for all before raising."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).limit(0)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for small CPU-heavy stages that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise ValueError(
            f"{ROWS_PER_TASK_SETTING} must be positive, not {rows_per_task}"
        )
    return rows_per_task


def num_partitions_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for a stage that holds ``row_count`` rows in memory.

    Spark sizes tasks by compressed bytes and never exceeds its shuffle partition count. That can
    put millions of narrow rows in one task, where each sort and aggregation buffers them again.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _SMALL_ROW_COUNT)
    )
    # Spark eliminates a repeated shuffle on the same keys only if there are multiple partitions.
    return max(math.ceil(row_count / get_rows_per_task(spark)), parallelism, 2)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    folder = scratch_folder(spark, "work")
    try:
        yield folder
    finally:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _write_and_read(frame: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    with lent_defaults(
        frame.sparkSession, _WRITE_SETTINGS | PARQUET_TIMESTAMP_SETTINGS
    ):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
