"""Copy-on-write Parquet tables with atomic updates.

Overwriting a partition with rows derived from it risks data loss if the job fails mid-write.
Instead, an update writes the affected partitions to a new folder, then commits a small versioned
metadata file mapping each partition to its folder. Readers see the previous snapshot until that
commit, and no file is ever overwritten. A long-running job deletes the folders it wrote once no
recent version references them, but never deletes folders written by earlier runs.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kpiwatch.folders import Folder, resolve_hadoop_path
from kpiwatch.runtime import (
    PARQUET_TIMESTAMP_SETTINGS,
    lent_defaults,
    empty_dataframe,
    staged,
    get_rows_per_task,
    num_partitions_for_rows,
)

_PARTITION_COLUMN = "snapshot_part"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: the folder of each partition and the last applied micro-batch ID."""

    version: int = 0
    last_batch: int = -1
    folders: dict[str, str] = field(default_factory=dict)

    def writes(self) -> set[str]:
        """Return the data folders, one per write, that this snapshot references."""
        return {folder.rpartition("/")[0] for folder in self.folders.values()}


def hash_shard(column: str, num_shards: int) -> Column:
    """Return a hash partitioning expression for tables whose key has no date component."""
    return pmod(xxhash64(column), lit(num_shards))


@dataclass(frozen=True, eq=False)
class SnapshotTable:
    """A versioned table with a primary key. Supports one writer at a time.

    Attributes:
        schema: The table schema as a DDL string.
        keys: Primary key columns; must not be null.
        partition: A low-cardinality expression over the keys, such as their date.
        grace_versions: The number of subsequent updates for which a version stays readable.
        sorted_files: Whether each file is sorted by the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition: Column
    grace_versions: int = 30
    sorted_files: bool = False
    # Maps each folder written by this instance to the last version that referenced it.
    _last_used: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot.

        Version numbers are contiguous, so an exponential search finds it in few existence checks.
        """
        versions = self._versions()

        def is_missing(version: int) -> bool:
            return not versions.exists(_file_name(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return Snapshot()
        return Snapshot(**json.loads(versions.read_text(_file_name(latest_version))))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) from the latest snapshot."""
        return self._read(self.snapshot(), partitions)

    def partitions(self) -> list[str]:
        """Return the sorted names of the stored partitions."""
        return sorted(self.snapshot().folders)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        return rows.agg(collect_set(self.partition.cast("string"))).first()[0]

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(self.keys), "left_anti"
            ).unionByName(updates_df)

        self.merge(self._typed(rows), apply_upsert, batch_id)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` must have the table's columns and unique keys; an initial load is written
        as is. Streaming callers pass ``batch_id``. Batches that were already applied are skipped,
        so ``merge_fn`` can accumulate totals without double counting.
        """
        current = self.snapshot()
        if current.version == 0 and batch_id is None:
            self.replace([], updates_df)
        elif batch_id is None or batch_id > current.last_batch:
            with staged(updates_df, self.spark) as staged_df:
                if partitions := self.partitions_of(staged_df):
                    self.replace(
                        partitions,
                        merge_fn(self._read(current, partitions), staged_df),
                        batch_id,
                    )

    def replace(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        batch_id: int | None = None,
        size: int = 0,
    ) -> None:
        """Atomically replace ``partitions`` with ``rows``, which may be derived from them.

        ``size`` is an upper bound on the row count, if known. Above the per-task limit, rows are
        range-partitioned by key, so a large partition produces more files instead of larger sorts.
        """
        current = self.snapshot()
        retained_folders = {
            name: current.folders[name] for name in current.folders.keys() - partitions
        }
        folder = f"data/{uuid.uuid4().hex}"
        last_batch = current.last_batch if batch_id is None else batch_id
        updated = Snapshot(
            current.version + 1,
            last_batch,
            retained_folders | self._write(rows, folder, size),
        )
        self._versions().publish_text(
            _file_name(updated.version), json.dumps(asdict(updated))
        )
        self._last_used[folder] = updated.version
        self._remove_own_unused(updated)

    def superseded(self) -> list[str]:
        """Return the data folders that the latest snapshot does not reference.

        They are safe to delete when no update is running and no reader is using an older version.
        """
        data_folders = {
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(data_folders - self.snapshot().writes())
        ]

    def _remove_own_unused(self, current: Snapshot) -> None:
        referenced_folders = current.writes()
        for folder, version in list(self._last_used.items()):
            if folder in referenced_folders:
                self._last_used[folder] = current.version
            elif version + self.grace_versions < current.version:
                fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{folder}")
                fs.delete(path, True)
                del self._last_used[folder]

    def _read(self, snapshot: Snapshot, partitions: Sequence[str] | None) -> DataFrame:
        names = (
            snapshot.folders
            if partitions is None
            else snapshot.folders.keys() & partitions
        )
        paths = [f"{self.path}/{snapshot.folders[name]}" for name in sorted(names)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, folder: str, size: int) -> dict[str, str]:
        """Write ``rows`` to a new folder and return the relative path of each partition."""
        output_df = self._typed(rows).withColumn(
            _PARTITION_COLUMN, self.partition.cast("string")
        )
        if size > get_rows_per_task(self.spark):
            output_df = output_df.repartitionByRange(
                num_partitions_for_rows(self.spark, size), _PARTITION_COLUMN, *self.keys
            )
        else:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if self.sorted_files:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.keys)
        with lent_defaults(output_df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{folder}"
            )
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
