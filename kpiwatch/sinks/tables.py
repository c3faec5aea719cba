"""Plain partitioned Parquet tables, which any Parquet reader can open."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from kpiwatch.folders import Folder
from kpiwatch.runtime import empty_dataframe


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. Supports one writer at a time.

    Attributes:
        schema: The DDL schema, including partition columns. Missing columns are written as null.
        partition_by: Low-cardinality partition columns, such as a date or run ID.
        small_writes: Whether every write is small enough to coalesce into a single task.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    small_writes: bool = False

    def __post_init__(self) -> None:
        if not self.partition_by:
            raise ValueError(
                "without partitions, replacing one would replace the whole folder"
            )

    def read(self, partition_values: Collection[object] | None = None) -> DataFrame:
        """Read the table, optionally filtering the first partition column to ``partition_values``.

        Files in other partitions are not listed. A table that does not exist yet reads as empty.
        """
        folder = Folder(self.spark, self.path)
        if partition_values is None:
            paths = [self.path] if folder.exists() else []
        else:
            partition_dirs = {
                f"{self.partition_by[0]}={value}" for value in partition_values
            }
            paths = [
                f"{self.path}/{name}"
                for name in folder.names()
                if unquote(name) in partition_dirs
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.to(StructType.fromDDL(self.schema))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read rows that could match a key in ``df``, pruning by partition and key range.

        Each key must always map to the same non-null partition.
        """
        if not Folder(self.spark, self.path).exists():
            return empty_dataframe(self.spark, self.schema)
        pruning_aggs = collect_set(self.partition_by[0]), F.min(keys[0]), F.max(keys[0])
        partition_values, min_key, max_key = df.agg(*pruning_aggs).first()
        return self.read(partition_values).where(col(keys[0]).between(min_key, max_key))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows with new keys, leaving existing rows unchanged. Evaluates ``df`` twice."""
        new_df = df.join(self.near(df, keys), list(keys), "left_anti")
        self._writer(new_df).parquet(self.path, mode="append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(StructType.fromDDL(self.schema))
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        df = (
            df.coalesce(1)
            if self.small_writes
            else df.hint("rebalance", *self.partition_by)
        )
        return df.write.partitionBy(*self.partition_by)
