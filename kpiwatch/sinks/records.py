"""Persisted results that are computed once and reused across retries of a run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kpiwatch.folders import Folder, resolve_hadoop_path

_METADATA_FILE = "record.json"


class AtomicTable:
    """A table that is committed atomically together with its metadata."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self._folder.exists(_METADATA_FILE)

    def write(
        self,
        df: DataFrame,
        properties: Mapping[str, object] | None = None,
        validate: Callable[[], None] | None = None,
    ) -> None:
        """Write, validate and commit ``df``. If ``validate`` raises, delete the written data."""
        data_dir = uuid.uuid4().hex
        df.write.parquet(f"{self.location}/{data_dir}")
        try:
            if validate:
                validate()
        except Exception:
            fs, path = resolve_hadoop_path(self.spark, f"{self.location}/{data_dir}")
            fs.delete(path, True)
            raise
        metadata = {
            "table": data_dir,
            "schema": df.schema.jsonValue(),
            "about": properties,
        }
        self._folder.publish_text(_METADATA_FILE, json.dumps(metadata))

    def about(self) -> dict:
        """Return the properties stored with the table."""
        return json.loads(self._folder.read_text(_METADATA_FILE))["about"]

    def read(self) -> DataFrame:
        """Read the committed rows."""
        metadata = json.loads(self._folder.read_text(_METADATA_FILE))
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(f"{self.location}/{metadata['table']}")


def recorded(df: DataFrame, location: str) -> DataFrame:
    """Read the table at ``location``, first writing ``df`` if nothing is committed there yet."""
    table = AtomicTable(df.sparkSession, location)
    if not table.exists():
        table.write(df)
    return table.read()
