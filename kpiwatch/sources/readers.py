"""Input source definitions, with batch and streaming reads that enforce a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType

from kpiwatch.clock import TimeRange
from kpiwatch.sources.formats import READ_OPTIONS
from kpiwatch.sources.schemas import SOURCE_FILE_COLUMN, conform

BATCH_BYTES = 64 * 1024**3
# With the default maxFileAge, a stream silently skips files moved in a week after being written.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """An input dataset for a job.

    Attributes:
        location: A file or directory path, or a table name for the ``table`` and ``jdbc`` formats.
        format: ``parquet``, ``orc``, ``csv``, ``json``, ``table`` (the session's catalog),
            ``jdbc``, or any other format that Spark has a connector for.
        options: Spark reader options. Excluded from ``repr`` because they may contain passwords.
        day_column: The UTC date column the input is partitioned by. Enables partition pruning
            when reading a time range.
        condition: A SQL predicate that selects this input's rows from a shared table.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    day_column: str | None = None
    condition: str | None = None

    def where(self, condition: str) -> Source:
        """Return a copy of this source with an additional SQL filter."""
        return replace(self, condition=f"({self.condition or True}) AND ({condition})")

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        time_range: TimeRange | None = None,
    ) -> DataFrame:
        """Read the declared columns, optionally filtering ``time`` to ``time_range``."""
        raw_df = self._load(spark, schema)
        if time_range and self.day_column:
            raw_df = raw_df.where(
                col(self.day_column).between(time_range.first_day, time_range.last_day)
            )
        df = self._conform(raw_df, schema)
        return df.where(time_range.holds()) if time_range else df

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream the declared columns of existing and newly arriving rows.

        Micro-batches are limited to ``BATCH_BYTES`` unless ``options`` sets another limit. Files
        are batched by modification time, so order-sensitive jobs need an ``ArrivalFrontier``.
        """
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).options(
            **self._options()
        )
        if not any(name.lower().endswith("pertrigger") for name in self.options):
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if self.format == "table":
            return self._conform(reader.table(self.location), schema)
        source_schema = self._load(spark, schema).schema
        return self._conform(
            reader.load(self.location, self.format, source_schema), schema
        )

    def files(self, spark: SparkSession) -> set[str]:
        """List the current input files without opening them. Paths match ``SOURCE_FILE_COLUMN``."""
        if self.format == "table":
            spark.catalog.refreshTable(self.location)
            df = spark.table(self.location)
        else:
            df = spark.read.load(
                self.location, self.format, "unread string", **self._options()
            )
        return {path.replace(":///", ":/", 1) for path in df.inputFiles()}

    def _options(self) -> dict[str, str]:
        return {**READ_OPTIONS.get(self.format, {}), **self.options}

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        if SOURCE_FILE_COLUMN in schema.names:
            df = df.withColumn(SOURCE_FILE_COLUMN, col("_metadata.file_path"))
        filtered_df = df.where(self.condition) if self.condition else df
        return conform(filtered_df, schema, self.location)

    def _load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Load the input with its actual columns, so a missing column is not read as nulls."""
        reader = spark.read.options(**self._options())
        if self.format == "table":
            return reader.table(self.location)
        reader = reader.format(self.format)
        if self.format == "jdbc":
            return reader.option("dbtable", self.location).load()
        if self.format == "json":
            lines_df = spark.read.options(**self.options).text(self.location)
            return reader.load(
                self.location, schema=_typed(_json_keys(lines_df, schema), schema)
            )
        try:
            raw_df = reader.load(self.location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The directory exists but contains no files yet.
            return reader.load(self.location, schema=schema)
        if self.format == "csv":
            header = raw_df.columns or schema.names
            return reader.load(self.location, schema=_typed(header, schema))
        return raw_df


def _typed(names: list[str], schema: StructType) -> StructType:
    """Build a CSV or JSON read schema from the declared types; undeclared columns are strings."""
    data_types = {column.name: column.dataType for column in schema}
    return StructType(
        [
            StructField(name, data_types.get(name.lower(), StringType()))
            for name in names
        ]
    )


def _json_keys(lines_df: DataFrame, schema: StructType) -> list[str]:
    """Return the declared columns present in any JSON line. The first line usually has them all."""
    keys_df = lines_df.select(json_object_keys("value").alias("keys"))
    first_row = keys_df.first()
    if first_row is None:
        return schema.names
    first_row_keys = first_row["keys"] or []
    return [
        name
        for name in schema.names
        if name in first_row_keys
        or not keys_df.where(array_contains("keys", name)).isEmpty()
    ]
