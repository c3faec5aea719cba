"""Helpers for running NumPy code over a DataFrame's Arrow batches in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kpiwatch.llm import ragged
from kpiwatch.llm.chunks import BLOCK_BYTES, iter_text_blocks
from kpiwatch.llm.texts import TextBlock
from kpiwatch.runtime import set_defaults, shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array | list]

_GROUP_BLOCK_BYTES = 2 * 1024 * 1024
# Spark's default batch size limit suits narrow rows; full documents need a lower one.
_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def annotate(
    docs: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    *input_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``func(block, *input_cols)`` computes for each text to ``docs``.

    This requires no shuffle, and the remaining columns never leave the JVM.
    """
    set_defaults(docs.sparkSession, _SETTINGS)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts, *arrays):
        block_results = [
            _to_record_batch(
                func(block, *(array[rows] for array in arrays)), arrow_schema
            ).to_struct_array()
            for rows, block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.chunked_array(block_results, pa.struct(arrow_schema)).combine_chunks()

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        yield from (
            process_batch(*b) if isinstance(b, tuple) else process_batch(b)
            for b in batches
        )
        _release_memory()

    result = arrow_udf(process_partition, spark_schema)(text_bytes(), *input_cols)
    return docs.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    set_defaults(df.sparkSession, _SETTINGS)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    schema: str,
    func: Callable[[TextBlock, pa.RecordBatch], Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func(block, batch)`` to each text block. It may return any number of rows."""

    def process_partition(batches):
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], block_bytes):
                yield func(block, batch[rows])

    return map_batches(df, schema, process_partition)


def map_groups(
    df: DataFrame,
    key: str,
    schema: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func(batch, offsets)`` to complete groups, batching small groups into one call.

    ``key`` must be a non-null integer column. The caller must ensure that group sizes are bounded.
    """

    def process_groups(batch):
        offsets = ragged.run_offsets(batch[key].to_numpy())
        rows_per_block = len(batch) * _GROUP_BLOCK_BYTES // max(batch.nbytes, 1)
        for groups in ragged.bounded_slices(offsets, rows_per_block):
            bounds = offsets[groups.start : groups.stop + 1]
            yield from func(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    def process_partition(batches):
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch])
            last_group_start = ragged.run_offsets(batch[key].to_numpy())[-2]
            carryover = [batch[last_group_start:]]
            yield from process_groups(batch[:last_group_start])
        for batch in carryover:
            yield from process_groups(batch)

    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), key)
    return map_batches(
        partitioned_df.sortWithinPartitions(key), schema, process_partition
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
