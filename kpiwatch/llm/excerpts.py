"""Reference document byte ranges by key, so candidate searches avoid shuffling the text.

A text's key is ``doc, variant``: its id and a content hash that distinguishes texts sharing an id.
A null id is mapped to the maximum 64-bit integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from kpiwatch.functions.columns import ColumnOrName, as_column
from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, map_texts, text_bytes
from kpiwatch.llm.joins import join_summary
from kpiwatch.llm.texts import TextBlock

ADDRESS = ["doc", "variant"]
SPAN = "doc long, variant long, start int, end int"
REMOVED_SPANS = "removed_spans array<struct<start: long, end: long>>"

_TILE_BYTES = 16 * 1024
_TILE_OVERLAP = 3 * 1024
_WHOLE_TEXT = -1


def with_text_keys(docs: DataFrame, number: ColumnOrName = "doc_id") -> DataFrame:
    """Return ``doc, variant, text``, with the text encoded as UTF-8."""
    return docs.select(*_text_key_columns(number), text_bytes().alias("text"))


def get_text_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    """Return the text key columns at the given row indices."""
    return {name: batch[name].take(rows) for name in ADDRESS}


def build_text_tiles(texts: DataFrame, *, single_spaced: bool = False) -> DataFrame:
    """Split distinct keyed texts into overlapping tiles for ``with_excerpt``.

    Each text gets a trailing space. Tiling distributes lookups in a very long text across tasks and
    avoids copying the full text for each one. Long texts are also emitted in full, as a fallback
    for the few excerpts that do not fit in a tile.
    """

    def split_into_tiles(block: TextBlock, batch: pa.RecordBatch) -> Columns:
        block = block.single_spaced() if single_spaced else block
        tiles = []
        for row, text in enumerate(
            text[:-1] + b" " for text in block.array().to_pylist()
        ):
            for tile_id, start in enumerate(range(0, len(text), _TILE_BYTES)):
                tiles.append(
                    (row, tile_id, text[start : start + _TILE_BYTES + _TILE_OVERLAP])
                )
            if len(text) > _TILE_BYTES + _TILE_OVERLAP:
                tiles.append((row, _WHOLE_TEXT, text))
        rows, tile_ids, contents = zip(*tiles)
        return {
            **get_text_keys(batch, np.array(rows)),
            "tile": tile_ids,
            "content": contents,
        }

    return map_texts(
        texts, "doc long, variant long, tile int, content binary", split_into_tiles
    )


def with_excerpt(spans: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``text``, the bytes from ``start`` to ``end``. Each span must lie within its text."""
    tile_id = expr(f"start div {_TILE_BYTES}").cast("int")
    fits_in_tile = col("end") - tile_id * _TILE_BYTES <= _TILE_BYTES + _TILE_OVERLAP
    start_pos = col("start") - greatest("tile", lit(0)) * _TILE_BYTES + 1
    text = substring("content", start_pos, col("end") - col("start"))
    lookups = spans.withColumn(
        "tile", when(fits_in_tile, tile_id).otherwise(_WHOLE_TEXT)
    )
    return lookups.join(tiles, [*ADDRESS, "tile"]).select(
        *spans.columns, text.alias("text")
    )


def with_removed_spans(
    docs: DataFrame, spans: DataFrame, number: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add ``removed_spans``, an unordered array of each text's spans, or null if it has none."""
    span_set = collect_set(struct("start", "end")).alias("removed_spans")
    keyed_docs = docs.drop("removed_spans").select(
        struct("*").alias("row"), *_text_key_columns(number)
    )
    joined = join_summary(
        keyed_docs, spans.groupBy(*ADDRESS).agg(span_set), *ADDRESS, how="left"
    )
    return joined.select("row.*", "removed_spans")


def to_block_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to block-relative offsets and merge them into maximal spans."""
    spans, span_offsets = ragged.list_parts(span_lists)
    base = offsets[ragged.segment_ids(span_offsets)]
    return ragged.merge_spans(
        *(base + spans.field(name).to_numpy() for name in ("start", "end"))
    )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted block-relative spans to one list of text-relative spans per text."""
    span_offsets = np.searchsorted(starts, offsets)
    base = offsets[ragged.segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return ragged.list_array(spans, span_offsets)


def _text_key_columns(number: ColumnOrName) -> tuple[Column, Column]:
    doc = coalesce(as_column(number).cast("long"), lit(np.iinfo(np.int64).max))
    return doc.alias("doc"), xxhash64(text_bytes()).alias("variant")
