"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

A suffix array of the whole corpus would be many times its size, so it is built per bucket, and
only for buckets that can contain duplicates:

1. Each suffix is bucketed by the anchor that winnowing selects from its first ``min_bytes`` bytes,
   so suffixes with a common prefix of that length share a bucket.
2. Consecutive suffixes in the same bucket are shuffled together as one fragment. Identical
   fragments, identified by a 128-bit digest, are marked as duplicates in full and added to the
   bucket once. Buckets with nothing left to compare are dropped before any text is shuffled.
3. Oversized buckets are split using longer anchors, up to ``min_bytes`` long.
4. The suffixes in each bucket are sorted with a difference cover. Adjacent suffixes that share
   their first ``min_bytes`` bytes are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from kpiwatch.llm import excerpts, ragged
from kpiwatch.llm.batches import Columns, annotate, map_batches, map_groups
from kpiwatch.llm.chunks import iter_text_blocks, split_with_overlap
from kpiwatch.llm.excerpts import ADDRESS, REMOVED_SPANS, SPAN
from kpiwatch.llm.hashing import mix64, sliding_view, rolling_hashes
from kpiwatch.llm.joins import deduplicate_rows, join_summary
from kpiwatch.llm.suffix_sorting import find_repeated_starts
from kpiwatch.llm.texts import TextBlock, decode_utf8_lossy
from kpiwatch.llm.winnowing import winnow
from kpiwatch.runtime import materialize, transient_tables

_FRAGMENT = f"{SPAN}, anchor long, digest binary, recurs boolean"
_SUFFIXES_PER_FRAGMENT = 2048


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    max_bucket_bytes: int = 4 * 1024 * 1024,
    as_bytes: bool = False,
) -> DataFrame:
    """Remove every sequence of at least ``min_bytes`` bytes that occurs more than once in ``docs``.

    All occurrences are removed, within or across documents, even if they overlap. Duplicate rows
    are therefore all emptied, regardless of their ids. The result has the updated ``text`` plus
    ``n_bytes``, ``n_removed`` and ``removed_spans`` (in bytes). Characters split by a span boundary
    are also removed, unless ``as_bytes`` is set to return the exact remaining bytes. Null texts
    become empty, long texts are searched in overlapping chunks, and empty input returns no rows.
    Existing columns with the output names are overwritten, and all others pass through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    numeric_id = col("doc_id").try_cast("long")
    with transient_tables(docs.sparkSession) as retain:
        span_dfs = _find_duplicate_spans(
            excerpts.with_text_keys(docs, numeric_id), min_bytes, max_bucket_bytes
        )
        spans = retain(reduce(DataFrame.union, span_dfs))
    text_type = "binary" if as_bytes else "string"
    return annotate(
        excerpts.with_removed_spans(docs, spans, numeric_id),
        f"text {text_type}, n_bytes long, n_removed long, {REMOVED_SPANS}",
        partial(_remove_spans, as_bytes=as_bytes),
        "removed_spans",
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield duplicate spans. Each pass splits the oversized buckets left by the previous pass."""
    pending = texts.withColumn("start", lit(0))
    is_first_pass = True
    for gram in _anchor_lengths(window):
        fragment_fn = partial(_iter_fragments, gram=gram, window=window)
        schema = _FRAGMENT if is_first_pass else f"{_FRAGMENT}, text binary"
        fragments = map_batches(pending, schema, fragment_fn)
        fragments = materialize(_filter_shared_buckets(materialize(fragments)))
        distinct_fragments = materialize(_deduplicate_fragments(fragments))
        duplicate_digests = distinct_fragments.where("copies > 1").select("digest")
        yield fragments.join(duplicate_digests, "digest").select(
            *ADDRESS, "start", "end"
        )

        buckets = _filter_sort_candidates(distinct_fragments)
        if is_first_pass:
            tiles = excerpts.build_text_tiles(deduplicate_rows(texts, "doc"))
            buckets = excerpts.with_excerpt(buckets, tiles)
        buckets = materialize(buckets)
        is_oversized = (col("bucket_bytes") > max_bucket_bytes) & lit(gram < window)
        yield map_groups(
            buckets.where(~is_oversized),
            "anchor",
            SPAN,
            partial(_find_repeats_in_buckets, window=window),
        )

        pending = buckets.where(is_oversized)
        is_first_pass = False
        if pending.isEmpty():
            return


def _anchor_lengths(window: int) -> Iterator[int]:
    """Yield increasing anchor lengths, e.g. 120, 336, 384 and 400 for a window of 400."""
    slack = window * 7 // 80 * 8
    while slack:
        yield window - slack
        slack = slack // 32 * 8
    yield window


def _iter_fragments(
    batches: Iterator[pa.RecordBatch], gram: int, window: int
) -> Iterator[Columns]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            for chunk_offset, chunk in split_with_overlap(block, window):
                yield _extract_fragments(chunk, batch[rows], chunk_offset, gram, window)


def _extract_fragments(
    block: TextBlock, batch: pa.RecordBatch, chunk_offset: int, gram: int, window: int
) -> Columns:
    """Group consecutive suffixes with the same anchor into fragments.

    ``recurs`` flags fragments in which the anchor occurs more than once, as in periodic text.
    """
    stride = 1 if gram % 8 else 8
    unit_hashes = mix64(sliding_view(block.data, f"<u{stride}"))
    hashes = rolling_hashes(unit_hashes, gram // stride, stride)
    selected = winnow(hashes, block.offsets, gram, window, gap=1)
    anchors = hashes[selected.position].view(np.int64)

    runs = ragged.run_offsets(selected.text, anchors)
    offset_in_run = selected.first_window - np.repeat(
        selected.first_window[runs[:-1]], np.diff(runs)
    )
    runs = ragged.run_offsets(
        selected.text, anchors, offset_in_run // _SUFFIXES_PER_FRAGMENT
    )
    starts = selected.first_window[runs[:-1]]
    ends = selected.last_window[runs[1:] - 1] + window
    rows = selected.text[runs[:-1]]
    data = block.data.tobytes()
    texts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    block_to_text_shift = (
        batch["start"].to_numpy()[rows] + chunk_offset - block.offsets[rows]
    )
    return {
        **excerpts.get_text_keys(batch, rows),
        "start": starts + block_to_text_shift,
        "end": ends + block_to_text_shift,
        "anchor": anchors[runs[:-1]],
        "digest": list(map(xxhash.xxh3_128_digest, texts)),
        "recurs": np.diff(runs) > 1,
        "text": texts,
    }


def _can_repeat() -> Column:
    return ((count("*") > 1) | bool_or("recurs")).alias("can_repeat")


def _filter_shared_buckets(fragments: DataFrame) -> DataFrame:
    shared_buckets = fragments.groupBy("anchor").agg(_can_repeat()).where("can_repeat")
    return join_summary(fragments, shared_buckets.select("anchor"), "anchor")


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the first fragment for each digest, with its occurrence count in ``copies``."""
    first = F.min(struct(*fragments.drop("digest").columns)).alias("first")
    grouped = fragments.groupBy("digest").agg(first, count("*").alias("copies"))
    return grouped.select("digest", "copies", "first.*")


def _filter_sort_candidates(distinct_fragments: DataFrame) -> DataFrame:
    """Keep fragments whose bucket can still contain duplicates, and add ``bucket_bytes``."""
    bucket_bytes = F.sum(col("end") - col("start")).alias("bucket_bytes")
    buckets = (
        distinct_fragments.groupBy("anchor")
        .agg(_can_repeat(), bucket_bytes)
        .where("can_repeat")
    )
    fragments = distinct_fragments.drop("digest", "copies", "recurs")
    return join_summary(fragments, buckets.drop("can_repeat"), "anchor")


def _find_repeats_in_buckets(
    batch: pa.RecordBatch, _buckets: np.ndarray, window: int
) -> Iterator[Columns]:
    """Yield the duplicate spans in a batch of fragments made up of complete buckets."""
    data, offsets = ragged.binary_parts(batch["text"])
    suffix_starts = ragged.ranges(offsets[:-1], np.diff(offsets) - window + 1)
    duplicate_starts = find_repeated_starts(data, suffix_starts, window)
    rows = np.searchsorted(offsets, duplicate_starts, "right") - 1
    runs = ragged.run_offsets(rows, duplicate_starts - np.arange(len(duplicate_starts)))
    text_positions = duplicate_starts + batch["start"].to_numpy()[rows] - offsets[rows]
    yield {
        **excerpts.get_text_keys(batch, rows[runs[:-1]]),
        "start": text_positions[runs[:-1]],
        "end": text_positions[runs[1:] - 1] + window,
    }


def _remove_spans(block: TextBlock, lists: pa.Array, as_bytes: bool) -> Columns:
    starts, ends = excerpts.to_block_spans(lists, block.offsets)
    if as_bytes:
        text = block.without(starts, ends).texts()
    else:
        text = decode_utf8_lossy(
            block.without(*_align_to_char_boundaries(block.data, starts, ends)).texts()
        )
    return {
        "text": text,
        "n_bytes": block.sizes(),
        "n_removed": ragged.segment_sums(
            ends - starts, np.searchsorted(starts, block.offsets)
        ),
        "removed_spans": excerpts.to_span_lists(starts, ends, block.offsets),
    }


def _align_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, past up to three continuation bytes per side."""
    for _ in range(3):
        starts = starts - ((data[starts] & 0xC0 == 0x80) & (data[starts - 1] >= 0x80))
        ends = ends + (data[ends] & 0xC0 == 0x80)
    return starts, ends
