"""Remove passages that also occur in an earlier document, using seed-and-extend matching.

1. Select an anchor for every ``min_words``-word window by winnowing, so identical windows have the
   same anchor.
2. Join documents on anchors. Each occurrence forms a seed only with the anchor's first occurrence,
   so the number of seeds is linear rather than quadratic in the number of copies.
3. Chain overlapping seeds on the same diagonal, then extend the match in both directions by
   comparing the two texts. Keep maximal repeats of at least ``min_words`` words.
4. Reseed unmatched windows at full length, with a 128-bit hash as the anchor, if their anchor
   occurs three or more times. This is needed because later occurrences may continue to match each
   other beyond their match with the first.

Positions are byte offsets into the single-spaced text, and spans include the space on either side.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct

from kpiwatch.llm import excerpts, ragged
from kpiwatch.llm.batches import Columns, annotate, map_texts
from kpiwatch.llm.excerpts import ADDRESS, REMOVED_SPANS, SPAN
from kpiwatch.llm.hashing import mix64, rolling_hashes
from kpiwatch.llm.joins import deduplicate_rows, join_summary
from kpiwatch.llm.texts import Spans, TextBlock, decode_utf8_lossy
from kpiwatch.llm.winnowing import winnow
from kpiwatch.runtime import materialize, transient_tables

_EXTENSION_SCHEMA = f"{SPAN}, is_repeat boolean, high long, low long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, *, keep_layout: bool = True
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are matched exactly, ignoring the whitespace between them, and always against the original
    input. The result has the updated ``text`` plus ``n_words``, ``n_removed`` and ``removed_spans``
    (in word offsets). Remaining words keep their trailing whitespace, or are joined by a single
    space if ``keep_layout=False``. Null text becomes an empty string. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Texts are searched in full regardless
    of length, and empty input returns no rows. Existing columns with the same names as the output
    columns are overwritten, and all others pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with transient_tables(docs.sparkSession) as retain:
        spans = retain(
            _find_duplicate_spans(
                deduplicate_rows(excerpts.with_text_keys(docs), "doc"), min_words
            )
        )
    return annotate(
        excerpts.with_removed_spans(docs, spans),
        f"text string, n_words long, n_removed long, {REMOVED_SPANS}",
        partial(_remove_spans, keep_layout=keep_layout),
        "removed_spans",
    )


def _find_duplicate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the spans that also occur in an earlier document, excluding the trailing space."""
    anchors = map_texts(
        texts,
        f"{SPAN}, anchor long, at int",
        partial(_extract_anchors, window=min_words),
    )
    chains = _chain_seeds(
        _build_seeds(materialize(_filter_shared_keys(materialize(anchors), "anchor")))
    )

    tiles = excerpts.build_text_tiles(texts, single_spaced=True)
    sources = excerpts.with_excerpt(chains.select("own", "source.*"), tiles)
    pairs = excerpts.with_excerpt(
        sources.select("own.*", col("text").alias("source")), tiles
    )
    extended = materialize(
        map_texts(pairs, _EXTENSION_SCHEMA, partial(_extend_seeds, window=min_words))
    )

    reseeded = _filter_shared_keys(extended.where("not is_repeat"), "high", "low")
    repeats = extended.where("is_repeat").select(*ADDRESS, "start", "end")
    repeats = repeats.union(reseeded.where("doc > first_doc").select(*repeats.columns))
    return repeats.withColumn("end", col("end") - 1)


def _extract_anchors(block: TextBlock, batch: pa.RecordBatch, window: int) -> Columns:
    """Return each anchor's hash, its position and the span of the windows that selected it."""
    block = block.single_spaced()
    ngram_size = max(1, window * 2 // 5)
    words = block.words()
    hashes = rolling_hashes(words.hashes(), ngram_size)
    anchors = winnow(hashes, words.offsets, ngram_size, window)
    text_starts = block.offsets[anchors.text]
    return {
        **excerpts.get_text_keys(batch, anchors.text),
        "anchor": hashes[anchors.position].view(np.int64),
        "at": words.starts[anchors.position] - text_starts,
        "start": words.starts[anchors.first_window] - 1 - text_starts,
        "end": words.ends[anchors.last_window + window - 1] + 1 - text_starts,
    }


def _filter_shared_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep rows whose key occurs in at least two documents and add the key's ``first_doc``.

    ``crowded`` flags keys with more than two rows.
    """
    key_stats = df.groupBy(*key_cols).agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        (count("*") > 2).alias("crowded"),
    )
    return join_summary(
        df, key_stats.where("first_doc < last_doc").drop("last_doc"), *key_cols
    )


def _build_seeds(shared_anchors: DataFrame) -> DataFrame:
    """Pair each later occurrence of an anchor with its first occurrence, the ``source``."""
    occurrence = struct(*ADDRESS, "at", "start", "end")
    first_doc_groups = shared_anchors.where("doc = first_doc").groupBy("anchor")
    seeds = join_summary(
        shared_anchors,
        first_doc_groups.agg(F.min(occurrence).alias("source")),
        "anchor",
    )
    return seeds.where(occurrence != col("source")).selectExpr(
        *ADDRESS,
        "start",
        "end",
        "crowded",
        "source.doc as source_doc",
        "source.variant as source_variant",
        "at - source.at as diagonal",
        "greatest(source.start, start - diagonal) as source_start",
        "least(source.end, end - diagonal) as source_end",
    )


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    """Merge overlapping seeds on the same diagonal into pairs of ``own`` and ``source`` spans."""
    partition_cols = [*ADDRESS, "source_doc", "source_variant", "diagonal", "crowded"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    chains = (
        seeds.withColumn("after_gap", col("start") >= lag("end").over(window_spec))
        .withColumn("chain", count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "chain")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end")),
        )
    )
    shift = expr("source_start + diagonal - start").alias("shift")
    is_later = expr("doc > source_doc").alias("is_later")
    source_cols = [
        col(f"source_{name}").alias(name) for name in (*ADDRESS, "start", "end")
    ]
    target_span = struct(*ADDRESS, "start", "end", "crowded", shift, is_later)
    return chains.select(target_span.alias("own"), struct(*source_cols).alias("source"))


def _extend_seeds(block: TextBlock, batch: pa.RecordBatch, window: int) -> Columns:
    """Return the maximal repeats in each pair of excerpts and the windows that need reseeding."""
    words = block.words()
    start_word_idx, offsets = words.windows(window)
    starts = words.starts[start_word_idx] - 1
    ends = words.ends[start_word_idx + window - 1] + 1
    mismatches = _find_mismatches(block, batch)
    matched = np.searchsorted(mismatches, starts) == np.searchsorted(mismatches, ends)
    is_later, has_frequent_anchor = (
        np.repeat(batch[flag].to_numpy(zero_copy_only=False), np.diff(offsets))
        for flag in ("is_later", "crowded")
    )
    repeats = ragged.merge_spans(starts[matched & is_later], ends[matched & is_later])
    needs_reseed = ~matched & has_frequent_anchor

    starts = np.concatenate((starts[needs_reseed], repeats[0]))
    ends = np.concatenate((ends[needs_reseed], repeats[1]))
    row_idx = np.searchsorted(block.offsets, starts, "right") - 1
    block_to_text_shift = batch["start"].to_numpy()[row_idx] - block.offsets[row_idx]
    fingerprints = _compute_fingerprints(words, start_word_idx[needs_reseed], window)
    high, low = np.pad(fingerprints, ((0, 0), (0, len(repeats[0]))))
    return {
        **excerpts.get_text_keys(batch, row_idx),
        "start": starts + block_to_text_shift,
        "end": ends + block_to_text_shift,
        "is_repeat": np.arange(len(row_idx)) >= needs_reseed.sum(),
        "high": high,
        "low": low,
    }


def _find_mismatches(block: TextBlock, batch: pa.RecordBatch) -> np.ndarray:
    """Return the positions where extension stops because the source differs or is out of range."""
    source, offsets = ragged.binary_parts(batch["source"])
    starts = block.offsets[:-1] + batch["shift"].to_numpy()
    aligned = ragged.covered(starts, starts + np.diff(offsets), len(block.data))
    is_mismatch = ~aligned
    is_mismatch[aligned] = block.data[aligned] != source
    return np.flatnonzero(is_mismatch)


def _compute_fingerprints(
    words: Spans, start_word_idx: np.ndarray, window: int
) -> np.ndarray:
    hashes = words.hashes()
    halves = [
        rolling_hashes(half, window)[start_word_idx] for half in (hashes, mix64(hashes))
    ]
    return np.array(halves).view(np.int64)


def _remove_spans(block: TextBlock, lists: pa.Array, keep_layout: bool) -> Columns:
    normalised = block.single_spaced()
    words = normalised.words()
    start_idx, end_idx = np.searchsorted(
        words.starts, excerpts.to_block_spans(lists, normalised.offsets)
    )
    is_removed = ragged.covered(start_idx, end_idx, len(words.starts))
    if keep_layout:
        word_starts = np.append(block.words().starts, len(block.data))
        text_ends = (
            block.offsets[
                np.searchsorted(block.offsets, word_starts[start_idx], "right")
            ]
            - 1
        )
        deduplicated = block.without(
            word_starts[start_idx], np.minimum(word_starts[end_idx], text_ends)
        ).texts()
    else:
        deduplicated = normalised.without(
            words.starts[start_idx] - 1, words.ends[end_idx - 1]
        ).texts(skip=1)
    return {
        "text": decode_utf8_lossy(deduplicated),
        "n_words": words.counts(),
        "n_removed": ragged.segment_sums(is_removed, words.offsets),
        "removed_spans": excerpts.to_span_lists(start_idx, end_idx, words.offsets),
    }
