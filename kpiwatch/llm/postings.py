"""Tokenizes texts into terms and builds a partition-local inverted index.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
It is identified by a 64-bit hash. The documents that one task reads are split into shards of
bounded size, so no text is shuffled and no posting list is longer than its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
)

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, map_batches, text_bytes
from kpiwatch.llm.chunks import iter_text_chunks
from kpiwatch.llm.texts import is_alphanumeric

# A document's index within its shard, and the term's frequency in that document.
POSTING = np.dtype([("place", "<u2"), ("count", "<u4")])
MAX_SHARD_DOCUMENTS = 1 << 16

_SHARD_BYTES = 16 * 1024 * 1024
_FILTER_BITS = 22
_INDEX_SCHEMA = "shard long, term long, holders long, postings binary, doc_ids array<long>, lengths array<long>"


class _TermFrequencies(NamedTuple):
    """Parallel arrays of term hashes, document indices (``places``) and term frequencies."""

    terms: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def compute_term_frequencies(df: DataFrame, key: str) -> DataFrame:
    """Return ``key, term, repeats`` for each distinct term in each row's ``text``."""

    def count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            freqs, _ = _count_terms(batch["text"], np.ones(1 << _FILTER_BITS, bool))
            yield {
                key: batch[key].take(freqs.places),
                "term": freqs.terms,
                "repeats": freqs.counts,
            }

    texts = df.select(col(key).cast("long"), text_bytes().alias("text"))
    return map_batches(texts, f"{key} long, term long, repeats long", count_batch_terms)


def build_term_filter(terms: DataFrame) -> np.ndarray:
    """Build a fixed-size 512 KiB bitmap filter over ``term``, with no false negatives."""
    slots = terms.select(shiftrightunsigned("term", 64 - _FILTER_BITS).alias("slot"))
    bits = expr("bit_or(shiftleft(1L, int(slot & 63)))")
    indices, values = slots.groupBy(shiftright("slot", 6)).agg(bits).toArrow().columns
    bitmap = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    bitmap[indices.to_numpy()] = values.to_numpy()
    return bitmap


def build_inverted_index(
    docs: DataFrame, term_filter: np.ndarray, docs_per_shard: int
) -> DataFrame:
    """Build the ``postings`` per ``shard`` for each ``term`` that passes ``term_filter``.

    ``holders`` is the term's document frequency in the shard. Each shard has one extra row with a
    null term, containing its ``doc_ids`` in ascending order, their ``lengths`` in terms, and in
    ``holders`` the number of documents with at least one term. Shard ids are assigned at read time,
    so materialize the result before reusing it.
    """
    if not 0 < docs_per_shard <= MAX_SHARD_DOCUMENTS:
        raise ValueError(f"a shard holds from 1 to {MAX_SHARD_DOCUMENTS} documents")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        term_mask = np.unpackbits(term_filter.view(np.uint8), bitorder="little").view(
            bool
        )
        for shard in _iter_shards(batches, docs_per_shard):
            yield _index_shard(shard.sort_by("doc_id"), term_mask)

    row_id = monotonically_increasing_id().alias("number")
    texts = docs.select(row_id, col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(texts, _INDEX_SCHEMA, index_partition)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining = [], max_rows
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining or sum(part.nbytes for part in buffer) >= _SHARD_BYTES:
                shard, buffer, remaining = pa.concat_batches(buffer), [], max_rows
                yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _index_shard(shard: pa.RecordBatch, term_mask: np.ndarray) -> Columns:
    freqs, lengths = _count_terms(shard["text"], term_mask)
    runs = ragged.run_offsets(freqs.terms)
    postings = np.frombuffer(
        np.rec.fromarrays([freqs.places, freqs.counts], POSTING), np.uint8
    )
    is_last = np.arange(len(runs)) == len(runs) - 1
    metadata_offsets = ragged.offsets_from_lengths(is_last * len(shard))
    return {
        "shard": np.full(len(runs), shard["number"][0].as_py()),
        "term": pa.array(np.append(freqs.terms[runs[:-1]], 0), mask=is_last),
        "holders": np.append(np.diff(runs), np.count_nonzero(lengths)),
        "postings": ragged.binary_array(
            postings, POSTING.itemsize * np.append(runs, runs[-1])
        ),
        "doc_ids": ragged.list_array(shard["doc_id"], metadata_offsets),
        "lengths": ragged.list_array(lengths, metadata_offsets),
    }


def _count_terms(
    texts: pa.Array, term_mask: np.ndarray
) -> tuple[_TermFrequencies, np.ndarray]:
    """Return filtered term frequencies, sorted by term and document, and unfiltered text lengths."""
    parts = []
    lengths = np.zeros(len(texts), np.int64)
    for rows, block, _, _ in iter_text_chunks(texts):
        terms = block.lowered().runs(is_alphanumeric(block.data))
        lengths[rows] += terms.counts()
        hashes = terms.hashes()
        matched = np.flatnonzero(
            term_mask.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
        )
        doc_indices = rows.start + ragged.segment_ids(
            np.searchsorted(matched, terms.offsets)
        )
        parts.append(
            _sum_frequencies(
                _TermFrequencies(
                    hashes[matched].view(np.int64),
                    doc_indices,
                    np.ones_like(doc_indices),
                )
            )
        )
    return (
        _sum_frequencies(_TermFrequencies(*map(np.concatenate, zip(*parts)))),
        lengths,
    )


def _sum_frequencies(freqs: _TermFrequencies) -> _TermFrequencies:
    """Sum the counts per term and document. The input must be sorted by document index."""
    order = np.argsort(freqs.terms, kind="stable")
    terms, doc_indices, counts = (column[order] for column in freqs)
    runs = ragged.run_offsets(terms, doc_indices)
    return _TermFrequencies(
        terms[runs[:-1]], doc_indices[runs[:-1]], ragged.segment_sums(counts, runs)
    )
