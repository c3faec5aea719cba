"""Splits texts into size-bounded blocks, so memory usage does not grow with the longest text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from kpiwatch.llm import ragged
from kpiwatch.llm.texts import TextBlock

# Small enough that arrays derived from one block fit in a CPU core's cache.
BLOCK_BYTES = 256 * 1024

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class Chunk(NamedTuple):
    """The texts for a slice of ``rows``, or one segment of a long text.

    Bytes of the block outside ``[start, end)`` belong to the adjacent chunks.
    """

    rows: slice
    block: TextBlock
    start: int
    end: int


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield ``(rows, block)`` for blocks of about ``block_bytes``. A longer text gets its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in ragged.bounded_slices(
        ragged.offsets_from_lengths(sizes + 1), block_bytes
    ):
        yield rows, TextBlock.of(texts[rows])


def iter_text_chunks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, context_bytes: int = 0
) -> Iterator[Chunk]:
    """Yield chunks from ``iter_text_blocks``, splitting oversized texts with ``split_block``."""
    for rows, block in iter_text_blocks(texts, block_bytes):
        yield from (
            chunk._replace(rows=rows)
            for chunk in split_block(block, block_bytes, context_bytes)
        )


def split_block(
    block: TextBlock, block_bytes: int = BLOCK_BYTES, context_bytes: int = 0
) -> Iterator[Chunk]:
    """Split a single-text block larger than ``block_bytes``; yield any other block as one chunk.

    Splits occur before whitespace, so never inside a word. Each chunk also includes
    ``context_bytes`` of overlap on either side, extended to UTF-8 character boundaries.
    """
    data = block.data
    size = len(block.data) - 1
    start = 0
    if len(block) != 1 or size <= block_bytes:
        yield Chunk(slice(0, len(block)), block, 0, len(data))
        return
    while start < size:
        end = _SPACE.search(data.data, min(start + block_bytes, size)).start()
        context_start = max(start - context_bytes, 0)
        context_end = min(end + context_bytes, size)
        while context_start and data[context_start] & 0xC0 == 0x80:
            context_start -= 1
        while data[context_end] & 0xC0 == 0x80:
            context_end += 1
        excerpt = block.excerpt(context_start, context_end)
        yield Chunk(
            slice(0, 1),
            excerpt,
            start - context_start,
            end - context_start + (end == size),
        )
        start = end


def split_with_overlap(
    block: TextBlock, window: int, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, TextBlock]]:
    """Split a long text so each sliding window of ``window`` bytes is in exactly one segment.

    Yields each segment with its start offset. Short or multi-text blocks are yielded unchanged.
    """
    size = len(block.data) - 1
    if len(block) != 1 or size < block_bytes + window:
        yield 0, block
        return
    for start in range(0, size - window + 1, block_bytes):
        yield start, block.excerpt(start, min(start + block_bytes + window - 1, size))
