"""Vectorised 64-bit hashing of byte spans and sliding windows."""

from __future__ import annotations

import numpy as np
import xxhash

from kpiwatch.llm.ragged import bounded_slices, offsets_from_lengths, ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_BATCH_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, processing large inputs in batches."""
    if len(data) <= _BATCH_BYTES:
        return _hash_span_batch(data, starts, ends)
    hashes = np.empty(len(starts), np.uint64)
    for batch in list(
        bounded_slices(offsets_from_lengths(ends - starts), _BATCH_BYTES)
    ):
        low, high = starts[batch].min(), ends[batch].max()
        if ends[batch.start] - starts[batch.start] > _BATCH_BYTES:
            hashes[batch] = xxhash.xxh3_64_intdigest(data[low:high])
        else:
            hashes[batch] = _hash_span_batch(
                data[low : high + 1], starts[batch] - low, ends[batch] - low
            )
    return hashes


def _hash_span_batch(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    words = sliding_view(data, "<u8")
    lengths = ends - starts
    hashes = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * _GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_spans] - 1) // 8
    word_indices = ranges(1, n_extra_words)
    positions = np.repeat(starts[long_spans], n_extra_words) + 8 * word_indices
    n_bytes = np.minimum(np.repeat(ends[long_spans], n_extra_words) - positions, 8)
    word_hashes = mix64(
        (words[positions] & _LOW_BYTE_MASKS[n_bytes])
        + word_indices.astype(np.uint64) * _GAMMA
    )
    hashes[long_spans] += np.add.reduceat(
        word_hashes, offsets_from_lengths(n_extra_words)[:-1]
    )
    return mix64(hashes)


def rolling_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` well-mixed values, ``stride`` apart."""
    if len(hashes) <= (width - 1) * stride:
        return hashes[:0]
    if width == 1:
        return hashes
    suffix_width = 1 if width % 2 else width // 2
    prefixes = rolling_hashes(hashes, width - suffix_width, stride)
    suffixes = (hashes if width % 2 else prefixes)[(width - suffix_width) * stride :]
    combined = prefixes[: len(suffixes)] * np.uint64(
        pow(int(_GAMMA), suffix_width, 2**64)
    )
    combined += suffixes
    return combined


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
