"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

Ranks are precomputed only for the suffixes at 9 of every 64 positions. For any two positions, some
common shift below 64 maps both to sampled positions, so two suffixes that share their first 64
bytes can be compared with two rank lookups, regardless of the length of their common prefix. This
allows the suffix array to be built one bounded-size bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import sliding_view

PERIOD = 64
# A minimal difference cover: every residue modulo 64 is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_REACHES_SAMPLE = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_REACHES_SAMPLE[:, None] & _REACHES_SAMPLE).argmax(axis=2)


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte array."""

    def __init__(self, data: np.ndarray, bucket_size: int = 1 << 16) -> None:
        padded = np.append(data, np.zeros(PERIOD, np.uint8))
        self._heads = sliding_view(padded, f"S{PERIOD}")
        self._octets = sliding_view(padded, ">u8")
        self._ranks = self._rank_sample()
        self._bucket_size = bucket_size
        self._random = np.random.default_rng(0)

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the suffixes at ``starts`` as consecutive buckets."""
        pending = [starts]
        while pending:
            bucket = pending.pop()
            if len(bucket) > self._bucket_size:
                sample = self._sorted(np.unique(self._random.choice(bucket, 15)))
                before_pivot = self._precedes(bucket, sample[len(sample) // 2])
                pending += [bucket[~before_pivot], bucket[before_pivot]]
            elif len(bucket):
                yield self._sorted(bucket)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes, breaking ties by prefix doubling."""
        size = len(self._heads)
        sample = (np.arange(0, size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        tied, group_offsets = self._by_head(sample[sample < size])
        ranks, sort_positions, prefix_len = (
            np.zeros(size, np.int32),
            np.arange(len(tied)),
            PERIOD,
        )
        while len(tied):
            sizes = np.diff(group_offsets)
            ranks[tied] = np.repeat(sort_positions[group_offsets[:-1]], sizes)
            tied, sort_positions = (
                values[np.repeat(sizes > 1, sizes)] for values in (tied, sort_positions)
            )
            next_ranks = np.where(
                tied + prefix_len < size,
                ranks.take(tied + prefix_len, mode="clip"),
                -1 - tied,
            )
            keys = ranks[tied].astype(np.int64) * 2 * size + next_ranks
            order = np.argsort(keys)
            tied, group_offsets, prefix_len = (
                tied[order],
                ragged.run_offsets(keys[order]),
                2 * prefix_len,
            )
        return ranks

    def _by_head(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by 64-byte prefix, and the offsets of the tied groups."""
        starts = starts[np.argsort(self._octets[starts].astype(np.uint64))]
        prefixes = self._heads[starts]
        order = np.argsort(prefixes, kind="stable")
        return starts[order], ragged.run_offsets(prefixes[order])

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare pairs of suffixes that share a 64-byte prefix, returning -1, 0 or 1 for each."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._ranks[left + shift] - self._ranks[right + shift])

    def _precedes(self, starts: np.ndarray, pivot: int) -> np.ndarray:
        short_prefixes = self._octets[starts]
        before_pivot = short_prefixes < self._octets[pivot]
        tied = np.flatnonzero(short_prefixes == self._octets[pivot])
        for chunk in np.array_split(tied, len(tied) // self._bucket_size + 1):
            prefixes = self._heads[starts[chunk]]
            pivot_prefix = self._heads[pivot]
            has_lower_rank = self._compare_tied(starts[chunk], pivot) < 0
            before_pivot[chunk] = np.where(
                prefixes == pivot_prefix, has_lower_rank, prefixes < pivot_prefix
            )
        return before_pivot

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort by 64-byte prefix, then quicksort all tied groups at once using the sample ranks."""
        order, group_offsets = self._by_head(starts)
        group_starts = group_offsets[:-1]
        sizes = np.diff(group_offsets)
        while (sizes > 1).any():
            group_starts = group_starts[sizes > 1]
            sizes = sizes[sizes > 1]
            indices = ragged.ranges(group_starts, sizes)
            pivots = np.repeat(
                order[group_starts + self._random.integers(sizes)], sizes
            )
            partition_keys = np.repeat(3 * group_starts, sizes) + self._compare_tied(
                order[indices], pivots
            )
            permutation = np.argsort(partition_keys, kind="stable")
            order[indices] = order[indices[permutation]]
            group_offsets = ragged.run_offsets(partition_keys[permutation])
            group_starts = indices[group_offsets[:-1]]
            sizes = np.diff(group_offsets)
        return order


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions in ``starts`` that share a ``length``-byte prefix with another.

    Such suffixes are adjacent in the suffix array, which is materialized one bucket at a time.
    """
    prefixes = sliding_view(data, f"S{length}")
    is_duplicate = np.zeros(len(data), bool)
    last_suffix = starts[:0]
    for bucket in SuffixSorter(data).sorted_buckets(starts):
        bucket, last_suffix = np.concatenate((last_suffix, bucket)), bucket[-1:]
        candidates = np.flatnonzero(np.diff(data[bucket + length - 1]) == 0)
        duplicates = candidates[
            prefixes[bucket[candidates]] == prefixes[bucket[candidates + 1]]
        ]
        is_duplicate[bucket[duplicates]] = is_duplicate[bucket[duplicates + 1]] = True
    return np.flatnonzero(is_duplicate)
