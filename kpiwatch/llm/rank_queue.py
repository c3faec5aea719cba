"""A priority queue keyed by small integer ranks, with multiple positions per rank."""

from __future__ import annotations

import math
from collections.abc import Iterable


class RankQueue:
    """Bucket queue that tracks non-empty buckets in a hierarchical bitmap of 64-bit words.

    A set bit marks a non-zero word on the level below, so finding the lowest rank takes one
    find-first-set per level: three for up to 262,144 ranks.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._levels = [[0] * math.ceil(n_ranks / 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * math.ceil(len(self._levels[-1]) / 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, entries: Iterable[tuple[int, int]]) -> None:
        """Add ``(rank, position)`` pairs to the queue."""
        buckets = self._buckets
        for rank, position in entries:
            if rank in buckets:
                buckets[rank].append(position)
            else:
                buckets[rank] = [position]
                self._mark(rank)

    def pop(self) -> tuple[int, list[int]]:
        """Remove and return the lowest rank with all its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, self._buckets.pop(rank)

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                return
