"""Query-aware LSH with collision counting (Huang et al., 2015) for maximum inner product search.

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product means a
smaller distance. Each random projection is stored as a sorted array. A vector collides with a query
when it falls in a window centred on the query, and its exact score is computed once its collision
count reaches a threshold. Increasing the search radius only widens the windows, so no rehashing is
needed and only newly covered entries are scanned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Window half-width, in standard deviations of a projected difference vector of one radius.
_WINDOW = 1.5
_DIAMETER = 2.0
_MIN_RADIUS = 0.01
_PROBES = 9
# Offset between projections, so they concatenate into one sorted array and no window spans two.
_SPACING = 8.0


@dataclass(frozen=True)
class LshParams:
    """LSH index parameters.

    ``recall`` is the probability that a vector at the search radius becomes a candidate. The
    probability is higher for closer vectors.
    """

    projections: int = 128
    recall: float = 0.95
    growth: float = 2.0
    seed: int = 0


class Matches(NamedTuple):
    """Pairs of a query and an indexed row, with their inner products."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


class _QueryWindows:
    """Tracks one query's window in each projection and the collision count of each row."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, centres: np.ndarray) -> None:
        self._keys = keys
        self._rows = rows
        self._centres = centres
        self._firsts = self._ends = keys.searchsorted(centres)
        self.counts = np.zeros(len(rows) // len(centres), int)
        self.visited = 0

    def widen(self, half_width: float) -> None:
        """Widen the windows and update the collision counts.

        Scans the newly covered entries or those still outside the windows, whichever are fewer.
        """
        starts, ends = self._keys.searchsorted(
            [self._centres - half_width, self._centres + half_width]
        )
        n_covered = np.sum(ends - starts)
        if n_covered - np.sum(self._ends - self._firsts) <= len(self._rows) - n_covered:
            self.counts += self._tally(
                np.append(starts, self._ends), np.append(self._firsts, ends)
            )
        else:
            offsets = np.arange(len(starts) + 1) * len(self.counts)
            miss_counts = self._tally(
                np.append(offsets[:-1], ends), np.append(starts, offsets[1:])
            )
            self.counts = len(starts) - miss_counts
        self._firsts, self._ends = starts, ends

    def _tally(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        self.visited += int(np.sum(ends - starts))
        return np.bincount(np.concatenate(slices), minlength=len(self.counts))


class CollisionIndex:
    """An LSH index of finite, non-zero vectors.

    ``visited`` counts the sorted-array entries scanned and ``verified`` counts the inner products
    computed. Both accumulate across searches.
    """

    def __init__(self, vectors: np.ndarray, hashing: LshParams = LshParams()) -> None:
        self._vectors = vectors
        self._growth = hashing.growth
        norms = _l2_norms(vectors)
        self._longest = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._longest) ** 2)
        augmented = np.column_stack((vectors / self._longest, extra_coord))

        rng = np.random.default_rng(hashing.seed)
        self._directions = _directions(hashing.projections, augmented.shape[1], rng)
        self._half_width = _WINDOW / math.sqrt(augmented.shape[1])
        self._threshold = self._calibrate(hashing.recall, rng)
        self._origins = _SPACING * np.arange(hashing.projections)
        projected = self._directions @ augmented.T + self._origins[:, None]
        order = np.argsort(projected, axis=1)
        self._keys = np.take_along_axis(projected, order, axis=1).ravel()
        self._rows = order.astype(np.min_scalar_type(len(vectors))).ravel()
        self.visited = self.verified = 0

    def search(self, queries: np.ndarray, k: int) -> Matches:
        """Return the approximate top ``k`` rows per query, by descending score, then row index."""
        k = min(k, len(self._vectors))
        radius = self._usual_radius(k)
        norms = _l2_norms(queries)
        results = [
            self._best(query, norm, radius, k) for query, norm in zip(queries, norms)
        ]
        return Matches(
            np.repeat(np.arange(len(queries)), k), *map(np.concatenate, zip(*results))
        )

    def _best(
        self, query: np.ndarray, query_norm: float, radius: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's top rows and scores, growing the radius to cover ``k`` scored rows."""
        centres = self._directions[:, :-1] @ (query / query_norm) + self._origins
        windows = _QueryWindows(self._keys, self._rows, centres)
        rows = np.empty(0, int)
        scores = np.empty(0)
        seen = np.zeros(len(self._vectors), bool)
        while True:
            windows.widen(radius * self._half_width)
            new_rows = np.flatnonzero(self._frequent(windows.counts, k) & ~seen)
            seen[new_rows] = True
            rows = np.append(rows, new_rows)
            scores = np.append(scores, self._verify(query, new_rows))
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if (kth_distance := self._distances(scores[-1], query_norm)) > radius:
                radius = min(kth_distance, radius * self._growth)
            else:
                self.visited += windows.visited
                return rows, scores

    def _usual_radius(self, k: int) -> float:
        """Estimate the initial radius as the median ``k``-th neighbour distance of a few rows."""
        probes = self._vectors[:_PROBES]
        scores = np.partition(probes @ self._vectors.T, -k, axis=1)[:, -k]
        return max(np.median(self._distances(scores, _l2_norms(probes))), _MIN_RADIUS)

    def _frequent(self, counts: np.ndarray, k: int) -> np.ndarray:
        """Flag rows that meet the collision threshold, lowering it if fewer than ``k`` do."""
        is_candidate = counts >= self._threshold
        if np.count_nonzero(is_candidate) >= k:
            return is_candidate
        cumulative_rows = np.cumsum(np.bincount(counts)[::-1])
        return counts >= np.count_nonzero(cumulative_rows >= k) - 1

    def _calibrate(self, recall: float, rng: np.random.Generator) -> int:
        """Estimate the collision threshold that achieves ``recall`` at the search radius."""
        differences = rng.normal(size=(4000, self._directions.shape[1]))
        projected = differences @ self._directions.T / _l2_norms(differences)[:, None]
        return int(
            np.quantile((np.abs(projected) < self._half_width).sum(axis=1), 1 - recall)
        )

    def _verify(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute inner products row-wise, as matmul may round equal vectors differently."""
        self.verified += len(rows)
        return (self._vectors[rows] * query).sum(axis=1)

    def _distances(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        cosines = scores / query_norms / self._longest
        return np.sqrt(np.clip(2 - 2 * cosines, 0, _DIAMETER**2))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _directions(count: int, dimension: int, rng: np.random.Generator) -> np.ndarray:
    """Sample random unit vectors in orthogonal blocks to reduce collision count variance."""
    size = min(count, dimension)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimension, size)))[0]
        for _ in range(0, count, size)
    ]
    return np.hstack(blocks).T[:count]
