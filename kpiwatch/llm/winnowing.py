"""Winnowing: select anchors (fingerprints) so that identical text windows get the same anchor.

Implements the algorithm of Schleimer, Wilkerson and Aiken (2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import rolling_min

_POSITION_BITS = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Each anchor's text index and position, and the first and last window that selected it."""

    text: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def winnow(
    gram_hashes: np.ndarray, offsets: np.ndarray, gram: int, window: int, gap: int = 0
) -> Anchors:
    """Select the minimum-hash n-gram in each window of each text, taking the leftmost on a tie.

    ``gram_hashes[i]`` is the hash of the ``gram`` units (words or bytes) starting at ``i``.
    ``offsets`` holds the start of each text, and consecutive texts are separated by ``gap`` units.
    Positions are measured in units from the start of the block.
    """
    sort_keys = (gram_hashes & ~_POSITION_BITS) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    minima = rolling_min(sort_keys, window - gram + 1)
    ends = offsets[1:] - gap - window + 1
    has_full_window = ends > offsets[:-1]
    starts = offsets[:-1][has_full_window]

    is_new_anchor = minima != np.roll(minima, 1)
    is_new_anchor[starts] = True
    first_windows = np.flatnonzero(
        is_new_anchor & ragged.covered(starts, ends[has_full_window], len(minima))
    )
    text_indices = np.searchsorted(offsets, first_windows, "right") - 1
    last_windows = (
        np.minimum(np.append(first_windows, len(minima))[1:], ends[text_indices]) - 1
    )
    return Anchors(
        text_indices,
        (minima[first_windows] & _POSITION_BITS).astype(np.int64),
        first_windows,
        last_windows,
    )
