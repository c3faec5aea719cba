"""Word shingle sets, their MinHash signatures and pairwise similarity within a bounded group."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import mix64, rolling_hashes
from kpiwatch.llm.texts import TextBlock, distinct_by_text

_BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The 64-bit hashes of each text's distinct shingles, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> ShingleSets:
        """Build ASCII-lowercased ``width``-word shingles. Shorter non-blank texts produce one."""
        words = block.lowered().words()
        counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        starts = ragged.ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(block)), counts
        )
        hashes = mix64(rolling_hashes(padded, width)[starts])
        return cls(*distinct_by_text(hashes, ragged.offsets_from_lengths(counts)))

    def __getitem__(self, text_slice: slice) -> ShingleSets:
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        return list(
            map(xxhash.xxh3_128_digest, np.split(self.hashes, self.offsets[1:-1]))
        )

    def minwise_tokens(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, with one 32-bit value per permutation."""
        signatures = np.zeros((n_permutations, len(self.offsets) - 1), np.uint32)
        non_empty = self.sizes() > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(self.hashes)
        for row, multiplier in zip(signatures, mix64(np.arange(n_permutations)) | 1):
            np.multiply(self.hashes, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return signatures.T.copy()

    def similar_pairs(self, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of sets with a Jaccard similarity of at least ``min_percent``."""
        sizes = self.sizes()
        order = np.argsort(self.hashes, kind="stable")
        doc_freqs = np.diff(ragged.run_offsets(self.hashes[order]))
        rows = ragged.segment_ids(self.offsets)[
            order[np.repeat(doc_freqs > 1, doc_freqs)]
        ]
        columns = ragged.segment_ids(
            ragged.offsets_from_lengths(doc_freqs[doc_freqs > 1])
        )

        intersections = np.zeros((len(sizes), len(sizes)))
        batch_width = _BATCH_CELLS // len(sizes)
        batch_offsets = ragged.run_offsets(columns // batch_width)
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
            incidence = np.zeros(
                (len(sizes), columns[end - 1] % batch_width + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] % batch_width] = 1
            intersections += incidence @ incidence.T
        is_similar = 100 * intersections >= min_percent * (
            sizes[:, None] + sizes - intersections
        )
        return np.nonzero(np.triu(is_similar & (intersections > 0), 1))
