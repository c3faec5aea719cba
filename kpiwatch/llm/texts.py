"""Batches of texts stored in a single byte array for vectorized word and line splitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import mix64, hash_spans, rolling_hashes

NEWLINE, SPACE = b"\n "


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) <= 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    return is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


def decode_utf8_lossy(texts: pa.Array) -> pa.Array:
    """Decode a binary array to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


@dataclass(frozen=True)
class Spans:
    """Half-open byte spans in a block. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each span's bytes."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-span window in a text, and per-text offsets."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return ragged.ranges(self.offsets[:-1], counts), ragged.offsets_from_lengths(
            counts
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the spans in any ``width``-span window that repeats within its text."""
        keys = rolling_hashes(self.hashes(), width)
        if len(self.counts()) == 1:
            window_starts = np.flatnonzero(ragged.is_repeated(keys))
        else:
            window_starts, offsets = self.windows(width)
            window_starts = window_starts[
                ragged.is_repeated(
                    keys[window_starts] ^ mix64(ragged.segment_ids(offsets))
                )
            ]
        return ragged.covered(window_starts, window_starts + width, len(self.starts))

    def distinct_counts(self) -> np.ndarray:
        """Return the number of distinct spans in each text."""
        return np.diff(distinct_by_text(self.hashes(), self.offsets)[1])


def distinct_by_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and their per-text offsets."""
    hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    run_starts = ragged.run_offsets(hashes, ragged.segment_ids(offsets))[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, each newline-terminated so that no word or line spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Build a block from an Arrow string or binary array, treating nulls as empty."""
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        texts = texts.cast(pa.large_binary()).fill_null(empty)
        return cls(
            *ragged.binary_parts(pc.binary_join_element_wise(texts, newline, empty))
        )

    def excerpt(self, start: int, end: int) -> TextBlock:
        """Return the byte range ``[start, end)`` as a single-text block."""
        data = np.append(self.data[start:end], np.uint8(NEWLINE))
        return TextBlock(data, np.array([0, len(data)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        """Return the length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its trailing newline."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def lowered(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBlock(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def single_spaced(self) -> TextBlock:
        """Return a copy with whitespace normalized to exactly one space before each word."""
        data = np.insert(self.data, self.offsets[:-1], SPACE)
        offsets = self.offsets + np.arange(len(self) + 1)
        is_whitespace = is_space(data)
        data[np.flatnonzero(is_whitespace & (data != SPACE))] = SPACE
        is_redundant = is_whitespace & np.roll(is_whitespace, -1)
        data[offsets[1:] - 1], is_redundant[offsets[1:] - 1] = NEWLINE, False
        return TextBlock(data, offsets)._drop(is_redundant)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBlock:
        """Return a copy with the given half-open spans removed. Each must lie within one text."""
        return self._drop(ragged.covered(starts, ends, len(self.data)))

    def array(self) -> pa.Array:
        """Return the texts as an Arrow binary array, including trailing newlines."""
        return ragged.binary_array(self.data, self.offsets)

    def texts(self, skip: int = 0) -> pa.Array:
        """Return each text as binary, without its first ``skip`` bytes or trailing newline."""
        return pa.array(
            [text[skip:-1] for text in self.array().to_pylist()], pa.binary()
        )

    def strings(self) -> list[str]:
        """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
        return [text[:-1].decode(errors="replace") for text in self.array().to_pylist()]

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(~is_space(self.data))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines_with(self, words: Spans) -> Spans:
        """Return the spans of lines that contain at least one of ``words``, excluding newlines."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.concatenate(([0], ends + 1))[:-1]
        has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
        return self._spans(starts[has_words], ends[has_words])

    def _drop(self, mask: np.ndarray) -> TextBlock:
        return TextBlock(
            self.data[~mask],
            self.offsets - ragged.offsets_from_lengths(self.count(mask)),
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))
