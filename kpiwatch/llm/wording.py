"""Word tokenization that strips punctuation, lowercases words and flags those in quotations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kpiwatch.llm import ragged
from kpiwatch.llm.texts import Spans, TextBlock, is_alphanumeric, decode_utf8_lossy

# Each distinct word is looked up once per block, so large blocks amortize the lookup cost.
WORDING_BLOCK_BYTES = 2 * 1024 * 1024
MAX_QUOTATION_BYTES = 400

# Symbols treated as masked letters when they appear inside a word, as in "st*pid".
_MASK_CHARS = b"*@$!"
_PAUSE_PUNCTUATION = list(b".,!?")


@dataclass(frozen=True)
class TokenizedText:
    """Dictionary-encoded words: word ``i`` of ``spans``, lowercased, is ``vocabulary[codes[i]]``."""

    spans: Spans
    vocabulary: pa.Array
    codes: np.ndarray
    quoted: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> TokenizedText:
        """Tokenize a block of texts into words."""
        block = block.lowered()
        data = block.data
        in_word = is_alphanumeric(block.data)
        # In UTF-8, Latin-1 symbols start with C2, and general punctuation starts with E2 80.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero(data == 0xE2)
        three_byte = three_byte[data[three_byte + 1] == 0x80]
        in_word[
            np.concatenate(
                (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
            )
        ] = False
        mask_positions = np.flatnonzero(
            np.logical_or.reduce([data == char for char in _MASK_CHARS])
        )
        in_word[mask_positions] = (
            in_word[mask_positions - 1] & in_word[mask_positions + 1]
        )

        spans = block.runs(in_word)
        words = ragged.binary_array(
            data[in_word], ragged.offsets_from_lengths(spans.ends - spans.starts)
        )
        encoded = words.dictionary_encode()
        # Positions of straight quotes, guillemets and curly quotes, keyed by length in bytes.
        quote_positions = {
            1: np.flatnonzero((data == ord('"')) | (data == ord("'"))),
            2: two_byte[data[two_byte + 1] | 0x10 == 0xBB],
            3: three_byte[data[three_byte + 2] & 0xF8 == 0x98],
        }
        quoted_ranges = np.searchsorted(
            spans.starts, _find_quoted_spans(block, in_word, quote_positions)
        )
        quoted = ragged.covered(*quoted_ranges, len(spans.starts))
        vocabulary = pc.utf8_lower(decode_utf8_lossy(encoded.dictionary))
        return cls(spans, vocabulary, encoded.indices.to_numpy(), quoted)


def _find_quoted_spans(
    block: TextBlock, in_word: np.ndarray, quote_positions: dict[int, np.ndarray]
) -> np.ndarray:
    """Return the start and end offsets of quoted spans up to ``MAX_QUOTATION_BYTES`` long.

    Opening and closing quote characters vary by language, so quotes are classified by which side
    is adjacent to a word. An apostrophe has word characters on both sides, so it is ignored.
    """
    positions = np.concatenate(list(quote_positions.values()))
    can_open = ~in_word[positions - 1] & ~np.isin(
        block.data[positions - 1], _PAUSE_PUNCTUATION
    )
    can_close = ~in_word[
        np.concatenate([starts + length for length, starts in quote_positions.items()])
    ]
    order = np.argsort(positions)
    positions, can_open, can_close = (
        c[order[(can_open | can_close)[order]]]
        for c in (positions, can_open, can_close)
    )
    in_same_text = np.diff(np.searchsorted(block.offsets, positions, "right")) == 0
    is_pair = (
        can_open[:-1]
        & can_close[1:]
        & in_same_text
        & (np.diff(positions) <= MAX_QUOTATION_BYTES)
    )
    return np.array([positions[:-1][is_pair], positions[1:][is_pair]])
