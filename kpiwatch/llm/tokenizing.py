"""Cuts documents into pieces of token ids, with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, map_texts, text_bytes
from kpiwatch.llm.chunks import split_block
from kpiwatch.llm.piece_cache import CACHED_BLOCK_BYTES, PieceCache
from kpiwatch.llm.texts import TextBlock, is_space, decode_utf8_lossy

Pieces = tuple[pa.Array, np.ndarray]

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ENCODE_BATCH_SIZE = 512
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_PROBE_TEXT = " It's 12.5%  OFF,\tto-day.\n\nÇa va... U.S.A., naïve 日本語 " + "x".join(
    string.punctuation
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the pieces of each document.

    A document is its text's ids followed by ``end_id``, so a null or empty text is that id alone.
    Only one longer than ``max_length`` is cut, into pieces of that length and a rest. ``ids`` holds
    little-endian unsigned 32-bit integers. Every row gives its own pieces, whatever its id. Other
    columns are ignored, and an empty table gives no rows.

    A tokenizer that drops white space, as a probe text shows, is called only once for each
    different word, and a long text is read in parts. Any other is called for each different text.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cut = _select_splitter(tokenizer)
    cache = PieceCache(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    limit = sys.maxsize if cut is _keep_whole_texts else CACHED_BLOCK_BYTES

    def pieces(block: TextBlock, batch: pa.RecordBatch) -> Columns:
        parts = (part.block for part in split_block(block, limit))
        found = [
            cache.ids(*cut(part), partial(_encode, shared.value)) for part in parts
        ]
        ids, offsets = np.concatenate([ids for ids, _ in found]), sum(
            ends for _, ends in found
        )
        ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
        counts = -(-lengths // max_length)
        text = np.repeat(np.arange(len(block)), counts)
        piece = ragged.ranges(0, counts)
        length = np.minimum(lengths[text] - piece * max_length, max_length)
        return {
            "doc_id": batch["doc_id"].take(text),
            "piece": piece,
            "start": piece * max_length,
            "length": length,
            "ids": ragged.binary_array(
                ids.astype("<u4"), 4 * ragged.offsets_from_lengths(length)
            ),
        }

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_texts(texts, _PIECES_SCHEMA, pieces, CACHED_BLOCK_BYTES)


def _select_splitter(tokenizer: Tokenizer) -> Callable[[TextBlock], Pieces]:
    """The cut that leaves the fewest different pieces without changing the probe's ids."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    probes = [
        TextBlock.of(pa.array([text])) for text in (_PROBE_TEXT, " x ".join(added))
    ]
    cuts = (
        partial(_split_lowercase_words, added=[a.encode().lower() for a in added]),
        _words,
        _keep_whole_texts,
    )
    ids = [
        [_encode(tokenizer, cut(probe)[0]).flatten() for probe in probes]
        for cut in cuts
    ]
    return cuts[ids.index(ids[-1])]


def _split_lowercase_words(block: TextBlock, added: Sequence[bytes]) -> Pieces:
    """Words in lower case, also cut where punctuation follows a letter.

    Neither may happen to the tokenizer's ``added`` tokens, nor to a letter before a combining mark.
    """
    lowered = block.lowered().data
    if any(map(lowered.tobytes().__contains__, added)):
        return _words(block)
    data = np.where(np.roll(block.data, -1) < 0x80, lowered, block.data)
    letters = data - np.uint8(ord("a")) < 26
    after_letters = np.flatnonzero(np.roll(letters, 1) & ~letters)
    punctuation = after_letters[_IS_PUNCTUATION[data[after_letters]]]
    return _words(TextBlock(data, block.offsets), punctuation)


def _words(block: TextBlock, further_cuts: Sequence[int] = ()) -> Pieces:
    in_word = ~is_space(block.data)
    begins = in_word & ~np.roll(in_word, 1)
    begins[np.asarray(further_cuts, int)] = True
    data = block.data[in_word]
    edges = np.append(np.flatnonzero(begins[in_word]), len(data))
    return ragged.binary_array(data, edges), ragged.offsets_from_lengths(
        block.count(begins)
    )


def _keep_whole_texts(block: TextBlock) -> Pieces:
    return block.texts(), np.arange(len(block) + 1)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    parts = []
    for first in range(0, len(texts), _ENCODE_BATCH_SIZE):
        chunk = decode_utf8_lossy(texts[first : first + _ENCODE_BATCH_SIZE]).to_numpy(
            zero_copy_only=False
        )
        encoded = tokenizer.encode_batch_fast(chunk.tolist(), add_special_tokens=False)
        parts.append(
            pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))
        )
    return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()
