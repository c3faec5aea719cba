"""Byte-level BPE tokenizer that loads a merge ranks file and produces the same ids as tiktoken.

Tokens are stored in a linked list, and mergeable adjacent pairs are queued in buckets by rank. The
lowest-ranked bucket is merged in one step across all pre-tokens in a block. Entries invalidated by
an earlier merge are skipped when dequeued, so the running time is linear even for a pre-token of
millions of bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, annotate
from kpiwatch.llm.piece_cache import CACHED_BLOCK_BYTES, PieceCache
from kpiwatch.llm.rank_queue import RankQueue
from kpiwatch.llm.texts import TextBlock

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes and the lookup table of pair merges. A token's id is its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a file on the submitting machine that has one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank map, which must include all 256 single bytes."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, ids = np.array([*pairs, (np.iinfo(np.int64).max, _NONE)]).T.copy()
        tokens = pa.array(
            [tokens_by_rank.get(r, b"") for r in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        return cls(
            tokens, np.array([ranks[bytes([byte])] for byte in range(256)]), keys, ids
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or -1 if the pair cannot be merged."""
        keys = left << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[indices] == keys, self.pair_ids[indices], _NONE)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of ids. Exact vocabulary matches skip merging."""
        block = TextBlock.of(pre_tokens)
        match_ids = pc.index_in(pre_tokens, self.tokens)
        match_ids = match_ids.fill_null(_NONE).to_numpy()
        ids = self.byte_ids[block.data]
        ids[np.repeat(match_ids != _NONE, np.diff(block.offsets))] = _NONE
        ids[block.offsets[:-1][match_ids != _NONE]] = match_ids[match_ids != _NONE]
        ids[block.offsets[1:] - 1] = _NONE
        chain = _TokenChain(self, ids, block.offsets)
        chain.merge_all()
        return chain.lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping null and unknown ids."""
        ids, offsets = ragged.list_parts(id_lists)
        ids = ids.fill_null(_NONE).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, token_offsets = ragged.binary_parts(self.tokens.take(valid_ids))
        return ragged.binary_array(data, token_offsets[offsets]).cast(pa.binary())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's token ``ids`` to ``docs``, encoding each match of ``pattern`` independently.

    There are no special tokens. Null or empty text produces no ids, and invalid UTF-8 is read as
    U+FFFD. ``round_trip`` also decodes the ids into a binary ``decoded`` column in the same pass.
    Rows are encoded independently and without truncation, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    cache = PieceCache(docs.sparkSession)
    splitter = regex.compile(pattern)

    def encode_block(block: TextBlock) -> Columns:
        matches = [
            pa.array(splitter.findall(text), pa.large_string())
            for text in block.strings()
        ]
        offsets = ragged.offsets_from_lengths(
            [len(pre_tokens) for pre_tokens in matches]
        )
        ids = ragged.list_array(
            *cache.ids(pa.concat_arrays(matches), offsets, vocabulary.encode)
        )
        return (
            {"ids": ids, "decoded": vocabulary.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return annotate(docs, schema, encode_block, block_bytes=CACHED_BLOCK_BYTES)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, treating null lists as empty."""
    decode_udf = arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "binary")
    return df.withColumn("decoded", decode_udf("ids"))


class _TokenChain:
    """Doubly linked list of the tokens in a batch of pre-tokens, indexed by byte position.

    Each pre-token is followed by a sentinel node that has no id and is never merged.
    """

    def __init__(
        self, vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        positions = np.arange(len(ids))
        self._vocabulary = vocabulary
        self._ids = ids
        self._offsets = offsets
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.empty_like(positions)
        self._queue = RankQueue(len(vocabulary.tokens))
        self._enqueue(positions, vocabulary.merged(self._ids, np.roll(self._ids, -1)))

    def merge_all(self) -> None:
        """Apply all possible merges, lowest rank first and left to right within a rank."""
        while self._queue:
            rank, bucket = self._queue.pop()
            positions = np.array(bucket)
            positions = positions[self._pair_ranks[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, positions)

    def lists(self) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        token_positions = np.flatnonzero(self._ids != _NONE)
        ids = self._ids[token_positions].astype(np.int32)
        return ragged.list_array(ids, token_positions.searchsorted(self._offsets))

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        left_pos = self._without_overlaps(candidates)
        right_pos = self._after[left_pos]
        prev_pos = self._before[left_pos]
        next_pos = self._after[right_pos]
        prev_ids = self._ids[prev_pos]
        adjacent = np.flatnonzero(next_pos[:-1] == left_pos[1:])
        prev_pos[adjacent + 1], prev_ids[adjacent + 1] = left_pos[adjacent], rank
        prev_ranks = self._vocabulary.merged(prev_ids, rank)
        next_ranks = self._vocabulary.merged(rank, self._ids[next_pos])

        # Stop after the first merge that creates a lower-ranked pair, as that pair takes priority.
        has_lower_rank = (
            np.minimum(prev_ranks.view(np.uint64), next_ranks.view(np.uint64)) < rank
        )
        to_merge = slice(has_lower_rank.argmax() + 1 if has_lower_rank.any() else None)
        if to_merge.stop:
            self._queue.push(
                (rank, p)
                for p in candidates[candidates > left_pos[to_merge][-1]].tolist()
            )

        self._ids[left_pos[to_merge]] = rank
        self._ids[right_pos[to_merge]] = self._pair_ranks[right_pos[to_merge]] = _NONE
        self._after[left_pos[to_merge]], self._before[next_pos[to_merge]] = (
            next_pos[to_merge],
            left_pos[to_merge],
        )
        self._enqueue(left_pos[to_merge], next_ranks[to_merge])
        self._enqueue(prev_pos[to_merge], prev_ranks[to_merge])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, starting from the left."""
        is_disjoint = self._after[positions[:-1]] != positions[1:]
        if is_disjoint.all():
            return positions
        run_lengths = np.diff(
            np.flatnonzero(np.concatenate(([True], is_disjoint, [True])))
        )
        return positions[ragged.ranges(0, run_lengths) % 2 == 0]

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._pair_ranks[positions] = ranks
        mergeable = ranks != _NONE
        self._queue.push(zip(ranks[mergeable].tolist(), positions[mergeable].tolist()))
