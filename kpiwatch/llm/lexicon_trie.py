"""Finds the lexicon term nearest to each word, by intersecting Levenshtein automata with a trie.

A word's automaton accepts the strings within a maximum edit distance of it. Its states are stored
as one bitmask per edit distance (Wu and Manber, 1992), so the automata of many words can traverse
the trie together, breadth first. A branch is pruned as soon as the automaton has no active state.

Transposing two adjacent letters is one of the most common typos, and counts as one edit (Schulz and
Mihov, 2002). This needs one more bitmask per edit distance to track pending transpositions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kpiwatch.llm import ragged

MAX_EDITS = 2
MAX_TERM_LENGTH = 48
NO_TERM = -1

_BATCH_CELLS = 1 << 18
# Bit j of row e: the current prefix is within e edits of the word's first j characters. Rows from
# _SWAPS on hold the states added to rows 1 and up if the next letter completes a transposition.
_SWAPS = MAX_EDITS + 1
_INITIAL_STATES = [[(2 << edits) - 1] for edits in range(_SWAPS)] + [[0]] * MAX_EDITS


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance, measured in code points."""

    def __init__(self, tolerances: Mapping[str, int]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in tolerances):
            raise ValueError(f"terms must have from 1 to {MAX_TERM_LENGTH} characters")
        self._tolerances = np.array(list(tolerances.values()), int)
        self._alphabet = np.unique([0, *map(ord, "".join(tolerances))])
        prefixes = {
            term[:end] for term in tolerances for end in range(1, len(term) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [nodes[prefix[:-1]] for prefix in prefixes[1:]]
        self._children = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._letter = self._alphabet.searchsorted(
            [0, *(ord(p[-1]) for p in prefixes[1:])]
        )

        # Pruning bounds per subtree: max edits, match length range and letters shared by all terms.
        self._term = np.full(len(nodes), NO_TERM)
        self._edits, self._longest = np.zeros((2, len(nodes)), np.int8)
        self._shortest = np.full(len(nodes), MAX_TERM_LENGTH, np.int8)
        self._common = np.full(len(nodes), ~np.uint64(0))
        for term_id, (term, edits) in enumerate(tolerances.items()):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]] = term_id
            self._edits[path] = np.maximum(self._edits[path], edits)
            self._shortest[path] = np.minimum(self._shortest[path], len(term) - edits)
            self._longest[path] = np.maximum(self._longest[path], len(term) + edits)
            self._common[path] &= np.bitwise_or.reduce(
                _letter_bits(self._letter[path[1:]])
            )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term within tolerance, and its edit distance.

        Ties go to the first term. Empty and unmatched words get ``NO_TERM``.
        """
        terms = np.full(len(words), NO_TERM)
        edits = np.zeros(len(words), int)
        lengths = pc.utf8_length(words).to_numpy()
        in_range = (lengths >= max(self._shortest[0], 1)) & (
            lengths <= self._longest[0]
        )
        eligible = np.flatnonzero(in_range)
        step = max(1, _BATCH_CELLS // max(len(self._alphabet), 64))
        for batch in (
            eligible[start : start + step] for start in range(0, len(eligible), step)
        ):
            word, term, distance = self._matches(words.take(batch), lengths[batch])
            worst_first = np.lexsort((term, distance))[::-1]
            terms[batch[word[worst_first]]] = term[worst_first]
            edits[batch[word[worst_first]]] = distance[worst_first]
        return terms, edits

    def _matches(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return ``word, term, edits`` for every match within tolerance."""
        transitions, absent = self._automata(words, lengths)
        word, node, matches = np.arange(len(words)), np.zeros(len(words), int), []
        states = np.repeat(_INITIAL_STATES, len(words), axis=1)
        while len(word):
            counts = self._children[node + 1] - self._children[node]
            parent = np.repeat(np.arange(len(word)), counts)
            word, node = word[parent], ragged.ranges(self._children[node], counts)
            feasible = (
                np.bitwise_count(self._common[node] & absent[word]) <= self._edits[node]
            )
            length = lengths[word]
            feasible &= (self._shortest[node] <= length) & (
                length <= self._longest[node]
            )
            word, node, parent = (
                column.compress(feasible) for column in (word, node, parent)
            )

            states = _advance_states(
                states.take(parent, axis=1), transitions[word, self._letter[node]]
            )
            active = np.flatnonzero(states[self._edits[node], np.arange(len(node))])
            word, node, states = word[active], node[active], states.take(active, axis=1)

            terminal = np.flatnonzero(self._term[node] != NO_TERM)
            edits = (~states[:_SWAPS, terminal] >> lengths[word[terminal]] & 1).sum(
                axis=0
            )
            term = self._term[node[terminal]]
            matches.append(
                np.array([word[terminal], term, edits])[
                    :, edits <= self._tolerances[term]
                ]
            )
        return np.hstack(matches)

    def _automata(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build each word's per-letter transition masks and a bitmask of its absent letters."""
        text = ragged.binary_parts(words)[0].tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unknown = len(self._alphabet)
        letter_lookup = np.full(self._alphabet[-1] + 2, unknown)
        letter_lookup[self._alphabet] = np.arange(unknown)
        letters = letter_lookup.take(codes, mode="clip")
        offsets = ragged.offsets_from_lengths(lengths)
        transitions = np.zeros((len(words), unknown + 1), np.int64)
        flat_indices = ragged.segment_ids(offsets) * (unknown + 1) + letters
        np.add.at(transitions.ravel(), flat_indices, 1 << ragged.ranges(1, lengths))
        return transitions, ~np.bitwise_or.reduceat(_letter_bits(letters), offsets[:-1])


def _advance_states(states: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
    """Advance by one letter via a match, transposition, insertion, substitution or deletion."""
    active = states[:_SWAPS]
    pending_swaps = states[_SWAPS:]
    next_states = np.concatenate((active << 1, active[:-1] << 2)) & match_mask
    next_states[1:_SWAPS] |= pending_swaps & match_mask << 1
    for edits in range(1, _SWAPS):
        next_states[edits] |= (
            active[edits - 1] | (active[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states


def _letter_bits(letters: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (letters & 63).astype(np.uint64)
