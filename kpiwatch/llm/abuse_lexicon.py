"""A lexicon of abusive terms, defined manually or learned from labelled documents.

Fuzzy match reliability varies by term. Words one edit from "idiot" are mostly misspellings of it,
whereas "trash" is one edit from "crash". Training therefore also runs the automata over the full
vocabulary and counts how often each term's neighbours occur in toxic and clean documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count_if,
    desc,
    length,
    sort_array,
    when,
)

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, map_batches, text_bytes
from kpiwatch.llm.chunks import iter_text_chunks
from kpiwatch.llm.lexicon_trie import MAX_TERM_LENGTH, NO_TERM, LexiconTrie
from kpiwatch.llm.logistic import sigmoid
from kpiwatch.llm.wording import WORDING_BLOCK_BYTES, TokenizedText
from kpiwatch.runtime import materialize, transient_tables

# Indexed by edit distance: the prior probability that a match is abusive, and the minimum term
# length required to allow that distance.
_PRIOR_PROBABILITIES = np.array([0.9, 0.4, 0.2])
_MIN_TERM_LENGTHS = np.array([1, 4, 7])
_PRIOR_WEIGHT = 2
_MIN_PROBABILITY = 0.01
# Approximate factor by which an abusive term multiplies the odds that a document is toxic.
_LIFT = 30
_LABELS = {"clean": 0, "toxic": 1}
_SATURATED_BITS = 48


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms and their match probabilities.

    ``chances[t, e]`` is the probability that a word at edit distance ``e`` from term ``t`` is
    abusive. ``harmless`` is an allowlist of words that are never treated as misspellings.
    ``crowded`` holds the indices of terms with edit-distance neighbours in clean documents.
    """

    terms: tuple[str, ...]
    chances: np.ndarray
    harmless: frozenset[str] = frozenset()
    crowded: tuple[int, ...] = ()

    @classmethod
    def of(cls, terms: Iterable[str], harmless: Iterable[str] = ()) -> Lexicon:
        """Build a lexicon of single words, allowing one edit for 4+ letters and two for 7+."""
        terms = tuple(dict.fromkeys(_lowercase_words(terms)))
        lengths = np.array([len(term) for term in terms]).reshape(-1, 1)
        probs = _PRIOR_PROBABILITIES * (lengths >= _MIN_TERM_LENGTHS)
        return cls(terms, probs, frozenset(_lowercase_words(harmless)))

    def trie(self) -> LexiconTrie:
        """Build a trie matching each term up to its largest edit distance with probability > 0."""
        max_edits = [np.flatnonzero(probs).max(initial=0) for probs in self.chances]
        return LexiconTrie(dict(zip(self.terms, max_edits)))


def learn_lexicon(
    labelled_df: DataFrame,
    max_terms: int = 5000,
    max_harmless: int = 100_000,
    max_false_positives: float = 30,
) -> Lexicon:
    """Learn a lexicon from all ``text, label`` rows, where label 1 is toxic and 0 is clean.

    Other labels are ignored, and the lexicon is empty unless both classes are present. The
    selection threshold grows with vocabulary size, so at most ``max_false_positives`` benign words
    are expected to pass. ``max_terms`` and ``max_harmless`` cap the model size, keeping the words
    with the strongest evidence.
    """
    with transient_tables(labelled_df.sparkSession):
        support_df = materialize(compute_word_support(labelled_df))
        agg_exprs = (
            F.sum("toxic"),
            F.sum("clean"),
            count_if(col("toxic") + col("clean") > 1),
        )
        toxic, clean, num_candidates = support_df.agg(*agg_exprs).first()
        if not (toxic and clean):
            return Lexicon.of([])
        # Log-likelihood ratio of a word's counts: abusive term versus benign word.
        prior_odds = toxic / clean
        log_norm = math.log((1 + prior_odds) / (1 + _LIFT * prior_odds))
        log_ratio = (
            col("toxic") * math.log(_LIFT) + (col("toxic") + col("clean")) * log_norm
        )
        scored_df = support_df.withColumn(
            "lead",
            log_ratio - math.log(max(num_candidates / max_false_positives, math.e)),
        )
        is_eligible = (
            (length("word") <= MAX_TERM_LENGTH) & (col("toxic") > 1) & (col("lead") > 0)
        )
        top_terms = (
            scored_df.where(is_eligible)
            .orderBy(desc("lead"), "word")
            .limit(max_terms)
            .toArrow()
        )
        toxic, clean, margin = (
            top_terms[name].to_numpy() for name in ("toxic", "clean", "lead")
        )
        prior_lexicon = Lexicon.of(top_terms["word"].to_pylist())
        probs = np.column_stack(
            (toxic / (toxic + clean + 1), prior_lexicon.chances[:, 1:])
        )
        lexicon = replace(prior_lexicon, chances=probs * sigmoid(margin - 1)[:, None])
        return _calibrate_with_neighbours(lexicon, support_df, prior_odds, max_harmless)


def compute_word_support(labelled_df: DataFrame) -> DataFrame:
    """Count each word's unquoted occurrences per label, returning ``word, clean, toxic``.

    Duplicate documents must not promote their rare words to terms, so a rare word counts only once
    per distinct preceding word. That count is approximated with a bitmap of their hashes.
    """
    schema = ", ".join(
        ["word string", *(f"{name} long, {name}_after long" for name in _LABELS)]
    )
    texts_df = labelled_df.select(text_bytes().alias("text"), col("label").cast("int"))
    counts_df = map_batches(
        texts_df.where(col("label").isin(*_LABELS.values())), schema, _count_words
    )
    agg_exprs = []
    for name in _LABELS:
        num_contexts = bit_count(bit_or(f"{name}_after"))
        support = when(num_contexts < _SATURATED_BITS, num_contexts).otherwise(
            F.sum(name)
        )
        agg_exprs.append(support.alias(name))
    return counts_df.groupBy("word").agg(*agg_exprs)


def _lowercase_words(words: Iterable[str]) -> list[str]:
    """Lowercase with Arrow to match document tokenization, since Python's casing rules differ."""
    return pc.utf8_lower(pa.array(list(words), pa.string())).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for rows, chunk, _, _ in iter_text_chunks(batch["text"], WORDING_BLOCK_BYTES):
            tokens = TokenizedText.of(chunk)
            labels = np.repeat(batch["label"].to_numpy()[rows], tokens.spans.counts())
            prev_hashes = ragged.previous(tokens.spans.hashes(), tokens.spans.offsets)
            context_bits = 1 << (prev_hashes & 63).view(np.int64)
            vocab_size = len(tokens.vocabulary)
            columns = {"word": tokens.vocabulary}
            for name, label in _LABELS.items():
                mask = (labels == label) & ~tokens.quoted
                bitmaps = np.zeros(vocab_size, np.int64)
                np.bitwise_or.at(bitmaps, tokens.codes[mask], context_bits[mask])
                counts = np.bincount(tokens.codes[mask], minlength=vocab_size)
                columns |= {name: counts, f"{name}_after": bitmaps}
            yield columns


def _calibrate_with_neighbours(
    lexicon: Lexicon, support_df: DataFrame, prior_odds: float, max_harmless: int
) -> Lexicon:
    """Allowlist harmless neighbours and calibrate fuzzy match probabilities on the other ones."""
    trie = lexicon.trie()

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            term_ids, edits = trie.nearest(batch["word"])
            is_neighbour = (term_ids != NO_TERM) & (edits > 0)
            input_columns = dict(
                zip(batch.schema.names, batch.filter(is_neighbour).columns)
            )
            yield {
                **input_columns,
                "term": term_ids[is_neighbour],
                "edits": edits[is_neighbour],
            }

    schema = "word string, clean long, toxic long, term long, edits long"
    neighbours_df = materialize(map_batches(support_df, schema, find_neighbours))
    is_harmless = (col("clean") > 1) & (col("clean") > col("toxic"))
    allowlist = (
        neighbours_df.where(is_harmless)
        .orderBy(desc("clean"), "word")
        .limit(max_harmless)
    )
    counts_df = (
        neighbours_df.where(~is_harmless).groupBy("term", "edits").sum("toxic", "clean")
    )
    term_ids, edits, toxic, clean = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )

    probs = lexicon.chances.copy()
    abusive_counts = (
        np.maximum(toxic - prior_odds * clean - 1, 0)
        + _PRIOR_WEIGHT * probs[term_ids, edits]
    )
    probs[term_ids, edits] = abusive_counts / (toxic + clean + _PRIOR_WEIGHT)
    probs[probs < _MIN_PROBABILITY] = 0
    (ambiguous_term_ids,) = (
        neighbours_df.where("clean > 0").agg(sort_array(collect_set("term"))).first()
    )
    allowlist = frozenset(allowlist.toArrow()["word"].to_pylist())
    return Lexicon(lexicon.terms, probs, allowlist, tuple(ambiguous_term_ids))
