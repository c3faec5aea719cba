"""Filter documents using fixed thresholds on text statistics and a predicted quality probability.

The probability comes from a logistic regression on hashed word and character n-grams. Its features
are relative frequencies, so scoring averages the weights without building a feature vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, annotate
from kpiwatch.llm.chunks import iter_text_blocks
from kpiwatch.llm.hashing import mix64, sliding_view
from kpiwatch.llm.logistic import SparseRow, fit_calibrated, sigmoid
from kpiwatch.llm.sampling import SampleLimits, collect_sample
from kpiwatch.llm.texts import Spans, TextBlock

SYMBOLS = b"#*$%&|<>"

_HASH_BITS = 18
_CHARACTER_ORDERS = (1, 2, 3)
_NGRAMS_AT_ONCE = 1 << 18
_VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Calibrated logistic regression model with one weight per n-gram hash bucket."""

    weights: np.ndarray
    bias: float

    def probabilities(self, block: TextBlock, words: Spans) -> np.ndarray:
        """Return the probability that each text is high quality."""
        logits = np.full(len(block), self.bias)
        for buckets, offsets, totals in _iter_ngram_buckets(block, words):
            weight_sums = ragged.segment_sums(
                self.weights.take(buckets), offsets, np.float64
            )
            logits += weight_sums / np.maximum(totals, 1)
        return sigmoid(logits)


def fit_ngram_model(
    labelled_docs: DataFrame, limits: SampleLimits = SampleLimits()
) -> NgramModel:
    """Fit the model on a sample of ``doc_id, text, label`` rows (1 = high quality, 0 = low).

    Other labels are ignored. If either class is missing, the model predicts the smoothed positive
    rate for every text, which is 0.5 if there are no labels at all.
    """
    texts, labels, sample_weights = collect_sample(
        labelled_docs.where(col("label").isin(0, 1)), limits
    )
    feature_rows = [
        row for _, block in iter_text_blocks(texts) for row in _iter_feature_rows(block)
    ]
    weights, bias = fit_calibrated(
        feature_rows, labels, 1 << _HASH_BITS, sample_weights
    )
    return NgramModel(weights.astype(np.float32), bias)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, a quality ``probability`` and pass/fail flags to ``docs``.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a window that repeats within the text). ``base_failed`` flags texts with too few words or too
    many repeated words, and ``kept`` flags the remaining texts that reach ``min_probability``.
    Null or empty texts have counts of 0 and therefore fail. Each row is evaluated independently and
    in full, regardless of its id or length, and empty input returns no rows. Existing columns with
    the same names as the output columns are overwritten.
    """

    def evaluate_rules(block: TextBlock) -> Columns:
        words = block.words()
        counts = _counts(block, words, thresholds.repeat_window)
        base_failed = (counts["n_words"] < thresholds.min_words) | (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        probability = model.probabilities(block, words)
        passed = ~base_failed & (probability >= thresholds.min_probability)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }

    return annotate(docs, _VERDICT, evaluate_rules)


def _counts(
    block: TextBlock, words: Spans, repeat_window: int
) -> dict[str, np.ndarray]:
    lines = block.lines_with(words)
    word_bytes = ragged.segment_sums(words.ends - words.starts, words.offsets)
    is_repeated = words.in_repeated_window(repeat_window)
    return {
        "n_words": words.counts(),
        "word_chars": word_bytes - block.count(block.data & 0xC0 == 0x80),
        "n_symbols": block.count(
            reduce(np.logical_or, (block.data == s for s in SYMBOLS))
        ),
        "n_dup_lines": lines.counts() - lines.distinct_counts(),
        "n_repeat_words": ragged.segment_sums(is_repeated, words.offsets),
    }


def _iter_ngram_buckets(
    block: TextBlock, words: Spans
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (hash buckets, per-text offsets, per-text totals) by feature type.

    The feature types are word unigrams, word bigrams, bigram shapes (both word lengths and whether
    the words are equal), and n-grams of one to three UTF-8 bytes.
    """
    hashes = words.hashes()
    lengths = np.minimum(words.ends - words.starts, 15).astype(np.int16)
    prev_hashes = ragged.previous(hashes, words.offsets)
    shapes = (ragged.previous(lengths, words.offsets) * 16 + lengths) * 2 + (
        prev_hashes == hashes
    )
    for start, end, offsets in ragged.iter_element_ranges(
        words.offsets, _NGRAMS_AT_ONCE
    ):
        unigrams = hashes[start:end]
        for keys in (
            unigrams,
            mix64(prev_hashes[start:end]) ^ unigrams,
            mix64(shapes[start:end]),
        ):
            yield (keys >> (64 - _HASH_BITS)).astype(np.intp), offsets, words.counts()

    for start, end, offsets in ragged.iter_element_ranges(
        block.offsets, _NGRAMS_AT_ONCE
    ):
        byte_windows = sliding_view(block.data[start : end + 3], "<u4")[
            : end - start
        ].copy()
        for valid_bytes in range(1, max(_CHARACTER_ORDERS)):
            tail_idx = (
                np.maximum(block.offsets[1:] - valid_bytes, block.offsets[:-1]) - start
            )
            byte_windows[
                tail_idx[(tail_idx >= 0) & (tail_idx < len(byte_windows))]
            ] &= (1 << 8 * valid_bytes) - 1
        for order in _CHARACTER_ORDERS:
            keys = ((byte_windows << (32 - 8 * order) >> 4) + order) * np.uint32(
                0x9E3779B1
            )
            yield (keys >> (32 - _HASH_BITS)).astype(np.intp), offsets, np.diff(
                block.offsets
            )


def _iter_feature_rows(block: TextBlock) -> Iterator[SparseRow]:
    """Yield each text's hash buckets and their frequencies, normalised per feature type."""
    batches = _iter_ngram_buckets(block, block.words())
    if len(block) == 1:
        dense = sum(
            np.bincount(buckets, minlength=1 << _HASH_BITS) / total
            for buckets, _, total in batches
        )
        yield np.flatnonzero(dense).astype(np.int32), dense[dense > 0].astype(
            np.float32
        )
        return
    batches = list(batches)
    for text_idx in range(len(block)):
        text_buckets = [
            buckets[offsets[text_idx] : offsets[text_idx + 1]]
            for buckets, offsets, _ in batches
        ]
        columns, inverse = np.unique(
            np.concatenate(text_buckets).astype(np.int32), return_inverse=True
        )
        weights = np.repeat(
            [1 / max(totals[text_idx], 1) for *_, totals in batches],
            list(map(len, text_buckets)),
        )
        yield columns, np.bincount(inverse, weights).astype(np.float32)
