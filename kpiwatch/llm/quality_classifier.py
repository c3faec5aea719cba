"""Scores document quality with boosted trees over full-text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import annotate
from kpiwatch.llm.boosting import BoostingParams, Forest, fit_forest
from kpiwatch.llm.chunks import iter_text_blocks
from kpiwatch.llm.sampling import SampleLimits, collect_sample
from kpiwatch.llm.texts import TextBlock

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=",
    "symbols": b"#*$%&<>@^~",
    "all_punctuation": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in chars for chars in _BYTE_CLASSES.values()] for b in range(256)], float
)
_SENTENCE_ENDS = list(b'.!?"')


def fit_quality_forest(
    labelled: DataFrame,
    limits: SampleLimits = SampleLimits(10_000),
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on a sample of ``doc_id, text, label``, where 1 is high quality and 0 is low quality.

    Other labels are ignored. With no labelled rows, every text scores 0.5.
    """
    texts, labels, sample_weight = collect_sample(
        labelled.where(col("label").isin(0, 1)), limits
    )
    blocks = [block for _, block in iter_text_blocks(texts)] or [
        TextBlock.of(pa.array([""]))
    ]
    features = np.concatenate([_build_feature_matrix(block) for block in blocks])[
        : len(labels)
    ]
    return fit_forest(features, labels.astype(float), boosting, sample_weight)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability that the text is high quality.

    A null text is scored as empty. Each row is scored independently on its full text, regardless of
    id or length, and empty input returns no rows. An existing ``score`` column is replaced.
    """
    return annotate(
        docs,
        "score double",
        lambda b: {"score": forest.probabilities(_build_feature_matrix(b))},
    )


def compute_text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute size, character, word and line statistics per text. Means over no values are 0."""
    words = block.words()
    lines = block.lines_with(words)
    n_words = np.maximum(words.counts(), 1)
    n_lines = np.maximum(lines.counts(), 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    run_starts = ragged.run_offsets(hashes, ragged.segment_ids(words.offsets))[:-1]
    ends_sentence = np.isin(block.data[lines.ends - 1], _SENTENCE_ENDS)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(values, words.offsets) / n_words

    return {
        **_byte_class_ratios(block),
        "bytes": block.sizes(),
        "words": words.counts(),
        "word_length": average_over_words(lengths),
        "word_length_variance": average_over_words(lengths**2)
        - average_over_words(lengths) ** 2,
        "one_byte_words": average_over_words(lengths == 1),
        "short_words": average_over_words((lengths == 2) | (lengths == 3)),
        "long_words": average_over_words(lengths > 20),
        "distinct_words": words.distinct_counts() / n_words,
        "changing_words": np.diff(np.searchsorted(run_starts, words.offsets)) / n_words,
        "in_repeated_phrases": average_over_words(words.in_repeated_window(5)),
        "words_per_line": words.counts() / n_lines,
        "distinct_lines": lines.distinct_counts() / n_lines,
        "sentence_lines": ragged.segment_sums(ends_sentence, lines.offsets) / n_lines,
    }


def _byte_class_ratios(block: TextBlock) -> dict[str, np.ndarray]:
    texts = np.split(block.data, block.offsets[1:-1])
    counts = np.array([np.bincount(text[:-1], minlength=256) for text in texts])
    return dict(
        zip(
            _BYTE_CLASSES,
            (counts @ _BYTE_CLASS_MATRIX).T / np.maximum(block.sizes(), 1),
        )
    )


def _build_feature_matrix(block: TextBlock) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(block).values()))
