"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the character n-grams of length up to ``max_order`` that two texts share,
normalised so that self-similarity is 1. The Nystrom approximation restricts the regression to
kernel values against a few landmark texts. Those values are linear in a text's presence vector, so
the product of landmarks and coefficients is precomputed and a batch of texts is scored with a
single matrix multiplication.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, annotate
from kpiwatch.llm.sampling import SampleLimits, collect_sample
from kpiwatch.llm.texts import SPACE, TextBlock

UNDETERMINED = "und"

_HASH_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_PRODUCT = 64
_CHARACTERS_AT_ONCE = 1 << 18
# Lower bound on the score denominator, which penalises texts that match no language well.
_FULL_EVIDENCE = 0.5


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


# Basic Multilingual Plane lookup table: lowercases letters and marks, and maps the rest to a space.
_FOLDED = np.array([_normalize_char(chr(code)) for code in range(0x10000)], np.uint16)


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters: maximum n-gram length, number of landmarks and ridge penalty."""

    max_order: int = 4
    landmarks: int = 256
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one column of n-gram weights per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    max_order: int

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return one-vs-rest regression outputs: near 1 for a text's language, otherwise near 0."""
        return np.concatenate(
            [
                batch @ self.weights
                for batch in iter_ngram_vectors(texts, self.max_order)
            ]
        )


def fit_language_model(
    labelled: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: KernelSettings = KernelSettings(),
) -> LanguageModel:
    """Fit a language classifier on a class-balanced sample of ``doc_id, text, lang``.

    Rows with no language label or no letters are ignored.
    """
    labelled = labelled.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    )
    sample, labels, _ = collect_sample(labelled, limits, balanced=True)
    texts = TextBlock.of(sample).strings()
    valid_indices = [i for i, text in enumerate(texts) if _has_letter(text)]
    if not valid_indices:
        zero_weights = np.zeros((1 << _HASH_BITS, 1), np.float32)
        return LanguageModel((UNDETERMINED,), zero_weights, settings.max_order)
    texts = [texts[i] for i in valid_indices]
    languages, classes = np.unique(labels[valid_indices], return_inverse=True)
    targets = np.eye(len(languages))[classes]

    rank_in_class = (targets.cumsum(axis=0) * targets).sum(axis=1)
    landmark_indices = np.argsort(rank_in_class, kind="stable")[: settings.landmarks]
    landmarks = np.concatenate(
        list(
            iter_ngram_vectors([texts[i] for i in landmark_indices], settings.max_order)
        )
    )
    active_features = np.flatnonzero(landmarks.any(axis=0))
    landmarks = landmarks[:, active_features].T
    kernel = np.concatenate(
        [
            batch.take(active_features, axis=1) @ landmarks
            for batch in iter_ngram_vectors(texts, settings.max_order)
        ]
    ).astype(float)

    weights = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    weights[active_features] = landmarks @ fit_nystrom_ridge(
        kernel, kernel[landmark_indices], targets, settings.ridge
    )
    return LanguageModel(tuple(languages), weights, settings.max_order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its normalised confidence (``score``).

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model had no training data. Ties go to the language that sorts first. Each row is classified
    independently, using only its text. Long texts are processed in chunks without truncation, and
    empty input returns no rows. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict(block: TextBlock) -> Columns:
        texts = block.strings()
        outputs = model.outputs(texts).astype(float)
        clipped = np.maximum(outputs, 0)
        score = clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), _FULL_EVIDENCE)
        language = np.array(model.languages, object)[outputs.argmax(axis=1)]
        has_letter = np.array([_has_letter(text) for text in texts])
        return {
            "lang_pred": np.where(has_letter, language, UNDETERMINED),
            "score": score * has_letter,
        }

    return annotate(docs, "lang_pred string, score double", predict)


def iter_ngram_vectors(texts: Sequence[str], max_order: int) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalised presence vectors of hashed n-grams, one row per text."""
    padding = " " * (max_order - 1)
    for batch_start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        padded = [
            f"{padding}{text} "
            for text in texts[batch_start : batch_start + _TEXTS_PER_PRODUCT]
        ]
        joined = "".join([*padded, padding])
        offsets = ragged.offsets_from_lengths([len(t) for t in padded])
        presence = np.zeros(len(padded) << _HASH_BITS, bool)
        for start, end, chunk_offsets in ragged.iter_element_ranges(
            offsets, _CHARACTERS_AT_ONCE
        ):
            codes = np.frombuffer(
                joined[start : end + len(padding)].encode("utf-32-le"), np.uint32
            )
            codes = np.where(
                codes < len(_FOLDED), _FOLDED.take(codes, mode="clip"), codes
            )
            row_starts = ragged.segment_ids(chunk_offsets) << _HASH_BITS
            hashes = np.zeros(end - start, "u4")
            for order in range(max_order):
                hashes = (
                    hashes ^ hashes >> 15 ^ codes[order : order + len(hashes)]
                ) * _MULTIPLIER
                presence[row_starts + (hashes >> (32 - _HASH_BITS))] = True
        presence = presence.reshape(len(padded), -1)
        yield presence * np.array(
            [[np.count_nonzero(row) ** -0.5] for row in presence], np.float32
        )


def fit_nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a ridge regression on Nystrom features and return the landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    regularised_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
