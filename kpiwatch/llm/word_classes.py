"""Exchange clustering of words for a class-based bigram model (Martin, Liermann and Ney, 1998)."""

from __future__ import annotations

import numpy as np


def exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign each word a class, where ``bigrams[i, j]`` counts word ``i`` followed by word ``j``.

    Each sweep greedily moves every word to the class that maximizes the likelihood, until
    convergence or ``max_sweeps``.
    """
    out_totals = bigrams.sum(axis=1)
    in_totals = bigrams.sum(axis=0)
    by_frequency = np.argsort(-out_totals, kind="stable")
    classes = np.empty(len(bigrams), np.intp)
    classes[by_frequency] = np.arange(len(bigrams)) % n_classes
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    predecessors = bigrams.T.copy()

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in by_frequency[(out_totals + in_totals)[by_frequency] > 0]:
            old_class = classes[word]
            self_loops = bigrams[word, word]
            out_counts = np.bincount(classes, bigrams[word], n_classes)
            in_counts = np.bincount(classes, predecessors[word], n_classes)
            out_counts[old_class] -= self_loops
            in_counts[old_class] -= self_loops
            _add_word_to_class(
                class_bigrams, old_class, -out_counts, -in_counts, -self_loops
            )
            gains = _gains(class_bigrams, out_counts, in_counts, self_loops)
            classes[word] = (
                gains.argmax() if gains.max() > gains[old_class] + 1e-6 else old_class
            )
            _add_word_to_class(
                class_bigrams, classes[word], out_counts, in_counts, self_loops
            )
        if np.array_equal(previous_classes, classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def _add_word_to_class(
    class_bigrams: np.ndarray,
    class_id: int,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += out_counts
    class_bigrams[:, class_id] += in_counts
    class_bigrams[class_id, class_id] += self_loops


def _gains(
    class_bigrams: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned word to each class."""
    successors = np.flatnonzero(out_counts)
    predecessors = np.flatnonzero(in_counts)
    diag = class_bigrams.diagonal()
    return (
        _growth(class_bigrams[:, successors], out_counts[successors]).sum(axis=1)
        + _growth(class_bigrams[predecessors].T, in_counts[predecessors]).sum(axis=1)
        + (
            _growth(diag, out_counts + in_counts + self_loops)
            - _growth(diag, out_counts)
            - _growth(diag, in_counts)
        )
        - _growth(class_bigrams.sum(axis=1), out_counts.sum() + self_loops)
        - _growth(class_bigrams.sum(axis=0), in_counts.sum() + self_loops)
    )


def _growth(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when ``counts`` increases by ``added``."""
    new_counts = counts + added
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
