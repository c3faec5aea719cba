"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    length,
    lit,
    pmod,
    xxhash64,
)

from kpiwatch.llm.batches import text_bytes
from kpiwatch.runtime import staged

_HASH_RANGE = 2**48
# Fraction of each sample allocated equally across labels, so that rare labels are represented.
_UNIFORM_FRACTION = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows, text bytes and distinct labels (most frequent first) in a sample."""

    rows: int = 4000
    text_bytes: int = 64 * 1024 * 1024
    labels: int = 256


class Sample(NamedTuple):
    """Labelled texts with ``weights`` (minimum 1) that restore the source label distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def collect_sample(
    labelled_docs: DataFrame, limits: SampleLimits, *, balanced: bool = False
) -> Sample:
    """Collect a stratified sample, selected and ordered by a hash of id and text.

    Label proportions roughly match the input, with a minimum quota for rare labels. If
    ``balanced``, all labels get the same quota. Rows with a null ``label`` are excluded. Texts are
    never truncated.
    """
    labelled_docs = labelled_docs.where(col("label").isNotNull())
    ranked_labels = (
        labelled_docs.groupBy("label").count().orderBy(desc("count"), "label")
    )
    counts = dict(ranked_labels.limit(limits.labels).collect())
    if not counts:
        return Sample(pa.array([], pa.binary()), np.array([]), np.array([]))
    total = sum(counts.values())
    uniform_frac = 1 if balanced else _UNIFORM_FRACTION
    quotas = {
        label: uniform_frac / len(counts) + (1 - uniform_frac) * n / total
        for label, n in counts.items()
    }
    # Oversample by four standard deviations so that a label rarely falls short of its quota.
    cutoffs = {
        label: math.ceil(
            _HASH_RANGE
            * min(1, (math.sqrt(quota * limits.rows) + 2) ** 2 / counts[label])
        )
        for label, quota in quotas.items()
    }

    row_hash = pmod(xxhash64("doc_id", "text"), lit(_HASH_RANGE))
    # The constant cutoff allows predicate pushdown through a join with the labels to the text scan.
    candidates = labelled_docs.where(
        (row_hash < max(cutoffs.values())) & (row_hash < _lookup_by_label(cutoffs))
    )
    candidates = candidates.select(
        "label", text_bytes().alias("text"), row_hash.alias("draw")
    )
    candidates = candidates.where(
        length("text") <= _lookup_by_label(quotas) * limits.text_bytes
    )
    with staged(candidates, candidates.sparkSession) as candidates:
        cutoffs |= _find_hash_cutoffs(limits, candidates, quotas)
        sample = candidates.where(col("draw") < _lookup_by_label(cutoffs)).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_numpy()
    return Sample(
        sample["text"].combine_chunks(), labels, _compute_sample_weights(labels, counts)
    )


def _compute_sample_weights(labels: np.ndarray, source_counts: dict) -> np.ndarray:
    classes, inverse, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    class_weights = (
        np.array([source_counts[label] for label in classes]) / sample_counts
    )
    return class_weights[inverse] / min(class_weights, default=1)


def _find_hash_cutoffs(
    limits: SampleLimits, candidates: DataFrame, quotas: dict
) -> dict:
    """For each oversampled label, return the first hash that exceeds its row or byte quota."""
    agg_exprs = count("*").alias("rows"), F.sum(length("text")).alias("bytes")
    sizes = (
        candidates.groupBy("label", "draw")
        .agg(*agg_exprs)
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    cumulative = sizes.groupby("label")[["rows", "bytes"]].cumsum()
    used_frac = np.maximum(
        cumulative["rows"] / limits.rows, cumulative["bytes"] / limits.text_bytes
    )
    return (
        sizes[used_frac > sizes["label"].map(quotas)]
        .groupby("label")["draw"]
        .min()
        .to_dict()
    )


def _lookup_by_label(values: dict) -> Column:
    return create_map(*(lit(item) for pair in values.items() for item in pair))[
        col("label")
    ]
