"""Rank all documents for each query item by BM25, using pipelined term partitioning.

Follows Moffat, Webber, Zobel and Baeza-Yates (2007). Each term is assigned to one term partition
(its ``owner``), and the partitions are processed in sequence, rarest terms first. Items are batched
into bundles that hold a sparse score accumulator for each remaining candidate document. Each stage
cogroups a bundle with one partition's postings and adds their score contributions. Scores are
integers, so they do not depend on summation order.

Each bundle runs through the pipeline once per document shard, which bounds the group size however
frequent a term or text is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from kpiwatch.functions.numeric import sum_columns
from kpiwatch.llm import ragged
from kpiwatch.llm.postings import (
    POSTING,
    build_inverted_index,
    compute_term_frequencies,
    build_term_filter,
)
from kpiwatch.runtime import broadcast_if_small, materialize, transient_tables

# A term moves to the next partition when it appears in more than 1/bound of the documents.
_OWNER_BOUNDS = (128, 16, 3)
_BUNDLE_TERMS = 1 << 16
_ACCUMULATORS = "array<struct<item_id: long, place: int, score: long>>"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent.

    Given N non-empty documents with L terms in total, a document with n terms has length norm
    ``m = 100 - b + b * n * N div L``. A term with document frequency df has weight
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Each occurrence of the term in a query
    adds ``w * (10**9 * tf div (1000 * tf + k1 * m))`` to the score of a document with term
    frequency tf.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    ranking: Bm25Params = Bm25Params(),
    *,
    shard_documents: int = 8192,
    bundle_items: int = 256,
) -> DataFrame:
    """Return the exact top ``k`` documents per item as ``item_id, rank, doc_id, score``.

    ``items`` has columns ``item_id, text``. Only positive scores are ranked, and ties go to the
    smaller ``doc_id``. Null or empty texts have no terms and never match. If either input is empty,
    no rows are returned. Long texts are processed in chunks without truncation. Rows with a null id
    are dropped. Every row of ``docs`` counts as a document, including duplicates, whereas ``items``
    is deduplicated on id and text. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    items = items.select("item_id", "text").dropna(subset="item_id").distinct()
    docs = docs.select("doc_id", "text").dropna(subset="doc_id")
    with transient_tables(docs.sparkSession) as keep:
        query_terms = materialize(compute_term_frequencies(items, "item_id"))
        index = materialize(
            build_inverted_index(docs, build_term_filter(query_terms), shard_documents)
        )
        candidates = _accumulate_scores(query_terms, index, k, ranking, bundle_items)
        rank_window = Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return keep(
            ranked.where(col("rank") <= k).select("item_id", "rank", "doc_id", "score")
        )


def can_reach_top_k(scores: np.ndarray, to_come: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the accumulators that can still reach their item's top ``k``.

    ``to_come`` is an upper bound on each item's remaining score. A pruned document may restart from
    0 in a later term partition, but cannot reach the top ``k``. Once the bound is 0, only the first
    ``k`` documents tied at the threshold are kept.
    """
    threshold = np.partition(scores, -k, axis=1)[:, [-k]] if scores.shape[1] > k else 0
    tied = (scores == threshold) & (to_come == 0)[:, None]
    excess_ties = tied & (np.cumsum(tied, axis=1, dtype=np.int32) > k)
    return (scores > 0) & (scores + to_come[:, None] >= threshold) & ~excess_ties


def _accumulate_scores(
    query_terms: DataFrame,
    index: DataFrame,
    k: int,
    ranking: Bm25Params,
    bundle_items: int,
) -> DataFrame:
    """Score all term partitions and return each shard's top ``item_id, doc_id, score`` rows."""
    shards = index.where("term is null")
    postings = index.where("term is not null")
    n_terms = F.sum(aggregate("lengths", lit(0).cast("long"), lambda acc, n: acc + n))
    n_docs, n_terms = (n or 1 for n in shards.agg(F.sum("holders"), n_terms).first())
    terms = materialize(
        _assign_weights_and_owners(postings, n_docs).join(query_terms, "term", "semi")
    )

    n_items, n_query_terms = query_terms.agg(
        count_distinct("item_id"), count("*")
    ).first()
    n_bundles = max(
        1, math.ceil(n_items / bundle_items), math.ceil(n_query_terms / _BUNDLE_TERMS)
    )
    bundle_ids = explode(sequence(lit(0), lit(n_bundles - 1))).alias("bundle")
    # Use decimal arithmetic because this product can overflow 64 bits on a large corpus.
    norm_sql = f"{100 - ranking.b} + CAST(n AS decimal(19)) * {ranking.b * n_docs} div {n_terms}"
    norms = expr(f"transform(lengths, n -> {norm_sql})").alias("norms")
    bundles = (
        shards.select("shard", bundle_ids, "doc_ids", norms)
        .join(
            broadcast_if_small(_build_routes(query_terms, terms, n_bundles)), "bundle"
        )
        .withColumn("accumulators", array().cast(_ACCUMULATORS))
    )

    assigned = postings.join(broadcast_if_small(terms.select("term", "owner")), "term")
    for owner in range(len(_OWNER_BOUNDS) + 1):
        posting_lists = assigned.where(assigned.owner == owner).select(
            "shard", bundle_ids, "term", "postings"
        )
        # Both sides derive from the index, so re-alias the columns to avoid self-join ambiguity.
        bundles = _visit(
            bundles, posting_lists.toDF(*posting_lists.columns), owner, k, ranking
        )
    doc_id = get("doc_ids", "place").alias("doc_id")
    return bundles.select("doc_ids", inline("accumulators")).select(
        "item_id", doc_id, "score"
    )


def _assign_weights_and_owners(postings: DataFrame, n_docs: int) -> DataFrame:
    doc_freq = F.sum("holders")
    weight = floor(1000 * log((2.0 * n_docs + 2) / (2 * doc_freq + 1)))
    owner = sum_columns(
        (doc_freq * bound > n_docs).cast("int") for bound in _OWNER_BOUNDS
    )
    return postings.groupBy("term").agg(weight.alias("weight"), owner.alias("owner"))


def _build_routes(
    query_terms: DataFrame, terms: DataFrame, n_bundles: int
) -> DataFrame:
    """Build each bundle's ``route``, a sorted array of ``owner, term, item_id, weight`` structs."""
    weight = (col("weight") * col("repeats")).alias("weight")
    route = sort_array(collect_list(struct("owner", "term", "item_id", weight)))
    bundle = pmod(F.hash("item_id"), lit(n_bundles)).alias("bundle")
    return (
        query_terms.join(terms, "term")
        .where("weight > 0")
        .groupBy(bundle)
        .agg(route.alias("route"))
    )


def _visit(
    bundles: DataFrame, lists: DataFrame, owner: int, k: int, ranking: Bm25Params
) -> DataFrame:
    """Add one term partition's score contributions to each bundle's accumulators."""

    def update_bundle(bundle: pa.Table, posting_lists: pa.Table) -> pa.Table:
        if not len(bundle):
            return bundle
        row = {
            name: bundle[name][0].values for name in ("route", "norms", "accumulators")
        }
        postings = dict(
            zip(
                posting_lists["term"].to_pylist(), posting_lists["postings"].to_pylist()
            )
        )
        updated = _update_accumulators(
            **row, postings=postings, owner=owner, k=k, ranking=ranking
        )
        col_index = bundle.schema.get_field_index("accumulators")
        return bundle.set_column(
            col_index, "accumulators", ragged.list_array(updated, [0, len(updated)])
        )

    cogrouped = bundles.groupBy("shard", "bundle").cogroup(
        lists.groupBy("shard", "bundle")
    )
    return cogrouped.applyInArrow(update_bundle, bundles.schema)


def _update_accumulators(
    route: pa.StructArray,
    norms: pa.Array,
    accumulators: pa.StructArray,
    postings: dict[int, bytes],
    owner: int,
    k: int,
    ranking: Bm25Params,
) -> pa.StructArray:
    owners, terms, item_ids, weights = (field.to_numpy() for field in route.flatten())
    item_ids, item_indices = np.unique(item_ids, return_inverse=True)
    prev_item_ids, doc_indices, prev_scores = (
        field.to_numpy() for field in accumulators.flatten()
    )
    scores = np.zeros((len(item_ids), len(norms)), np.int64)
    scaled_norms = ranking.k1 * norms.to_numpy()
    scores[np.searchsorted(item_ids, prev_item_ids), doc_indices] = prev_scores

    term_offsets = ragged.run_offsets(terms).tolist()
    for start, end in zip(term_offsets, term_offsets[1:]):
        if posting_list := postings.get(terms[start]):
            doc_indices, term_freqs = (
                np.frombuffer(posting_list, POSTING)[f].astype(int)
                for f in POSTING.names
            )
            impacts = (
                10**9 * term_freqs // (1000 * term_freqs + scaled_norms[doc_indices])
            )
            for item_index, weight in zip(item_indices[start:end], weights[start:end]):
                scores[item_index][doc_indices] += weight * impacts

    max_remaining = np.zeros(len(item_ids), np.int64)
    np.add.at(max_remaining, item_indices, 10**6 * weights * (owners > owner))
    item_indices, doc_indices = np.nonzero(can_reach_top_k(scores, max_remaining, k))
    fields = [
        item_ids[item_indices],
        doc_indices.astype(np.int32),
        scores[item_indices, doc_indices],
    ]
    return pa.StructArray.from_arrays(fields, fields=list(accumulators.type))
