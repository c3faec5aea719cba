"""Tree building for a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

A node holds the documents that match on every MinHash token along its path. Each node samples its
own tokens to split on, ``1 / similarity`` of them on average, so a pair at the threshold collides
in one child in expectation while less similar pairs are quickly separated.

The upper levels of a tree are built with shuffles. Once a node fits in a single task, the rest of
its subtree is built locally in that task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import mix64
from kpiwatch.llm.joins import build_id_filter, join_summary
from kpiwatch.runtime import materialize

TOKENS = 128

_DRAWS = 1 << 20
_BLOCK_COLUMNS = ("node", "main", "main_blocks", "other_blocks")
# Fraction of the false-negative budget allocated to the sketch prefilter.
_SCREEN_SHARE = 0.01


@dataclass(frozen=True)
class ChosenPathParams:
    """Similarity threshold and tuning parameters for the search.

    ``recall`` is the probability of finding a pair that is exactly ``min_percent`` similar, even if
    all its paths reach ``max_depth``; most end much earlier. A node is split until at most
    ``leaf_size`` documents remain to compare. A task processes blocks of ``task_size`` sketches or
    ``group_size`` texts. ``use_pivots`` is only an optimisation for large near-duplicate clusters.
    """

    shingle_words: int = 5
    min_percent: int = 75
    recall: float = 0.999
    leaf_size: int = 128
    task_size: int = 4096
    group_size: int = 128
    max_depth: int = 8
    use_pivots: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and recall between 0 and 1"
            )

    @cached_property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        return next(
            trees for trees in count(1) if self.miss_chance(trees) <= 1 - self.recall
        )

    @cached_property
    def min_agreeing_tokens(self) -> int:
        """Minimum number of matching tokens required before a pair's texts are compared."""
        cdf = list(accumulate(self._agreement_chances()))
        return bisect_right(cdf, _SCREEN_SHARE * (1 - self.recall))

    def miss_chance(self, trees: int) -> float:
        """Return the probability that all trees, or the prefilter, miss a pair at the threshold.

        All trees sample from the same tokens, so their misses are correlated.
        """
        min_matches = self.min_agreeing_tokens
        pmf = self._agreement_chances()
        miss_probs = [
            p * self._tree_miss(n_matches / TOKENS) ** trees
            for n_matches, p in enumerate(pmf)
        ]
        return sum(pmf[:min_matches]) + sum(miss_probs[min_matches:])

    def _agreement_chances(self) -> list[float]:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p_match = self.min_percent / 100
        p_mismatch = 1 - self.min_percent / 100
        return [
            math.comb(TOKENS, n) * p_match**n * p_mismatch ** (TOKENS - n)
            for n in range(TOKENS + 1)
        ]

    def _tree_miss(self, match_rate: float) -> float:
        (p_extra_child, n_children), p_miss = math.modf(100 / self.min_percent), 0.0
        for _ in range(self.max_depth):
            p_child_miss = 1 - match_rate * (1 - p_miss)
            p_miss = p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return p_miss


def root_child_nodes(search: ChosenPathParams) -> Column:
    """Hash a document's ``tokens`` to its first-level node ids across all trees."""
    branches = range(math.ceil(search.trees * 100 / search.min_percent))
    return array(*(xxhash64(lit(n), col("tokens")[n % TOKENS]) for n in branches))


def build_first_level(signatures: DataFrame, search: ChosenPathParams) -> DataFrame:
    """Return ``doc_id, weight, node, pivot`` for first-level nodes with more than one document.

    ``signatures`` has columns ``doc_id, weight, nodes``. The pivot is the node's minimum ``doc_id``
    if the node exceeds ``leaf_size``, and null otherwise.
    """
    members = signatures.select("doc_id", "weight", explode("nodes").alias("node"))
    pivot = when(F.count("*") > search.leaf_size, F.min("doc_id")).alias("pivot")
    node_stats = members.groupBy("node").agg(pivot, F.count("*").alias("size"))
    return join_summary(members, node_stats.where("size > 1").drop("size"), "node")


def build_pivot_tiles(members: DataFrame, search: ChosenPathParams) -> DataFrame:
    """Return ``tile, doc_id``, grouping each pivot with its frequent collisions in bounded tiles.

    Splitting cannot separate near-duplicates, so large clusters are merged before building trees.
    """
    collision_counts = (
        members.where("doc_id != pivot").groupBy("doc_id", "weight", "pivot").count()
    )
    candidates = collision_counts.where(col("count") >= 0.75 * search.trees)
    n_blocks = ceil(F.sum("weight") / search.group_size)
    block_counts = candidates.groupBy("pivot").agg(n_blocks.alias("blocks"))
    tile = xxhash64("pivot", pmod(xxhash64("doc_id"), "blocks")).alias("tile")
    doc_and_pivot_ids = explode(array("doc_id", "pivot")).alias("doc_id")
    return (
        join_summary(candidates, block_counts, "pivot")
        .select(tile, doc_and_pivot_ids)
        .distinct()
    )


def iter_subtrees(
    members: DataFrame, tokens: DataFrame, search: ChosenPathParams
) -> Iterator[DataFrame]:
    """Yield each level's task-sized nodes, with ``depth`` and the ``assign_blocks`` columns.

    ``members`` holds the first level. Documents in the same component need no comparison, so node
    size excludes the main component. At ``max_depth``, all remaining nodes are yielded unsplit.
    """
    for depth in range(1, search.max_depth + 1):
        level_df = materialize(assign_blocks(members, F.count("*") / search.task_size))
        needs_split = (col("other_blocks") > 1) & lit(depth < search.max_depth)
        yield level_df.where(~needs_split).withColumn("depth", lit(depth))

        members = level_df.where(needs_split).select(*members.columns)
        if members.isEmpty():
            return
        if depth == 1:
            tokens = materialize(
                tokens.join(build_id_filter(members), "doc_id", "semi")
            )
        members = _branch(members.join(tokens, "doc_id"), search)


def leaves(
    nodes: np.ndarray,
    depths: np.ndarray,
    components: np.ndarray,
    tokens: np.ndarray,
    search: ChosenPathParams,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and ids of each level's leaves within a task, sorted by leaf and component.

    A few bits per token are enough here, since collisions can only add candidate pairs.
    """
    rows = np.arange(len(nodes))
    nodes = nodes.astype(np.uint64)
    for local_depth in count():
        if not len(rows):
            return
        order = np.lexsort((components[rows], nodes))
        rows, nodes = rows[order], nodes[order]
        offsets = ragged.run_offsets(nodes)
        component_offsets = ragged.run_offsets(nodes, components[rows])
        main_sizes = np.maximum.reduceat(
            np.diff(component_offsets), np.searchsorted(component_offsets, offsets[:-1])
        )
        needs_split = np.repeat(
            np.diff(offsets) - main_sizes > search.leaf_size, np.diff(offsets)
        )
        needs_split &= depths[rows] + local_depth < search.max_depth
        yield rows[~needs_split], nodes[~needs_split]
        rows, nodes = _children(rows[needs_split], nodes[needs_split], tokens, search)


def assign_blocks(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Return members of multi-component nodes, with each node's ``main`` (largest) component.

    ``n_blocks`` is an aggregate expression for the number of blocks a group of members fills. The
    result has ``main_blocks`` for the main component and ``other_blocks`` for the rest combined.
    """
    component_stats = members.groupBy("node", "component").agg(n_blocks.alias("blocks"))
    node_stats = component_stats.groupBy("node").agg(
        F.max(struct("blocks", "component"))["component"].alias("main"),
        ceil(F.max("blocks")).alias("main_blocks"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("other_blocks"),
    )
    return join_summary(members, node_stats.where("other_blocks > 0"), "node")


def assign_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate members into one ``tile`` per pair of blocks in a node, unless both are main."""
    in_main = col("component") == col("main")
    doc_hash = xxhash64("doc_id")
    n_other = col("other_blocks")
    n_main = col("main_blocks")
    block = when(in_main, n_other + pmod(doc_hash, n_main)).otherwise(
        pmod(doc_hash, n_other)
    )
    partner_blocks = sequence(
        lit(0), when(in_main, n_other).otherwise(n_other + n_main) - 1
    )
    tile = xxhash64("node", least(block, "partner"), greatest(block, "partner"))
    paired_df = blocked_df.withColumn("partner", explode(partner_blocks)).where(
        col("partner") != block
    )
    return paired_df.withColumn("tile", tile).drop(*_BLOCK_COLUMNS, "partner")


def _branch(members: DataFrame, search: ChosenPathParams) -> DataFrame:
    """Assign each member to one child node for every token sampled by its ``node``."""
    uniform_draw = pmod(xxhash64("node"), lit(_DRAWS)) / _DRAWS
    branches = explode(
        sequence(lit(1), (uniform_draw + 100 / search.min_percent).cast("int"))
    )
    token_index = pmod(F.hash("node", "choice"), lit(TOKENS))
    child = xxhash64("node", "choice", col("tokens")[token_index])
    return (
        members.withColumn("choice", branches)
        .withColumn("node", child)
        .drop("choice", "tokens")
    )


def _children(
    rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, search: ChosenPathParams
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows to child nodes within a task. This is the NumPy counterpart of ``_branch``."""
    node_hashes = mix64(nodes)
    n_branches = (node_hashes % _DRAWS / _DRAWS + 100 / search.min_percent).astype(int)
    seeds = mix64(
        np.repeat(node_hashes, n_branches)
        + ragged.ranges(1, n_branches).astype(np.uint64)
    )
    rows = np.repeat(rows, n_branches)
    return rows, mix64(seeds + tokens[rows, seeds % TOKENS])
