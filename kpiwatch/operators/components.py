"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count and converges in few iterations, even for long chains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
)

from kpiwatch.runtime import Materializer, materialize, shuffle_partitions, workspace


def connected_components(
    edges_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    A component's root is its smallest node. Intermediate tables are cleaned up; only the result
    table written by ``materializer`` remains.
    """
    node_cols = edges_df.columns
    with workspace(edges_df.sparkSession) as checkpoint:
        current_df = checkpoint(
            _normalize_edges(edges_df.select(greatest(*node_cols), least(*node_cols)))
        )
        while not _is_star_forest(current_df):
            current_df = checkpoint(_small_star(_large_star(current_df)))
        return materializer(current_df.withColumnRenamed("other", "root"))


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the ``src, dst`` pairs within a task and return each node's smallest connected node."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates from edges directed from ``node`` to a smaller ``other``."""
    return edges_df.toDF("node", "other").where(col("node") != col("other")).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    def make_edge(src_col: str, dst_col: str) -> Column:
        return struct(col(src_col).alias("node"), col(dst_col).alias("other"))

    return edges_df.select(
        inline(array(make_edge("node", "other"), make_edge("other", "node")))
    )


def _with_min_neighbor(edges_df: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbors. Salting limits skew on high-degree nodes."""
    salt = pmod(F.hash("other"), lit(shuffle_partitions(edges_df.sparkSession)))
    node_window = Window.partitionBy("node")
    salted_df = edges_df.withColumn("salt", salt)
    min_neighbor_df = (
        salted_df.groupBy("node", "salt")
        .agg(F.min("other").alias("least"))
        .withColumn("least", least("node", F.min("least").over(node_window)))
    )
    return salted_df.join(min_neighbor_df, ["node", "salt"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_df = _with_min_neighbor(_symmetrize_edges(edges_df)).where(
        col("other") > col("node")
    )
    return _normalize_edges(larger_df.select("other", "least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    return _normalize_edges(
        _with_min_neighbor(edges_df).select(explode(array("node", "other")), "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    has_smaller_neighbor = bool_or(col("other") < col("node")).alias("down")
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("links"), has_smaller_neighbor)
    )
    return nodes_df.where(col("down") & (col("links") > 1)).isEmpty()
