"""Find pairs and groups of series with correlated residuals.

Every pair is screened in single precision, with a margin that bounds the rounding error, and
candidates are verified in double precision. The result is exact for any number of series.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    zeroifnull,
    zip_with,
)

from kpiwatch.clock import QUARTER_HOUR, TimeRange
from kpiwatch.functions.numeric import TOLERANCE
from kpiwatch.functions.timegrid import offset_in_bucket
from kpiwatch.operators.components import connected_components, merge_components
from kpiwatch.operators.tiling import TILE_SIZE, TilePair, map_tile_pairs
from kpiwatch.runtime import broadcast_if_small, materialize, staged

_PAIR_BATCH_SIZE = 50_000


def build_residual_vectors(decomposed_df: DataFrame, span: TimeRange) -> DataFrame:
    """Return ``metric, vector`` for series with complete, non-constant residuals over ``span``."""
    is_on_grid = span.holds("ts") & (offset_in_bucket("ts", QUARTER_HOUR) == 0)
    is_complete = count("*") == (span.end - span.start) // QUARTER_HOUR
    return (
        decomposed_df.where(is_on_grid & col("residual").isNotNull())
        .groupBy("metric")
        .agg(
            sort_array(collect_list(struct("ts", "residual")))["residual"].alias(
                "vector"
            ),
            (is_complete & (stddev_samp("residual") > TOLERANCE)).alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )


def find_correlated_pairs(
    vectors_df: DataFrame, threshold: float = 0.8, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``metric_a < metric_b`` whose Pearson ``correlation`` is at least ``threshold``.

    Tasks stream out pairs in batches, so memory stays bounded even if all series are correlated.
    """

    def generate_candidates(tiles: TilePair) -> Iterator[dict]:
        for left, right, _ in tiles.screen(threshold):
            for batch in np.array_split(
                np.arange(len(left)), 1 + len(left) // _PAIR_BATCH_SIZE
            ):
                yield {
                    "one": tiles.names[left[batch]],
                    "other": tiles.names[right[batch]],
                }

    normalized_df = _normalize_vectors(vectors_df)
    candidates_df = map_tile_pairs(
        normalized_df, generate_candidates, "one string, other string", tile_size
    )
    pair_cols = least("one", "other").alias("metric_a"), greatest("one", "other").alias(
        "metric_b"
    )
    return _verify_pairs(candidates_df, normalized_df, threshold).select(
        *pair_cols, "correlation"
    )


def correlated_groups(
    vectors_df: DataFrame, threshold: float = 0.8, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each series with the smallest metric name and the size of its connected component.

    Tasks emit one edge per series instead of every correlated pair, so their output is linear in
    the tile size even if one group spans the whole table. Only pairs within rounding error of the
    threshold are rechecked.
    """

    def generate_edges(tiles: TilePair) -> Iterator[dict]:
        nodes = np.arange(len(tiles.names))
        roots, borderline_pairs = nodes, []
        for left, right, dot_product in tiles.screen(threshold):
            is_certain = dot_product >= threshold + tiles.error
            roots = merge_components(roots, left[is_certain], right[is_certain])
            borderline_pairs.append([left[~is_certain], right[~is_certain]])
        non_roots = nodes[roots != nodes]
        left, right = tiles.names[
            np.hstack([[non_roots, roots[non_roots]], *borderline_pairs])
        ]
        yield {
            "one": left,
            "other": right,
            "certain": np.arange(len(left)) < len(non_roots),
        }

    normalized_df = _normalize_vectors(vectors_df)
    schema = "one string, other string, certain boolean"
    with staged(
        map_tile_pairs(normalized_df, generate_edges, schema, tile_size),
        normalized_df.sparkSession,
    ) as edges_df:
        verified_df = _verify_pairs(
            edges_df.where("not certain"), normalized_df, threshold
        ).select("one", "other")
        roots_df = connected_components(
            verified_df.union(edges_df.where("certain").drop("certain"))
        )
    members_df = normalized_df.join(
        roots_df.withColumnRenamed("node", "metric"), "metric", "left"
    ).select("metric", coalesce("root", "metric").alias("group_metric"))
    non_root_counts_df = roots_df.groupBy(col("root").alias("group_metric")).count()
    return members_df.join(
        broadcast_if_small(non_root_counts_df), "group_metric", "left"
    ).select("metric", "group_metric", (zeroifnull("count") + 1).alias("group_size"))


def _normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return ``metric, unit``: mean-centered unit vectors, whose dot products are correlations."""
    size = F.size("vector")
    mean = aggregate("vector", lit(0.0), operator.add) / size
    centered = zip_with("vector", array_repeat(mean, size), operator.sub)
    norm = sqrt(_dot("vector", "vector"))
    unit = zip_with("vector", array_repeat(norm, size), operator.truediv)
    return materialize(
        vectors_df.withColumn("vector", centered).select("metric", unit.alias("unit"))
    )


def _verify_pairs(
    pairs_df: DataFrame, normalized_df: DataFrame, threshold: float
) -> DataFrame:
    """Keep the ``one, other`` pairs whose double-precision ``correlation`` meets the threshold."""
    joined_df = pairs_df.join(normalized_df.toDF("one", "own"), "one").join(
        normalized_df.toDF("other", "its"), "other"
    )
    correlations_df = joined_df.withColumn(
        "correlation", least(_dot("own", "its"), lit(1.0))
    )
    return correlations_df.where(col("correlation") >= threshold - TOLERANCE)


def _dot(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, operator.mul), lit(0.0), operator.add
    )
