import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from kpiwatch.operators.components import connected_components
from kpiwatch.operators.correlation import correlated_groups, find_correlated_pairs
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def matrix():
    """Generate 40 series each of noise, a correlated cluster and a chain with uncorrelated ends."""
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=96) + 0.1 * rng.normal(size=(40, 96))
    steps = rng.normal(size=(60, 96))
    chain = [steps[start : start + 20].sum(axis=0) for start in range(40)]
    return (
        rng.permutation(np.vstack([cluster, chain, rng.normal(size=(40, 96))])) * 50 + 7
    )


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    return as_vectors(spark, matrix)


def as_vectors(spark, matrix):
    names = [f"{index:04}" for index in range(len(matrix))]
    return spark.createDataFrame(pa.table({"metric": names, "vector": matrix.tolist()}))


def expected_pairs(matrix):
    correlations = np.corrcoef(matrix)
    matches = np.argwhere(np.triu(correlations, 1) >= 0.8)
    return [(f"{a:04}", f"{b:04}", approx(correlations[a, b])) for a, b in matches]


@pytest.mark.parametrize("tile_size", [25, 1000])
def test_every_pair_is_found_exactly_once(vectors, matrix, tile_size):
    assert collect_sorted_rows(
        find_correlated_pairs(vectors, tile_size=tile_size)
    ) == expected_pairs(matrix)


def test_distinguishes_pairs_within_float32_epsilon_of_threshold(spark):
    noise = np.random.default_rng(5).normal(size=(200, 96, 2))
    base, orthogonal = np.linalg.qr(noise - noise.mean(axis=1, keepdims=True))[
        0
    ].transpose(2, 0, 1)
    target_corr = np.resize([0.8 + 1e-12, 0.8 - 3e-9], (200, 1))
    paired_series = np.vstack(
        [base, target_corr * base + np.sqrt(1 - target_corr**2) * orthogonal]
    )
    vectors = as_vectors(spark, paired_series)
    expected = expected_pairs(paired_series)
    assert len(expected) == 100
    assert collect_sorted_rows(find_correlated_pairs(vectors, tile_size=48)) == expected
    non_root_members = correlated_groups(vectors, tile_size=48).where(
        "metric != group_metric"
    )
    assert collect_sorted_rows(non_root_members, "group_metric", "metric") == [
        pair[:2] for pair in expected
    ]


@pytest.mark.parametrize("tile_size", [25, 1000])
def test_groups_are_transitive_across_tiles(vectors, matrix, tile_size):
    reachability = np.linalg.matrix_power(np.corrcoef(matrix) >= 0.8, len(matrix))
    expected = [
        (f"{n:04}", f"{row.argmax():04}", row.sum())
        for n, row in enumerate(reachability)
    ]
    assert {size for _, _, size in expected} == {1, 40}
    assert (
        collect_sorted_rows(correlated_groups(vectors, tile_size=tile_size)) == expected
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 800)] * 2,
        (1000, 1000),
    ]
    src, dst = zip(*edges)
    roots = connected_components(
        spark.createDataFrame(pa.table({"one": src, "other": dst}))
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 800), 900]
    ]
    assert collect_sorted_rows(roots) == expected
