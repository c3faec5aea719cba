import math

import numpy as np
import pyarrow as pa
import pytest

from kpiwatch.llm import neighbours, queries
from kpiwatch.llm.batches import map_groups
from kpiwatch.llm.collision_index import CollisionIndex, LshParams, _QueryWindows
from kpiwatch.llm.neighbours import find_nearest_neighbours
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns


def embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def recall_of(neighbours_df, rows, k):
    """Return the mean recall@k.

    Also assert that each query has ``k`` ranked results with exact scores in descending order.
    """
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    recalls = []
    for query_id, top_k in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        assert top_k["rank"].tolist() == list(range(1, k + 1))
        assert top_k["score"].is_monotonic_decreasing
        assert top_k["score"].to_numpy() == pytest.approx(
            scores[top_k["vec_id"]], rel=1e-12
        )
        recalls.append(np.mean(scores[top_k["vec_id"]] >= np.sort(scores)[-k]))
    return np.mean(recalls)


@pytest.mark.parametrize("kind", ["noise", "clusters", "uneven_lengths", "plane"])
def test_index_meets_target_recall_while_pruning_candidates(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 2 if kind == "plane" else 48))
    if kind == "clusters":
        vectors = 0.3 * vectors + rng.normal(size=(60, 48))[rng.integers(60, size=6000)]
    if kind == "uneven_lengths":
        vectors *= rng.lognormal(sigma=0.3, size=(6000, 1))
    index = CollisionIndex(vectors)
    true_kth_scores = np.sort(vectors[:100] @ vectors.T)[:, -10]
    top_k = index.search(vectors[:100], 10)
    assert np.mean(top_k.score >= true_kth_scores[top_k.query] - 1e-9) > 0.93
    assert index.verified < 0.4 * 100 * len(vectors)


def test_windows_scan_small_fraction_of_index_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 48))
    vectors = centres[rng.integers(400, size=16_000)] + 0.02 * rng.normal(
        size=(16_000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors)
    true_kth_scores = np.sort(vectors[:100] @ vectors.T)[:, -10]
    top_k = index.search(vectors[:100], 10)
    assert np.mean(top_k.score >= true_kth_scores[top_k.query] - 1e-9) > 0.93
    assert index.visited < 0.04 * 100 * LshParams().projections * len(vectors)


def test_incremental_widening_matches_full_scan_without_revisiting_entries():
    projected = (
        np.random.default_rng(0).uniform(-1, 1, (5, 300)) + 8 * np.arange(5)[:, None]
    )
    centres = projected[:, 0] + 1e-9
    windows = _QueryWindows(
        np.sort(projected).ravel(), np.argsort(projected).ravel(), centres
    )
    for radius in (0.05, 0.1, 0.3, 1.5, 1.6):
        windows.widen(radius)
        in_window = np.abs(projected - centres[:, None]) < radius
        assert windows.counts.tolist() == in_window.sum(axis=0).tolist()
        assert (
            windows.visited == in_window.sum()
            if radius < 1
            else windows.visited < in_window.sum()
        )


def test_finds_neighbours_across_shards_and_query_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(900, 16)).tolist()))
    vectors_df = with_clashing_columns(embeddings(spark, rows))
    query_df = vectors_df.where("vec_id < 90")
    neighbours_df = find_nearest_neighbours(
        query_df, vectors_df, 5, shard_rows=200, block_queries=40
    )
    assert neighbours_df.count() == 90 * 5 and recall_of(neighbours_df, rows, 5) > 0.95


def test_batch_search_matches_individual_searches():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * np.geomspace(1, 0.05, 32)
    index = CollisionIndex(vectors)
    query_vectors = rng.normal(size=(200, 32))
    individual_results = [index.search(query[None], 10).row for query in query_vectors]
    assert (
        index.search(query_vectors, 10).row.tolist()
        == np.concatenate(individual_results).tolist()
    )


def test_tile_size_is_bounded_with_high_dimensional_vectors_and_duplicate_rows(
    spark, monkeypatch
):
    def map_groups_with_size_check(df, key, *args):
        assert df.groupBy(key).count().where("count > 100").isEmpty()
        return map_groups(df, key, *args)

    rows = list(enumerate(np.random.default_rng(3).normal(size=(300, 256)).tolist()))
    vectors_df = embeddings(spark, rows + rows[:1] * 200)
    monkeypatch.setattr(neighbours, "map_groups", map_groups_with_size_check)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id < 20"), vectors_df, 5, shard_rows=200
    )
    assert recall_of(neighbours_df, rows, 5) > 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    valid_vector_rows = [
        (20, [1, 0]),
        (23, [2, 5]),
        *[(22, [2, -5])] * 2,
        (21, [-1, 0]),
        (None, [9, 9]),
    ]
    vectors_df = embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors_df.where("vec_id <= 20"), vectors_df, 20)
    ) == [
        (20, 1, 22, 2.0),
        (20, 2, 23, 2.0),
        (20, 3, 21, -1.0),
    ]


def test_identical_vectors_return_lowest_ids_excluding_self(spark):
    vectors_df = embeddings(spark, [(n, [0.6, 0.8, 0.1]) for n in range(500)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id in (1, 499)"), vectors_df, 2, shard_rows=100
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (499, 0),
        (499, 1),
    ]


def test_empty_table_has_no_neighbours(spark):
    assert find_nearest_neighbours(
        embeddings(spark, []), embeddings(spark, []), 3
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, data_dir):
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert (
        neighbours_df.count() == len(rows) and recall_of(neighbours_df, rows, 20) > 0.95
    )
