import random

import numpy as np
import pyarrow as pa
import pytest

from kpiwatch.llm import chosen_path, joins, near_duplicates, queries
from kpiwatch.llm.batches import map_groups
from kpiwatch.llm.chosen_path import ChosenPathParams
from kpiwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kpiwatch.llm.shingles import ShingleSets
from kpiwatch.llm.texts import TextBlock
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    prose_words,
    read_stored_rows,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def shuffled(rng, texts):
    return numbered(rng.sample(texts, len(texts)))


def make_corpus_with_near_duplicates():
    """Return 1200 background texts followed by ten near-duplicates.

    Each passage shared by the near-duplicates also appears in about half of the background texts.
    """
    rng = random.Random(5)
    passages = [f"p{n} q{n} and so it goes" for n in range(60)]
    background_texts = [" ".join(rng.sample(passages, 30)) for _ in range(1200)]
    return background_texts + [" ".join([*passages, f"copy{n}"]) for n in range(10)]


@pytest.fixture
def small_tiles_only(monkeypatch):
    def map_groups_with_size_check(df, key, *args):
        assert df.groupBy(key).count().where("count > 70").isEmpty()
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_with_size_check)


def test_groups_match_brute_force_for_threshold_pairs_chains_and_edge_cases(spark):
    rng, texts = random.Random(1), EDGE_CASE_TEXTS * 2
    for pair in range(200):
        words = [f"p{pair}w{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 79 - pair % 2]).upper()]
    chain_words = prose_words(rng, 700)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    rows = shuffled(rng, texts)
    expected = brute_force.near_duplicate_groups(rows)
    assert (
        sum(doc_id != component_id for doc_id, _, component_id in expected)
        == 100 + 49 + 11
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), ChosenPathParams(use_pivots=False)
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == expected


def test_large_groups_are_split_into_small_tiles_without_losing_matches(
    spark, small_tiles_only
):
    rng = random.Random(2)
    original = prose_words(rng, 120)
    boilerplate = prose(rng, 60)
    texts = [" ".join(original)] * 200 + [
        apply_random_edits(rng, original, 1) for _ in range(200)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(3, 5)) for _ in range(80)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(6, 60))}" for _ in range(120)]
    rows = shuffled(rng, texts)
    params = ChosenPathParams(leaf_size=8, task_size=16, group_size=16, max_depth=3)
    groups_df = find_near_duplicate_groups(documents(spark, rows), params)
    assert collect_sorted_rows(
        groups_df, *COLUMNS
    ) == brute_force.near_duplicate_groups(rows)


def test_duplicate_rows_are_compared_once(spark, small_tiles_only):
    rng = random.Random(4)
    original = prose_words(rng, 120)
    rows = numbered(
        [" ".join(original), apply_random_edits(rng, original, 1), prose(rng, 120)]
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows * 200))
    assert collect_sorted_rows(groups_df, *COLUMNS) == sorted(
        brute_force.near_duplicate_groups(rows) * 200
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_BROADCAST_ID_BYTES", broadcast_bytes)
    long_text = prose(random.Random(3), 200_000)
    rows = [(7, "same"), (7, "same"), (8, "Same"), (None, "same"), (3, None), (4, None)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (10, f"x {long_text}"), (11, long_text)])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (7,),
        (10,),
    ]


@pytest.mark.parametrize(
    "task_size", [ChosenPathParams.task_size, 400], ids=["in_tasks", "by_shuffles"]
)
def test_finding_near_duplicates_among_overlapping_texts_requires_branching(
    spark, monkeypatch, task_size
):
    docs = documents(spark, numbered(make_corpus_with_near_duplicates()))

    def find_duplicate_pairs():
        groups_df = find_near_duplicate_groups(
            docs, ChosenPathParams(task_size=task_size, use_pivots=False)
        )
        return collect_sorted_rows(
            groups_df.where("not kept"), "component_id", "doc_id"
        )

    assert find_duplicate_pairs() == [(1200, doc_id) for doc_id in range(1201, 1210)]
    if task_size == ChosenPathParams.task_size:
        monkeypatch.setattr(
            chosen_path, "_children", lambda rows, nodes, *_: (rows[:0], nodes[:0])
        )
    else:
        monkeypatch.setattr(
            chosen_path, "_branch", lambda df, _: df.drop("tokens").limit(0)
        )
    assert find_duplicate_pairs() == []


def test_default_trees_have_multiple_levels_and_bounded_leaf_size():
    shingle_sets = ShingleSets.of(
        TextBlock.of(pa.array(make_corpus_with_near_duplicates())), 5
    )
    tokens = shingle_sets.minwise_tokens(chosen_path.TOKENS)
    ids = np.arange(1210)
    levels = list(
        chosen_path.leaves(
            tokens[:, 0], np.ones_like(ids), ids, tokens, ChosenPathParams()
        )
    )
    leaf_sizes = np.unique(
        np.concatenate([leaves for _, leaves in levels]), return_counts=True
    )[1]
    assert len(levels) >= 4 and leaf_sizes.max() <= 1 + ChosenPathParams.leaf_size


def test_trees_with_candidate_filter_meet_target_recall_in_simulation():
    params = ChosenPathParams(recall=0.98)
    rng = np.random.default_rng(0)
    num_pairs = 200_000
    matching_tokens = rng.binomial(chosen_path.TOKENS, 0.75, (num_pairs, 1))
    shared_nodes = np.ones((num_pairs, params.trees), int) * (
        matching_tokens >= params.min_agreeing_tokens
    )
    for _ in range(params.max_depth):
        children = shared_nodes + rng.binomial(shared_nodes, 1 / 3)
        shared_nodes = rng.binomial(children, matching_tokens / chosen_path.TOKENS)
    miss_probability = params.miss_chance(params.trees)
    assert np.mean(~shared_nodes.any(axis=1)) == pytest.approx(
        miss_probability, rel=0.05
    )
    assert miss_probability < 1 - params.recall < params.miss_chance(params.trees - 1)
    assert ChosenPathParams(min_percent=100).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathParams(recall=1)


def test_groups_match_brute_force_on_sample_documents(spark, data_dir):
    expected = brute_force.near_duplicate_groups(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, n_shingles, component_id in expected
    ]
