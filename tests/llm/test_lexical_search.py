import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from kpiwatch.llm import lexical_search, queries, queries_sql
from kpiwatch.llm.lexical_search import Bm25Params, rank_documents, can_reach_top_k
from kpiwatch.llm.postings import (
    build_inverted_index,
    compute_term_frequencies,
    build_term_filter,
)
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    with_clashing_columns,
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("ranking", "sizes"),
    [
        (Bm25Params(), {}),
        (Bm25Params(k1=15, b=100), {"shard_documents": 40, "bundle_items": 8}),
    ],
    ids=["usual", "small_shards_and_bundles"],
)
def test_rankings_match_brute_force_with_edge_cases_and_duplicates(
    spark, ranking, sizes
):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(300)] + ["É é ÉA éa_b"]
    texts += EDGE_CASE_TEXTS + texts[:1] * 150
    doc_rows = numbered(rng.sample(texts, len(texts)))
    doc_rows += doc_rows[:5]
    query_items = [
        texts[0],
        "Éa",
        "unknown",
        *EDGE_CASE_TEXTS,
        *(prose(rng, n) for n in range(1, 30, 2)),
    ]
    query_items = numbered(query_items)
    input_dfs = map(
        with_clashing_columns,
        (items(spark, query_items * 2), documents(spark, doc_rows)),
    )
    expected = brute_force.ranked_documents(
        query_items, doc_rows, 5, ranking.k1, ranking.b
    )
    assert collect_sorted_rows(rank_documents(*input_dfs, 5, ranking, **sizes)) == list(
        expected
    )


def test_long_texts_are_fully_indexed_and_null_ids_are_ignored(spark):
    long_text = prose(random.Random(2), 300_000)
    doc_rows = numbered([f"{long_text} needle", "needle th", "hay"])
    query_items = [(1, "needle th ing"), (2, "hay")]
    docs_df = documents(spark, [*doc_rows, (None, "needle")])
    ranked_df = rank_documents(items(spark, [*query_items, (None, "hay")]), docs_df)
    assert collect_sorted_rows(ranked_df) == list(
        brute_force.ranked_documents(query_items, doc_rows, 10)
    )


def test_each_round_increases_scores_and_accumulators_stay_sparse(
    spark, data_dir, monkeypatch
):
    original_visit = lexical_search._visit
    round_stats = []

    def visit_spy(*args):
        bundles_df = original_visit(*args)
        by_item = bundles_df.select(inline("accumulators")).groupBy("item_id")
        round_stats.append(
            by_item.agg(count("*"), F.max("score")).groupBy().sum().first()[1:]
        )
        return bundles_df

    monkeypatch.setattr(lexical_search, "_visit", visit_spy)
    ranked_df = queries.bm25_top_documents(spark, data_dir)
    assert_tables_equal(
        ranked_df.toArrow(), run_sql(queries_sql.BM25_TOP_DOCUMENTS, data_dir)
    )
    accumulator_counts, best_scores = zip(*round_stats)
    assert list(best_scores) == sorted(set(best_scores)) and len(best_scores) == 4
    assert max(accumulator_counts) < 0.25 * 40 * 1000


def test_prunes_only_accumulators_that_cannot_reach_top_k():
    scores = np.array([[9, 5, 3, 2, 0], [4, 4, 4, 7, 4]])
    assert can_reach_top_k(scores, np.array([2, 0]), 2).tolist() == [
        [True, True, True, False, False],
        [True, True, False, True, False],
    ]


def test_term_in_every_document_is_split_across_shards(spark):
    docs_df = documents(spark, [(n, f"the word{n}") for n in range(300)])
    term_filter = build_term_filter(
        compute_term_frequencies(items(spark, [(1, "THE")]), "item_id")
    )
    doc_counts = collect_sorted_rows(
        build_inverted_index(docs_df, term_filter, 30).where("term is not null"),
        "holders",
    )
    assert max(doc_counts) == (30,) and sum(n for (n,) in doc_counts) == 300


def test_empty_queries_or_documents_return_no_rows(spark):
    rows = [(1, "word")]
    for query_items, doc_rows in ((rows, []), ([], rows)):
        ranked_df = rank_documents(
            items(spark, query_items), documents(spark, doc_rows)
        )
        assert (
            ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
            and ranked_df.isEmpty()
        )
