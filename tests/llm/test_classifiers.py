"""Tests for the quality rules, the quality classifier and language identification."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kpiwatch.llm import quality_rules, queries
from kpiwatch.llm.boosting import BoostingParams, fit_forest
from kpiwatch.llm.language_id import (
    fit_language_model,
    identify_language,
    fit_nystrom_ridge,
    iter_ngram_vectors,
)
from kpiwatch.llm.logistic import fit_calibrated, sigmoid
from kpiwatch.llm.quality_classifier import (
    fit_quality_forest,
    score_quality,
    compute_text_statistics,
)
from kpiwatch.llm.quality_rules import apply_quality_rules, fit_ngram_model
from kpiwatch.llm.sampling import SampleLimits, collect_sample
from kpiwatch.llm.texts import TextBlock
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    junk,
    labelled_texts,
    numbered,
    prose,
    read_stored_rows,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark, [*labelled_texts(1, 200), (900, None, 0), (901, "x", None)], "label"
    )


@pytest.fixture(scope="module")
def ngram_model(training):
    return fit_ngram_model(training)


@pytest.fixture(scope="module")
def language_model(spark):
    return fit_language_model(
        documents(spark, [*make_trilingual_rows(1), (900, "x", None)], "lang")
    )


def make_trilingual_rows(seed):
    rng = random.Random(seed)
    languages = enumerate([*SYLLABLES] * 30)
    return [
        (doc_id, prose(rng, rng.randint(8, 80), lang), lang)
        for doc_id, lang in languages
    ]


def mixed_texts():
    rng = random.Random(7)
    texts = [f"{prose(rng, 60 - n)}.\n{junk(rng, n)}" for n in range(0, 60, 4)]
    return [*texts, *EDGE_CASE_TEXTS]


def test_sample_respects_limits_and_is_deterministic(training):
    texts, labels, _ = collect_sample(training, SampleLimits(rows=40), balanced=True)
    assert np.bincount(labels).tolist() == [20, 20]
    assert (
        collect_sample(training.repartition(5), SampleLimits(rows=40), balanced=True)[0]
        == texts
    )
    texts = collect_sample(training, SampleLimits(text_bytes=20_000)).texts
    assert 15_000 < sum(map(len, texts.to_pylist())) <= 20_000


def test_sample_retains_minority_class_and_weights_preserve_class_ratio(spark):
    rng = random.Random(4)
    rows = [(doc_id, junk(rng, 30), 0) for doc_id in range(20)]
    rows += [(doc_id, prose(rng, 30), 1) for doc_id in range(20, 20_000)]
    train_df = documents(spark, rows, "label")
    limits = SampleLimits(rows=400)
    sample = collect_sample(train_df, limits)
    assert np.sum(sample.labels == 0) == 20 and len(sample.labels) <= limits.rows
    assert np.average(sample.labels == 0, weights=sample.weights) == pytest.approx(
        0.001
    )
    test_df = documents(spark, labelled_texts(5, 40), "label")
    result_df = apply_quality_rules(test_df, fit_ngram_model(train_df, limits))
    assert set(collect_sorted_rows(result_df, "label", "kept")) == {
        (0, False),
        (1, True),
    }


def test_counts_match_brute_force_on_edge_cases_and_at_thresholds(spark, ngram_model):
    words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:83] + words[:15],
    ]
    rows = numbered([*map(" ".join, boundary_cases), *EDGE_CASE_TEXTS])
    result_df = apply_quality_rules(documents(spark, rows), ngram_model)
    actual = collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS)
    assert actual == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    ]
    assert [row[-1] for row in actual[:4]] == [True, False, False, True]


def test_rules_keep_unseen_prose_and_reject_unseen_junk(spark, ngram_model):
    result_df = apply_quality_rules(
        documents(spark, labelled_texts(2, 100), "label"), ngram_model
    )
    assert set(collect_sorted_rows(result_df, "label", "kept")) == {
        (0, False),
        (1, True),
    }


def test_detects_junk_at_end_of_long_text(spark, training, ngram_model):
    rng = random.Random(3)
    prefix = prose(rng, 60_000)
    docs_df = documents(spark, numbered([prefix, f"{prefix} {junk(rng, 400_000)}"]))
    scored_df = score_quality(
        apply_quality_rules(docs_df, ngram_model), fit_quality_forest(training)
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "kept", col("score") > 0.7)
    assert actual == [(0, True, True), (1, False, False)]


def test_probabilities_are_calibrated_with_noisy_labels():
    rng = np.random.default_rng(0)
    true_probs = np.array([0.1, 0.5, 0.8])
    feature_ids = rng.integers(3, size=3000)
    rows = [
        (np.array([feature_id]), np.full(1, 0.05, np.float32))
        for feature_id in feature_ids
    ]
    weights, bias = fit_calibrated(
        rows, (rng.random(3000) < true_probs[feature_ids]).astype(int), 3
    )
    assert sigmoid(0.05 * weights + bias) == pytest.approx(true_probs, abs=0.05)


def test_scores_are_independent_of_other_texts_in_batch(ngram_model, language_model):
    def score_batch(texts):
        block = TextBlock.of(pa.array(texts, pa.string()))
        probabilities = ngram_model.probabilities(block, block.words())
        outputs = language_model.outputs(block.strings())
        return np.column_stack(
            [probabilities, outputs, *compute_text_statistics(block).values()]
        )

    individual_scores = np.vstack([score_batch([text]) for text in EDGE_CASE_TEXTS])
    assert score_batch(EDGE_CASE_TEXTS) == pytest.approx(individual_scores, abs=1e-6)


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        features[:2000], labels[:2000], BoostingParams(trees=60, depth=3)
    )
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        go_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if go_right else 1))

    margins = [
        forest.bias + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in features[:20]
    ]
    assert forest.probabilities(features[:20]) == pytest.approx(
        1 / (1 + np.exp(np.negative(margins)))
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        padded = f"  {text}   "
        return {padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - 2)}

    left = extract_ngrams("the cat")
    right = extract_ngrams("thé hat that")
    (vectors,) = iter_ngram_vectors(["The,cat", "THÉ hat that"], 3)
    assert vectors[0] @ vectors[1] == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5
    )


def test_nystrom_ridge_is_exact_when_all_rows_are_landmarks():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 40))
    targets = rng.normal(size=(12, 2))
    kernel = vectors @ vectors.T
    expected = np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    assert fit_nystrom_ridge(kernel, kernel, targets, 0.5) == pytest.approx(expected)


def test_identifies_language_of_unseen_texts(spark, language_model):
    predictions_df = identify_language(
        documents(spark, make_trilingual_rows(2), "lang"), language_model
    )
    assert predictions_df.where(
        "lang != lang_pred or score not between 0.6 and 1"
    ).isEmpty()


def test_text_without_letters_is_undetermined_and_unknown_script_scores_low(
    spark, language_model
):
    rows = numbered([None, "", "12 ½ _ 🙂 ́", "これは日本語で書かれた文章です"])
    *no_letter_rows, unknown_script_row = collect_sorted_rows(
        identify_language(documents(spark, rows), language_model)
    )
    assert [row[2:] for row in no_letter_rows] == [("und", 0.0)] * 3
    assert unknown_script_row[2] in SYLLABLES and unknown_script_row[3] < 0.2


def test_models_without_training_rows_return_neutral_predictions(spark):
    docs_df = documents(spark, [(1, "some words")])
    empty_df = documents(spark, [], "label")
    assert (
        apply_quality_rules(docs_df, fit_ngram_model(empty_df)).first().probability
        == 0.5
    )
    assert score_quality(docs_df, fit_quality_forest(empty_df)).first().score == 0.5
    empty_model = fit_language_model(
        documents(spark, [(1, "text", None), (2, None, "aa")], "lang")
    )
    assert identify_language(docs_df, empty_model).first()[2:] == ("und", 0.0)


def test_quality_rules_on_sample_documents(spark, data_dir):
    result_df = queries.quality_rule_results(spark, data_dir)
    assert "Exchange" not in physical_plan(result_df)
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == expected
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.where("kept != (quality = 1 and not base_failed)").count() <= 2


def test_probability_matches_sigmoid_of_mean_ngram_weights(
    spark, ngram_model, monkeypatch
):
    def expected_probability(text):
        bucket_groups = [
            buckets for buckets in brute_force.ngram_buckets(text) if buckets
        ]
        means = [
            np.mean(ngram_model.weights[buckets], dtype=float)
            for buckets in bucket_groups
        ]
        return 1 / (1 + math.exp(-ngram_model.bias - sum(means)))

    rows = numbered(mixed_texts())
    monkeypatch.setattr(quality_rules, "_NGRAMS_AT_ONCE", 997)
    result_df = apply_quality_rules(documents(spark, rows), ngram_model)
    actual = collect_sorted_rows(result_df, "doc_id", "probability")
    assert actual == [
        (doc_id, pytest.approx(expected_probability(text), abs=1e-9))
        for doc_id, text in rows
    ]


def test_text_statistics_and_quality_scores_match_brute_force(spark, training):
    forest = fit_quality_forest(training)
    rows = numbered(mixed_texts())
    expected_stats = [brute_force.text_statistics(text) for _, text in rows]
    actual_stats = compute_text_statistics(
        TextBlock.of(pa.array([text for _, text in rows]))
    )
    assert np.column_stack(list(actual_stats.values())) == pytest.approx(
        np.array(expected_stats)
    )
    actual = collect_sorted_rows(
        score_quality(documents(spark, rows), forest), "doc_id", "score"
    )
    expected = [brute_force.forest_score(forest, row) for row in expected_stats]
    assert [score for _, score in actual] == pytest.approx(expected)


def test_language_predictions_match_exact_kernel_ridge_regression(
    spark, language_model
):
    def kernel(left, right):
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    rng, (_, train_texts, languages) = random.Random(6), zip(*make_trilingual_rows(1))
    language_pairs = [
        (primary, secondary) for primary in SYLLABLES for secondary in SYLLABLES
    ]
    test_texts = [
        f"{prose(rng, 40, a)}, {prose(rng, 12, b)}".title() for a, b in language_pairs
    ]
    train_ngrams, test_ngrams = (
        [brute_force.letter_ngrams(t, 4) for t in texts]
        for texts in (train_texts, test_texts)
    )
    targets = np.array(
        [[lang == label for lang in SYLLABLES] for label in languages], float
    )
    dual_coef = np.linalg.solve(
        kernel(train_ngrams, train_ngrams) + 0.1 * np.eye(len(train_ngrams)), targets
    )
    class_scores = np.maximum(kernel(test_ngrams, train_ngrams) @ dual_coef, 0)
    actual = collect_sorted_rows(
        identify_language(documents(spark, numbered(test_texts)), language_model)
    )
    assert [row[2:] for row in actual] == [
        ([*SYLLABLES][row.argmax()], pytest.approx(row.max() / row.sum(), abs=0.02))
        for row in class_scores
    ]


@pytest.mark.parametrize(
    ("query", "table", "column", "wrong", "fold"),
    [
        (queries.quality_scores, "labels", "quality", 0, (4, 2)),
        (queries.predicted_languages, "documents", "lang", "zz", (3, 1)),
    ],
    ids=["quality", "language"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, tmp_path, query, table, column, wrong, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    for name in ("documents", "labels"):
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        if name == table:
            rows = [
                row | {column: wrong} if is_held_out(row["doc_id"]) else row
                for row in rows
            ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    baseline_df = query(spark, data_dir)
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        baseline_df
    )
    for row in baseline_df.toArrow().to_pylist():
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert "predicted" not in row or row["predicted"] == (row["score"] >= 0.7)


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    def compute_accuracy(query, table, is_correct_expr):
        held_out_df = query(spark, data_dir).where("held_out")
        joined_df = held_out_df.join(
            queries.read_table(spark, data_dir, table), "doc_id"
        )
        return joined_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0]

    assert (
        compute_accuracy(queries.quality_scores, "labels", "predicted = quality") > 0.97
    )
    assert (
        compute_accuracy(queries.predicted_languages, "documents", "lang_pred = lang")
        > 0.98
    )
