import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kpiwatch.llm import queries
from kpiwatch.llm.class_lm import ClassModelSettings, fit_class_model, score_texts
from kpiwatch.llm.word_classes import count_class_bigrams, exchange_clustering
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_stored_rows,
)

WORD_CLASSES = [
    [f"{kind}{n}" for n in range(8)] for kind in ("article", "noun", "verb")
]


def sentences(rng, count):
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


def classes_of(model, tokens):
    _, units = model.lexicon.look_up(
        pa.array([t.encode() for t in tokens], pa.large_binary())
    )
    return model.unit_classes[units].tolist()


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(0).poisson(0.7, (25, 25)).astype(float) ** 2

    def log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, 4)
        counts = [class_bigrams, class_bigrams.sum(axis=0), class_bigrams.sum(axis=1)]
        joint_term, next_term, prev_term = (
            np.sum(n * np.log(np.maximum(n, 1))) for n in counts
        )
        return joint_term - next_term - prev_term

    classes = exchange_clustering(bigrams, 4, max_sweeps=50)
    moves = [
        np.where(np.arange(25) == word, target, classes)
        for word in range(25)
        for target in range(4)
    ]
    assert max(map(log_likelihood, moves)) <= log_likelihood(classes) + 1e-5


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(1)
    train_df = documents(spark, numbered(sentences(rng, 20) for _ in range(100)))
    model = fit_class_model(train_df, ClassModelSettings(classes=4))
    assert sorted(len(set(classes_of(model, words))) for words in WORD_CLASSES) == [
        1,
        1,
        1,
    ]

    text = sentences(rng, 50)
    docs_df = documents(spark, numbered([text, " ".join(reversed(text.split()))]))
    original_row, reversed_row = score_texts(docs_df, model).orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert 7.5 < original_row.perplexity < 9 and reversed_row.perplexity > 1000


def test_scores_match_reference_when_most_words_are_not_broadcast(spark):
    rng = random.Random(2)
    train_texts = [prose(rng, 80) for _ in range(50)] + EDGE_CASE_TEXTS[::2]
    texts = [
        prose(rng, 100_000),
        prose(rng, 30, "bb"),
        *train_texts[:3],
        *EDGE_CASE_TEXTS,
    ]
    settings = ClassModelSettings(classes=5, clustered_words=10, broadcast_words=30)
    model = fit_class_model(documents(spark, numbered(train_texts)), settings)

    def tokenize(text):
        return [*brute_force.lower_words(text), ""]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    bigrams = np.zeros((5, 5))
    for text in train_texts:
        np.add.at(
            bigrams, tuple(zip(*pairwise(classes_of(model, ["", *tokenize(text)])))), 1
        )
    n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    prior = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + 5)
    transition = (bigrams + n_successors * prior) / (
        bigrams.sum(axis=1, keepdims=True) + n_successors
    )
    totals = bigrams.sum(axis=0) + 0.5 * (
        np.bincount(classes_of(model, counts), minlength=5) + 1
    )

    def log_probability(text):
        classes = np.array(classes_of(model, ["", *tokenize(text)]))
        emission = (
            np.array([counts[token] + 0.5 for token in tokenize(text)])
            / totals[classes[1:]]
        )
        return np.log10(transition[classes[:-1], classes[1:]] * emission).sum()

    base_scores = brute_force.unigram_scores(train_texts, texts)
    expected = [
        (doc_id, *next(base_scores), log_probability(text))
        for doc_id, text in numbered(texts)
    ]
    actual = collect_sorted_rows(
        score_texts(documents(spark, numbered(texts)), model).drop("perplexity")
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_empty_training_set_yields_no_known_tokens(spark):
    scored_df = score_texts(
        documents(spark, [(1, "a b")]), fit_class_model(documents(spark, []))
    )
    assert collect_sorted_rows(scored_df, "n_tokens", "n_known", "perplexity") == [
        (3, 0, pytest.approx(64))
    ]


def test_class_model_outperforms_unigrams_on_held_out_sample_documents(spark, data_dir):
    doc_ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in doc_ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    expected = np.array(list(brute_force.unigram_scores(train_texts, texts)))
    actual = queries.language_model_scores(spark, data_dir).orderBy("doc_id").toPandas()
    assert actual["held_out"].tolist() == held_out
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert set(actual["train_tokens"]) == {
        actual["n_tokens"][~actual["held_out"]].sum()
    }
    assert (actual["score"] > actual["base_score"])[actual["held_out"]].mean() > 0.95
