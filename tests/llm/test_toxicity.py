"""Tests for toxicity scoring. All insults and surrounding sentences are synthetic test data."""

import math
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiwatch.llm import queries, toxicity
from kpiwatch.llm.abuse_lexicon import Lexicon, learn_lexicon
from kpiwatch.llm.lexicon_trie import NO_TERM, LexiconTrie
from kpiwatch.llm.queries import TOXIC_SCORE
from kpiwatch.llm.texts import TextBlock
from kpiwatch.llm.toxicity import (
    ToxicityModel,
    explain_toxicity,
    fit_toxicity_model,
    score_toxicity,
)
from kpiwatch.llm.wording import TokenizedText
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_stored_rows,
    with_clashing_columns,
)

INSULTS = ["numbskull", "dunce", "nitwit", "болван"]
LEXICON_MODEL = ToxicityModel(Lexicon.of(INSULTS, harmless=["dance"]))
TERMS = st.text("abcé🙂", min_size=1, max_size=7)
WORDS = st.text("abcdé🙂", min_size=1, max_size=9)


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, numbered(texts)), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


def labelled_sentences(seed, count):
    """Yield synthetic ``(doc_id, text, label)`` rows.

    A text with an insult is toxic unless the insult is quoted or follows the made-up word "zitat".
    """
    rng = random.Random(seed)
    templates = (
        [("{}", 1)] * 3
        + [('"{}"', 0), ("zitat {}", 0)]
        + [("dance", 0)] * 2
        + [("", 0)] * 13
    )
    for doc_id in range(count):
        template, label = rng.choice(templates)
        phrase = template.format(rng.choice(INSULTS))
        yield doc_id, f"{prose(rng, 15)} {phrase} {prose(rng, 15)}", label


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(TERMS, st.integers(0, 2), max_size=8), st.lists(WORDS))
def test_trie_nearest_term_matches_brute_force(max_edits_by_term, words):
    def find_nearest_term(word):
        edits = [brute_force.edit_distance(word, term) for term in max_edits_by_term]
        candidates = [
            (edits[n], n)
            for n, max_edits in enumerate(max_edits_by_term.values())
            if edits[n] <= max_edits
        ]
        return min(candidates, default=(0, NO_TERM))

    terms, edits = LexiconTrie(max_edits_by_term).nearest(pa.array(words, pa.string()))
    assert list(zip(edits, terms)) == list(map(find_nearest_term, words))


@pytest.mark.parametrize("term", ["abcab", "aabba", "abca", "ba"])
def test_edit_distance_with_transpositions_matches_brute_force_for_all_short_words(
    term,
):
    words = [
        "".join(word)
        for length in range(1, 8)
        for word in product("abc", repeat=length)
    ]
    terms, edits = LexiconTrie({term: 2}).nearest(pa.array(words))
    expected = [min(brute_force.edit_distance(word, term), 3) for word in words]
    assert np.where(terms == NO_TERM, 3, edits).tolist() == expected


def test_trie_supports_max_length_terms_and_alphabets_over_64_characters():
    terms = ["".join(map(chr, range(start, start + 48))) for start in (0x4E00, 0x5E00)]
    words = [f"x{terms[1]}y", terms[0][2:], terms[0][3:], terms[0] * 2]
    actual = LexiconTrie(dict.fromkeys(terms, 2)).nearest(pa.array(words))
    assert list(zip(*actual)) == [(1, 2), (0, 2), (NO_TERM, 0), (NO_TERM, 0)]


def test_tokenization_strips_punctuation_lowercases_and_flags_quoted_words():
    texts = ["A,b—ÇA st*r! 'c don't' d", '„e“ f «g» "h." i "j', 'k" l']
    tokenized = TokenizedText.of(TextBlock.of(pa.array(texts)))
    tokens = np.array(tokenized.vocabulary.take(tokenized.codes).to_pylist())
    assert " ".join(tokens[~tokenized.quoted]) == "a b ça st*r d f i j k l"
    assert " ".join(tokens[tokenized.quoted]) == "c don t e g h"


def test_flags_misspelled_abuse_but_not_quoted_or_harmless_words(spark):
    abusive = [
        "What a DUNCE!",
        "nitw1t",
        "you nmbskul",
        "ты балван",
        "d*nce",
        "dnuce",
        "блован",
    ]
    abusive.append('"Go", nitwit, "go"')
    harmless = [
        "Shall we dance?",
        'The word "nitwit" is old.',
        "He wrote “you dunce”.",
        "dun",
    ]
    flagged = [
        score >= TOXIC_SCORE
        for score in scores(spark, LEXICON_MODEL, abusive + harmless)
    ]
    assert flagged == [True] * len(abusive) + [False] * len(harmless)


def test_score_is_probability_that_any_match_is_abusive(spark):
    def compute_non_toxic_probability(prior, logit_shift):
        return 1 / (1 + prior / (1 - prior) * math.exp(logit_shift))

    text = "you a b c d dunce a b c d e said nitwet a b c d e you"
    expected = 1 - compute_non_toxic_probability(
        0.5, LEXICON_MODEL.bias
    ) * compute_non_toxic_probability(0.9, 1) * compute_non_toxic_probability(0.4, -1.5)
    assert scores(spark, LEXICON_MODEL, [text]) == pytest.approx([expected])


def test_model_learns_terms_harmless_near_matches_and_context(spark):
    model = fit_toxicity_model(
        documents(spark, list(labelled_sentences(1, 1500)), "label")
    )
    assert (
        sorted(model.lexicon.terms[:4]) == sorted(INSULTS)
        and "dance" in model.lexicon.harmless
    )
    held_out_rows = [*labelled_sentences(2, 400), (400, "you nitwet", 1)]
    scored_df = score_toxicity(documents(spark, held_out_rows, "label"), model)
    misclassified = collect_sorted_rows(
        scored_df.where(f"int(score >= {TOXIC_SCORE}) != label"), "doc_id"
    )
    assert len(misclassified) <= 4 and (400,) not in misclassified


def test_duplicate_toxic_texts_do_not_add_unrelated_words_to_lexicon(spark):
    duplicates = [
        (doc_id, "dunce with a rare xylophone", 1) for doc_id in range(1000, 1500)
    ]
    lexicon = learn_lexicon(
        documents(spark, [*labelled_sentences(1, 1000), *duplicates], "label")
    )
    assert "dunce" in lexicon.terms and "xylophone" not in lexicon.terms


def test_long_text_score_is_independent_of_block_size_and_includes_trailing_abuse(
    spark, monkeypatch
):
    clean_texts = [text for _, text, label in labelled_sentences(3, 300) if not label]
    weak_signal_text = " ".join(text for text in clean_texts if "zitat" not in text)
    texts = [weak_signal_text, f"{prose(random.Random(3), 700_000, 'cc')} dunce"]
    baseline_scores = scores(spark, LEXICON_MODEL, texts)
    assert 0.1 < baseline_scores[0] < 0.999 and baseline_scores[1] > 0.9
    monkeypatch.setattr(toxicity, "WORDING_BLOCK_BYTES", 50)
    assert scores(spark, LEXICON_MODEL, texts[:1]) == pytest.approx(
        baseline_scores[:1], rel=1e-12
    )


@pytest.mark.parametrize("block_bytes", [toxicity.WORDING_BLOCK_BYTES, 50])
def test_explained_matches_have_correct_offsets_and_reproduce_score(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(toxicity, "WORDING_BLOCK_BYTES", block_bytes)
    long_text = f'Ты БАЛВАН, {prose(random.Random(4), 900)} "nitwit" or a dance, dnuce'
    docs = documents(spark, numbered(["dunce", *EDGE_CASE_TEXTS, long_text]) * 2)
    explained_df = explain_toxicity(score_toxicity(docs, LEXICON_MODEL), LEXICON_MODEL)
    expected = {
        "dunce": [("dunce", "dunce", 0, False)],
        long_text: [
            ("БАЛВАН", "болван", 1, False),
            ("nitwit", "nitwit", 0, True),
            ("dnuce", "dunce", 1, False),
        ],
    }
    rows = explained_df.select("text", "score", "matches").collect()
    assert len(rows) == 2 * (len(EDGE_CASE_TEXTS) + 2)
    for text, score, matches in rows:
        actual = [(text.encode()[m.start : m.end].decode(), *m[2:5]) for m in matches]
        assert actual == expected.get(text, [])
        non_toxic_probability = math.prod(1 - match.chance for match in matches) / (
            1 + math.exp(LEXICON_MODEL.bias)
        )
        assert score == pytest.approx(1 - non_toxic_probability)
    assert explain_toxicity(documents(spark, []), LEXICON_MODEL).isEmpty()


def test_scores_edge_case_and_duplicate_rows_without_shuffle(spark, data_dir):
    rows = [*numbered(EDGE_CASE_TEXTS), *[(None, "dunce")] * 2]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, rows)), LEXICON_MODEL
    )
    actual = collect_sorted_rows(
        scored_df.selectExpr("doc_id", "round(score, 1)", "n_abusive", "label")
    )
    assert actual == [(None, 0.9, 1, "theirs")] * 2 + [
        (doc_id, 0, 0, "theirs") for doc_id, _ in rows[:-2]
    ]
    stored_docs = queries.read_table(spark, data_dir, "documents")
    assert "Exchange" not in physical_plan(score_toxicity(stored_docs, LEXICON_MODEL))
    assert score_toxicity(documents(spark, []), LEXICON_MODEL).isEmpty()


@pytest.mark.parametrize("labels", [[], [0, None, 7], [0, 0, 0, 0, 0, 1]])
def test_model_fitted_on_too_few_labels_flags_nothing(spark, labels):
    rows = [(None, text, label) for text, label in zip(EDGE_CASE_TEXTS, labels)]
    model = fit_toxicity_model(with_clashing_columns(documents(spark, rows, "label")))
    assert max(scores(spark, model, ["you dunce", *EDGE_CASE_TEXTS])) < TOXIC_SCORE


def test_scores_sample_documents_without_leaking_held_out_labels(
    spark, data_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    actual = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    assert actual == [
        (doc_id, is_held_out(doc_id), score, int(score >= 0.3))
        for doc_id, _, score, _ in actual
    ]
    is_correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, _, prediction in actual
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.93

    flipped_labels = {
        "doc_id": list(labels),
        "toxic": [labels[doc_id] ^ is_held_out(doc_id) for doc_id in labels],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == actual
