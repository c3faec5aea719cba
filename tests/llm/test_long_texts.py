"""Test that chunking long texts preserves results and keeps peak memory to a few times the input."""

import random
import tracemalloc
from collections import deque

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, inline, lit
from tokenizers import Tokenizer

from kpiwatch.llm import language_id, postings, quality_rules, suffix_dedup, toxicity
from kpiwatch.llm.abuse_lexicon import Lexicon
from kpiwatch.llm.byte_bpe import Vocabulary, encode_texts
from kpiwatch.llm.chunks import (
    BLOCK_BYTES,
    split_block,
    iter_text_chunks,
    split_with_overlap,
)
from kpiwatch.llm.class_lm import fit_class_model, score_texts
from kpiwatch.llm.suffix_dedup import remove_repeated_bytes
from kpiwatch.llm.texts import TextBlock
from kpiwatch.llm.tokenizing import tokenize_into_pieces
from kpiwatch.llm.wording import WORDING_BLOCK_BYTES
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, numbered, prose, tokenizer_file

TEXTS = st.text("ab é🙂\n", max_size=40)


def judge_quality(texts):
    block = TextBlock.of(texts)
    words = block.words()
    quality_rules._counts(block, words, 8)
    quality_rules.NgramModel(np.zeros(1 << 18, np.float32), 0.0).probabilities(
        block, words
    )


def mark_ngrams(texts):
    deque(language_id.iter_ngram_vectors(TextBlock.of(texts).strings(), 4), 0)


def cut_fragments(texts):
    batch = pa.record_batch({"doc": [1], "variant": [1], "start": [0], "text": texts})
    deque(suffix_dedup._iter_fragments([batch], 120, 400), 0)


def count_terms(texts):
    postings._count_terms(texts, np.ones(1 << 22, bool))


def match_lexicon(texts):
    lexicon = Lexicon.of(["nitwit"])
    for chunk in iter_text_chunks(texts, WORDING_BLOCK_BYTES):
        toxicity._matches(chunk, 0, lexicon, lexicon.trie())


@pytest.fixture(scope="module")
def fifty_megabytes():
    words = prose(random.Random(1), 5000).split()
    return pa.array(
        [" ".join(random.Random(2).choices(words, k=8_000_000))], pa.binary()
    )


@pytest.mark.parametrize(
    ("work", "times"),
    {
        judge_quality: 9,
        mark_ngrams: 4,
        cut_fragments: 1,
        count_terms: 2,
        match_lexicon: 1,
    }.items(),
)
def test_peak_memory_stays_within_small_multiple_of_text_size(
    fifty_megabytes, work, times
):
    tracemalloc.start()
    try:
        work(fifty_megabytes)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fifty_megabytes.nbytes > 50e6 and peak < times * fifty_megabytes.nbytes


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9), st.integers(0, 5))
def test_chunks_preserve_word_and_character_boundaries(text, limit, margin):
    chunks = list(split_block(TextBlock.of(pa.array([text])), limit, margin))
    chunk_texts = [
        bytes(chunk.block.data[chunk.start : chunk.end]).decode() for chunk in chunks
    ]
    assert "".join(chunk_texts) == text + "\n"
    assert [
        word for chunk_text in chunk_texts for word in brute_force.words(chunk_text)
    ] == brute_force.words(text)
    assert all(bytes(chunk.block.data[:-1]).decode() in text for chunk in chunks)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9), st.integers(1, 9))
def test_overlapping_chunks_contain_each_window_exactly_once(text, window_size, limit):
    actual = [
        indexed_window
        for start, chunk in split_with_overlap(
            TextBlock.of(pa.array([text])), window_size, limit
        )
        for indexed_window in enumerate(
            brute_force.windows(bytes(chunk.data[:-1]), window_size), start
        )
    ]
    assert actual == list(enumerate(brute_force.windows(text.encode(), window_size)))


def test_chunking_does_not_change_ngram_vectors(monkeypatch):
    texts = [prose(random.Random(3), n_words, "bb") for n_words in (0, 1, 50, 3)]
    (expected,) = language_id.iter_ngram_vectors(texts, 4)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 5)
    assert np.array_equal(*language_id.iter_ngram_vectors(texts, 4), expected)


def test_detects_duplicate_span_across_chunk_boundary_with_string_ids(spark):
    long_text = prose(random.Random(4), 100_000)
    start = BLOCK_BYTES - 150
    docs_df = documents(
        spark, numbered([long_text, f"#{long_text[start : start + 700]}#"])
    )
    string_id_df = docs_df.withColumn("doc_id", concat(lit("page "), "doc_id"))
    assert collect_sorted_rows(
        remove_repeated_bytes(string_id_df), "doc_id", inline("removed_spans")
    ) == [
        ("page 0", start, start + 700),
        ("page 1", 1, 701),
    ]


def test_both_tokenizers_fully_encode_multi_block_text(spark):
    paragraph = f"{prose(random.Random(6), 1000, 'bb')}.\n"
    repeats = 500
    docs_df = documents(spark, [(1, paragraph * repeats)])
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    ids = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(paragraph, add_special_tokens=False)
        .ids
    )
    pieces = collect_sorted_rows(
        tokenize_into_pieces(docs_df, tokenizer_path, 2048, 0), "piece", "ids"
    )
    assert (
        b"".join(piece for _, piece in pieces)
        == np.array([*ids * repeats, 0], "<u4").tobytes()
    )

    vocabulary = Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    short_and_long_df = documents(spark, numbered([paragraph, paragraph * repeats]))
    (_, paragraph_ids), (_, repeated_ids) = collect_sorted_rows(
        encode_texts(short_and_long_df, vocabulary), "doc_id", "ids"
    )
    assert repeated_ids == paragraph_ids * repeats


def test_language_model_scores_long_text_in_text_only_dataframe(spark):
    docs_df = documents(spark, numbered([prose(random.Random(5), 200_000)]))
    scored_df = score_texts(docs_df.select("text"), fit_class_model(docs_df))
    assert scored_df.columns[0] == "n_tokens" and scored_df.first()[:2] == (
        200_001,
        200_001,
    )
