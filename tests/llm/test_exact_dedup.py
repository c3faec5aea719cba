"""Test substring and suffix-array deduplication against brute-force implementations."""

import hashlib
import random

import pytest

from kpiwatch.llm import excerpts, queries, suffix_dedup
from kpiwatch.llm.batches import map_groups
from kpiwatch.llm.substring_dedup import remove_repeated_passages
from kpiwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import collect_sorted_rows, tables_left
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    numbered,
    prose,
    prose_words,
    read_stored_rows,
)


def collect_dedup_rows(deduped_df, size_col):
    rows = (
        deduped_df.select("doc_id", "text", size_col, "removed_spans")
        .toArrow()
        .to_pylist()
    )
    return sort_rows(
        (
            row["doc_id"],
            row["text"],
            row[size_col],
            [tuple(s.values()) for s in row["removed_spans"]],
        )
        for row in rows
    )


def assert_passages_removed(spark, rows, width):
    deduped_df = remove_repeated_passages(
        documents(spark, rows), width, keep_layout=False
    )
    expected = brute_force.without_earlier_passages(rows, width)
    assert collect_dedup_rows(deduped_df, "n_words") == sort_rows(expected)


def assert_bytes_removed(spark, rows, width, **options):
    deduped_df = remove_repeated_bytes(
        documents(spark, rows), width, as_bytes=True, **options
    )
    assert collect_dedup_rows(deduped_df, "n_bytes") == sort_rows(
        brute_force.without_repeated_bytes(rows, width)
    )


def tangled(seed):
    """Generate rows with overlapping passages, edge-case texts, and duplicate or null IDs."""
    rng, texts = random.Random(seed), []
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*texts, prose_words(rng, 200), ["la", "li"] * 90])
            words += source[rng.randrange(len(source)) :][: rng.randint(40, 130)]
            words += prose_words(rng, rng.choice([0, 0, 1, 30]), "bb")
        texts.append(words)
    texts = [rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in texts]
    rows = list(zip(rng.sample(range(-50, 500), 200), texts + EDGE_CASE_TEXTS * 2))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, prose(rng, 99)),
    ]


def two_letter_texts():
    rng = random.Random(4)
    return numbered(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60))


def very_long_texts():
    rng = random.Random(5)
    long_text = prose(rng, 60_000)
    long_word = "y" * 30_000
    overlapping_text = f"{long_text[200_000:290_000]} {long_word} {long_text[:3000]}"
    return numbered(
        [
            long_text,
            overlapping_text,
            f"again {overlapping_text[80_000:]}",
            "na " * 20_000,
            "na " * 15_000,
        ]
    )


@pytest.mark.parametrize(
    "rows, width",
    [
        (tangled(1), 50),
        (two_letter_texts(), 10),
        (two_letter_texts(), 1),
        (very_long_texts(), 50),
    ],
    ids=["tangled", "crowded_anchors", "single_words", "very_long"],
)
def test_passage_dedup_matches_brute_force(spark, rows, width):
    assert_passages_removed(spark, rows, width)


@pytest.mark.parametrize(
    "rows, width",
    [(tangled(2), 400), (two_letter_texts(), 21), (very_long_texts(), 400)],
    ids=["tangled", "crowded_anchors", "very_long"],
)
def test_byte_dedup_matches_brute_force(spark, rows, width):
    assert_bytes_removed(spark, rows, width)


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    def checked_map_groups(df, *args):
        assert df.where("bucket_bytes > 5000").isEmpty()
        return map_groups(df, *args)

    rng = random.Random(6)
    passage = prose(rng, 90)
    rows = numbered(f"{prose(rng, 70)} {passage} {prose(rng, 70)}" for _ in range(150))
    monkeypatch.setattr(suffix_dedup, "map_groups", checked_map_groups)
    assert_bytes_removed(spark, rows, 400, max_bucket_bytes=5000)


@pytest.mark.parametrize(
    "assert_removed, width",
    [(assert_passages_removed, 50), (assert_bytes_removed, 400)],
)
def test_duplicate_rows_do_not_fan_out_excerpts_or_spans(
    spark, monkeypatch, assert_removed, width
):
    with_excerpt = excerpts.with_excerpt
    with_removed_spans = excerpts.with_removed_spans

    def checked_with_excerpt(*args):
        assert (excerpts_df := with_excerpt(*args)).count() < 50
        return excerpts_df

    def checked_with_removed_spans(*args):
        assert (
            (docs_df := with_removed_spans(*args))
            .where("size(removed_spans) > 50")
            .isEmpty()
        )
        return docs_df

    rng = random.Random(7)
    passage = prose(rng, 90)
    rows = numbered(f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(2))
    monkeypatch.setattr(excerpts, "with_excerpt", checked_with_excerpt)
    monkeypatch.setattr(excerpts, "with_removed_spans", checked_with_removed_spans)
    assert_removed(spark, [*rows * 200, (2, passage), (3, prose(rng, 90))], width)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b\tc y\nb c d\n"), (3, "a b")]
    with tables_left(spark) as remaining_tables:
        deduped_df = remove_repeated_passages(documents(spark, rows), 3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_removed") == [
        (1, "a b c d", 0),
        (2, " x\n\ny\n", 6),
        (3, "a b", 0),
    ]
    assert len(remaining_tables) == 1


def test_multibyte_character_split_by_span_is_fully_removed(spark):
    rows = [(1, "1é shared ä1"), (2, "2ũ shared ö2")]
    deduped_df = remove_repeated_bytes(documents(spark, rows), 8)
    assert collect_sorted_rows(deduped_df, "text", "n_removed") == [
        ("11", 10),
        ("22", 10),
    ]


def test_dedup_queries_match_brute_force_on_sample_documents(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(queries.deduplicate_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            hashlib.sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, deduped, size, spans in brute_force.without_earlier_passages(
            rows, 50
        )
    ]
    assert collect_sorted_rows(queries.deduplicate_byte_spans(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, size, spans in brute_force.without_repeated_bytes(
            rows, 400
        )
    ]
