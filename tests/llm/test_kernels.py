"""Property-based tests comparing the NumPy kernels with pure-Python implementations."""

import heapq

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiwatch.llm import ragged
from kpiwatch.llm.hashing import mix64, rolling_hashes
from kpiwatch.llm.rank_queue import RankQueue
from kpiwatch.llm.shingles import ShingleSets
from kpiwatch.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from kpiwatch.llm.texts import TextBlock
from kpiwatch.llm.winnowing import winnow
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("abAé\0 \n\t", max_size=60), min_size=1, max_size=5
)


def make_text_block(values):
    return TextBlock.of(pa.array(values, pa.string()))


@no_deadline
@given(texts)
def test_words_match_brute_force_and_share_hash_only_when_equal(values):
    words = make_text_block(values).words()
    expected = [word for text in values for word in brute_force.words(text)]
    assert [
        bytes(words.data[s:e]).decode() for s, e in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@no_deadline
@given(texts)
def test_single_spaced_normalizes_whitespace(values):
    expected = [
        "".join(f" {word}" for word in brute_force.words(text)) for text in values
    ]
    assert make_text_block(values).single_spaced().strings() == expected


@no_deadline
@given(texts)
def test_similar_pairs_match_exact_jaccard_similarity(values):
    expected_sets = list(map(brute_force.shingles, values))
    actual = ShingleSets.of(make_text_block(values), 5)
    assert actual.sizes().tolist() == [len(shingles) for shingles in expected_sets]
    assert list(zip(*actual.similar_pairs(30))) == [
        (i, j)
        for i, left in enumerate(expected_sets)
        for j, right in enumerate(expected_sets)
        if i < j and left and 100 * len(left & right) >= 30 * len(left | right)
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    mask = [
        any(start <= pos < start + length for start, length in spans)
        for pos in range(40)
    ]
    assert ragged.covered(starts, starts + lengths, 40).tolist() == mask
    assert list(zip(*ragged.merge_spans(starts, starts + lengths))) == brute_force.runs(
        mask
    )


@no_deadline
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=40), min_size=1), st.integers(1, 6)
)
def test_winnow_selects_one_content_defined_anchor_per_window(sequences, ngram_size):
    tokens = sum(sequences, [])
    offsets = ragged.offsets_from_lengths([len(s) for s in sequences])
    anchors = winnow(
        rolling_hashes(mix64(np.array(tokens)), ngram_size), offsets, ngram_size, 6
    )
    window_anchors = [
        (pos, anchor_pos - pos)
        for _, anchor_pos, first, last in zip(*anchors)
        for pos in range(first, last + 1)
    ]
    window_starts = [
        pos for start, end in zip(offsets, offsets[1:]) for pos in range(start, end - 5)
    ]
    assert [pos for pos, _ in window_anchors] == window_starts
    content_offsets = {
        (tuple(tokens[pos : pos + 6]), offset) for pos, offset in window_anchors
    }
    assert len(content_offsets) == len(dict(content_offsets))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@no_deadline
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff ", b" "]), st.integers(1, 150)
        )
    ),
    st.integers(1, 3),
)
def test_buckets_are_bounded_and_concatenate_to_suffix_array(runs, step):
    text = b"".join(pattern * repeats for pattern, repeats in runs[:5]) * 2
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size=200)
    buckets = [
        bucket.tolist()
        for bucket in sorter.sorted_buckets(np.arange(0, len(text), step))
    ]
    assert sum(buckets, []) == sorted(
        range(0, len(text), step), key=lambda pos: text[pos:]
    )
    assert all(len(bucket) <= 200 for bucket in buckets)


@no_deadline
@given(st.lists(st.none() | st.integers(0, 299_999) | st.integers(60, 68)))
def test_rank_queue_pop_order_matches_heapq(operations):
    queue, heap = RankQueue(300_000), []
    for position, rank in enumerate([*operations, *[None] * len(operations)]):
        if rank is not None:
            queue.push([(rank, position)])
            heapq.heappush(heap, (rank, position))
        elif heap:
            min_rank, positions = queue.pop()
            assert [heapq.heappop(heap) for _ in positions] == [
                (min_rank, p) for p in positions
            ]
        assert bool(queue) == bool(heap)
