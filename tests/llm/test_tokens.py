"""Test byte-level BPE against tiktoken, and sequence packing against a naive best-fit implementation."""

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kpiwatch.llm import queries
from kpiwatch.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from kpiwatch.llm.packing import pack, plan_best_fit, sequences
from kpiwatch.llm.piece_cache import PieceCache
from kpiwatch.llm.tokenizing import tokenize_into_pieces
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_stored_rows,
    tokenizer_file,
    with_clashing_columns,
)

no_deadline = settings(deadline=None, database=None)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def library_encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    lines = map(bytes.split, tokenizer_file(RANK_FILE).read_bytes().splitlines())
    return library_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_file(RANK_FILE))


def assert_packed_without_gaps(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@no_deadline
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=30
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=4),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, pre_tokens):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate(byte_tokens + [t.encode() for t in tokens])
    }
    expected = list(map(library_encoding(ranks).encode_ordinary, pre_tokens))
    assert Vocabulary.of(ranks).encode(pa.array(pre_tokens)).to_pylist() == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, encoding):
    rng = random.Random(0)
    characters = [chr(rng.randrange(0x3000)) for _ in range(20_000)]
    random_text = "".join(character + rng.choice(" a1'") for character in characters)
    rows = numbered([*EDGE_CASE_TEXTS, random_text, prose(rng, 3000).replace(" ", "")])
    encoded_df = encode_texts(documents(spark, rows), vocabulary)
    assert collect_sorted_rows(
        decode_ids(encoded_df, vocabulary), "doc_id", "ids", "decoded"
    ) == [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_encodes_multi_megabyte_pre_token(vocabulary, encoding):
    first, middle, *_, last = encoding.encode_ordinary("ha" * 2**6)
    (ids,) = vocabulary.encode(pa.array(["ha" * 2**20])).to_pylist()
    assert (
        ids == [first, *[middle] * (len(ids) - 2), last]
        and encoding.decode(ids) == "ha" * 2**20
    )


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary, encoding):
    (known_id,) = encoding.encode_ordinary("a")
    ids_df = spark.sql(
        f"VALUES (array({known_id}, null, -1, 999999)), (null) AS t(ids)"
    )
    assert collect_sorted_rows(decode_ids(ids_df, vocabulary), "decoded") == [
        (b"",),
        (b"a",),
    ]


def test_sample_documents_round_trip(spark, data_dir, encoding):
    def compute_token_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        contents = (",".join(map(str, ids)), text)
        return len(ids), *[
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        ]

    expected = [
        (doc_id, *compute_token_count_and_digests(text))
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "max_bytes, calls",
    [(1000, [b"a", b"bb", b"ccc"]), (0, [b"a", b"bb", b"a", b"bb", b"ccc"])],
)
def test_cache_encodes_each_piece_once_while_under_capacity(spark, max_bytes, calls):
    cache = PieceCache(spark, max_bytes)
    requested_pieces = []

    def encode(pieces):
        requested_pieces.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache.ids(pa.array(["a", "bb", "a"]), np.array([0, 3]), encode)
    ids, _ = cache.ids(pa.array(["a", "bb", "ccc"]), np.array([0, 3]), encode)
    assert ids.tolist() == [1, 2, 3] and requested_pieces == calls


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("special", ["<|endoftext|>", "<|ENDOFTEXT|>", ""])
def test_piece_token_ids_match_huggingface_tokenizer(spark, name, special):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    random_text = "".join(rng.choices("asJT.,'! \n\u030c\u0338\u00a0Σ1<", k=5000))
    texts = [
        text and text.replace("<|endoftext|>", special) for text in EDGE_CASE_TEXTS
    ]
    rows = numbered([*texts, random_text])
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start:][:64]),
                    ids[start:][:64].tobytes(),
                )
            )
    assert (
        collect_sorted_rows(
            tokenize_into_pieces(documents(spark, rows), tokenizer_file(name), 64, 0)
        )
        == expected
    )


@no_deadline
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_plan_matches_naive_best_fit_decreasing(histogram):
    expected_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_load = max(
            (load for load in expected_loads if load + length <= 20), default=0
        )
        expected_loads = [
            *(Counter(expected_loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]

    planned_loads = Counter()
    for run in plan_best_fit(histogram, 20):
        for position in range(run.end_rank - run.first_rank):
            planned_loads[
                run.first_sequence + position // run.per_sequence
            ] += run.length
    assert sorted(planned_loads.values()) == sorted(expected_loads) and set(
        planned_loads
    ) == set(range(len(expected_loads)))


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**13 // length for length in range(1, 2049)}
    assert len(plan_best_fit(histogram, 2048)) < 20_000


def test_duplicate_pieces_get_distinct_slots_regardless_of_partitioning(spark):
    skewed_length_expr = "if(id % 3 = 0, id % 16 + 1, 4) as length"
    pieces_df = spark.range(3000).selectExpr("id % 7 as doc_id", skewed_length_expr)
    packed_df = pack(with_clashing_columns(pieces_df), 16)
    assert packed_df.count() == 3000
    assert assert_packed_without_gaps(packed_df, 16) == -(
        -pieces_df.groupBy().sum("length").first()[0] // 16
    )
    assert collect_sorted_rows(
        pack(with_clashing_columns(pieces_df).repartition(5), 16)
    ) == collect_sorted_rows(packed_df)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_best_fit({9: 1}, 8)


def test_sequences_concatenate_ids_in_offset_order(spark):
    values = "(1, binary('a')), (3, binary('bbb')), (2, binary('cc'))"
    pieces_df = spark.sql(f"VALUES {values} AS pieces(length, ids)")
    assert collect_sorted_rows(sequences(pack(pieces_df, 4))) == [
        (0, b"bbba", [3, 1]),
        (1, b"cc", [2]),
    ]


def test_packs_sample_documents(spark, data_dir):
    tokenizer, expected = (
        Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json"))),
        [],
    )
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, piece_index, len(ids), zlib.crc32(ids))
            for piece_index, ids in enumerate(pieces)
        ]
    packed_df = queries.packed_pieces(spark, data_dir)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "length", "ids_crc32")
        == expected
    )
    assert (
        assert_packed_without_gaps(packed_df, 2048)
        < 1.01 * sum(row[2] for row in expected) / 2048
    )
