"""End-to-end pipeline tests, plus empty and edge-case inputs for every operator and stage."""

import random
import threading
import zlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unhex, when

import corpus_pipeline
from kpiwatch.llm.byte_bpe import Vocabulary, encode_texts
from kpiwatch.llm.class_lm import fit_class_model, score_texts
from kpiwatch.llm.quality_classifier import fit_quality_forest, score_quality
from kpiwatch.llm.substring_dedup import remove_repeated_passages
from kpiwatch.llm.suffix_dedup import remove_repeated_bytes
from kpiwatch.runtime import materialize
from tests.helpers import collect_sorted_rows, tables_left
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labelled_texts,
    numbered,
    prose,
    tokenizer_file,
    with_clashing_columns,
)

LABELLED = labelled_texts(1, 120)
CLEAN = {doc_id: text for doc_id, text, quality in LABELLED if quality}

OPERATORS = {
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "language_model": lambda docs: score_texts(docs, fit_class_model(docs)),
    "forest": lambda docs: score_quality(
        docs, fit_quality_forest(docs.withColumn("label", lit(1)))
    ),
    "bpe": lambda docs: encode_texts(
        docs, Vocabulary.read(tokenizer_file("byte_bpe_50k.tiktoken"))
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of clean and junk texts, with one test case per stage starting at id 200."""
    rng = random.Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    original = prose(rng, 200)
    passage = prose(rng, 100)
    injected_texts = [
        junk(rng, 60),
        " ".join(chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(60)),
        original,
        f"{original} thing",
        f"{prose(rng, 30)}x {passage}",
        f"{prose(rng, 30)}y {passage}",
    ]
    rows = [(doc_id, text, "aa") for doc_id, text, _ in LABELLED]
    rows += [
        (doc_id, text, None) for doc_id, text in enumerate(injected_texts, start=200)
    ]
    docs = documents(spark, rows, "lang").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    ids, _, quality_labels = zip(*LABELLED, (201, None, 1))
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality_labels}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def packed(spark, folder):
    with tables_left(spark) as remaining_tables:
        pieces_df = corpus_pipeline.run(spark, folder)
    assert len(remaining_tables) == 1
    return pieces_df


@pytest.fixture(scope="module")
def awkward(spark):
    """Documents with edge-case texts, duplicate rows, null ids, invalid UTF-8 and column name collisions."""
    text = prose(random.Random(1), 150)
    rows = [
        *numbered(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (None, text),
        (None, None),
        (60, text),
    ]
    invalid_utf8 = concat(col("text"), unhex(lit("20FFC320")).cast("string"))
    docs = documents(spark, [(*row, "aa" if row[0] else None) for row in rows], "lang")
    docs = docs.withColumn(
        "text", when(col("doc_id") == 60, invalid_utf8).otherwise(col("text"))
    )
    return materialize(with_clashing_columns(docs))


@contextmanager
def shuffles_lost(spark):
    """Simulate executor loss by dropping all shuffle output once during every fifth job.

    Yields the set of affected job ids.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_output():
        while not stop_event.wait(0.02):
            target_jobs = {
                job_id
                for job_id in sc.statusTracker().getActiveJobsIds()
                if job_id % 5 == 0
            }
            if target_jobs - affected_jobs:
                affected_jobs.update(target_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


def test_each_stage_removes_its_injected_case_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.join(docs, "doc_id", "anti")
        removed_ids.append(
            collect_sorted_rows(removed_df.where("doc_id >= 200"), "doc_id")
        )
    assert removed_ids == [[(200,)], [(201,)], [(203,)], []]
    assert (
        dict(collect_sorted_rows(docs.where("doc_id < 200"), "doc_id", "text")) == CLEAN
    )
    trimmed_rows = collect_sorted_rows(
        docs.where("doc_id > 203"), "doc_id", "text", "n_chars"
    )
    assert [(text[-1], len(text) - n_chars) for _, text, n_chars in trimmed_rows] == [
        ("x", 0),
        ("y", 0),
    ]


def test_removes_repeated_passages_regardless_of_word_length_and_whitespace(
    spark, folder
):
    # These passages are synthetic test data.
    short_passage = " ".join(f"a{n}" for n in range(51))
    below_min_words = " ".join(f"b{n}" for n in range(49))
    long_words = [f"passage{n}" for n in range(60)]
    assert len(short_passage) < 400 < len(" ".join(long_words))
    passages = [
        short_passage,
        short_passage,
        short_passage,
        " ".join(long_words),
        "\n".join(long_words),
        below_min_words,
        below_min_words,
    ]
    texts = [f"start{n} {passage} end{n}" for n, passage in enumerate(passages)]
    docs = documents(spark, numbered(texts)).withColumn("n_chars", F.length("text"))
    expected_texts = [
        f"start{n} end{n}" if n in (1, 2, 4) else text for n, text in enumerate(texts)
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_strings(spark, docs, folder)
    assert collect_sorted_rows(deduplicated_df) == [
        (n, text, len(text)) for n, text in enumerate(expected_texts)
    ]


def test_very_long_text_is_not_truncated_by_any_stage(spark, folder):
    long_text = prose(random.Random(10), 400_000)
    docs = documents(
        spark,
        [(doc_id, text, "aa") for doc_id, text, _ in [*LABELLED, (999, long_text, 1)]],
        "lang",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    assert collect_sorted_rows(docs.where("doc_id = 999"), "text") == [(long_text,)]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, folder).where(
        "doc_id = 999"
    )
    assert pieces_df.agg(F.sum("length")).first()[0] > 400_000


def test_run_packs_documents_that_pass_all_filters(packed):
    assert collect_sorted_rows(packed, "doc_id") == [
        (doc_id,) for doc_id in [*CLEAN, 202, 204, 205]
    ]


def test_export_writes_same_packing_after_shuffle_output_loss(
    spark, folder, packed, tmp_path
):
    with tables_left(spark) as remaining_tables, shuffles_lost(spark) as affected_jobs:
        corpus_pipeline.main(["--data", folder, "--to", str(tmp_path)])
    assert len(affected_jobs) > 3 and not remaining_tables
    cleaned_df, pieces_df, sequences_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("documents", "pieces", "sequences")
    )
    assert collect_sorted_rows(cleaned_df, "doc_id") == collect_sorted_rows(
        packed, "doc_id"
    )
    assert collect_sorted_rows(pieces_df.drop("ids")) == collect_sorted_rows(packed)
    ids_by_sequence = dict(collect_sorted_rows(sequences_df, "sequence_id", "ids"))
    for sequence_id, offset, length, crc in collect_sorted_rows(
        packed, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(ids_by_sequence[sequence_id][4 * offset : 4 * (offset + length)])
            == crc
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(spark, folder, awkward, name, stage):
    result_df = materialize(stage(spark, awkward, folder))
    assert not result_df.where("doc_id = 50").isEmpty()
    if name != "best_fit_packing":
        assert result_df.dtypes == awkward.dtypes
        assert set(
            collect_sorted_rows(result_df, "row", "score", "kept", "removed_spans")
        ) == {("theirs",) * 4}
    empty_df = stage(spark, awkward.where("doc_id < 0"), folder)
    assert empty_df.isEmpty() and empty_df.columns == result_df.columns


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_preserves_rows_for_edge_case_and_empty_inputs(awkward, operator):
    result_df = materialize(operator(awkward))
    assert collect_sorted_rows(
        result_df, "doc_id", "row", "start"
    ) == collect_sorted_rows(awkward, "doc_id", "row", "start")
    assert operator(awkward.where("doc_id < 0")).isEmpty()
