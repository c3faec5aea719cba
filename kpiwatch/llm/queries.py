"""Queries that run each operator with production settings on a full table in a data directory.

When an operator outputs text or a list of ids, the query returns a digest of that output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from kpiwatch.llm.byte_bpe import Vocabulary, encode_texts
from kpiwatch.llm.class_lm import fit_class_model, score_texts
from kpiwatch.llm.language_id import fit_language_model, identify_language
from kpiwatch.llm.lexical_search import rank_documents
from kpiwatch.llm.near_duplicates import find_near_duplicate_groups
from kpiwatch.llm.neighbours import find_nearest_neighbours
from kpiwatch.llm.packing import pack
from kpiwatch.llm.quality_classifier import fit_quality_forest, score_quality
from kpiwatch.llm.quality_rules import apply_quality_rules, fit_ngram_model
from kpiwatch.llm.substring_dedup import remove_repeated_passages
from kpiwatch.llm.suffix_dedup import remove_repeated_bytes
from kpiwatch.llm.tokenizing import tokenize_into_pieces
from kpiwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from kpiwatch.runtime import broadcast_if_small

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
GOOD_QUALITY_SCORE = 0.7
TOXIC_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Inner join ``docs`` with the ``labels`` table and return ``doc_id, text, label``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    labels = labels.select("doc_id", col("quality").alias("label")).distinct()
    return docs.select("doc_id", "text").join(labels, "doc_id")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces of up to 2048 tokens, each with a checksum of its ids."""
    tokenizer_path = _resolve_tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece's position and checksum."""
    return pack(tokenize_documents(docs, tokenizer_dir).drop("ids"), SEQUENCE_LENGTH)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = _texts(spark, data_dir)
    model = fit_ngram_model(with_quality_labels(docs, data_dir))
    return apply_quality_rules(docs, model).drop("text")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and return counts and text digests."""
    deduplicated = remove_repeated_passages(
        _texts(spark, data_dir), 50, keep_layout=False
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the best-fit packing assignment for every piece of every document."""
    return build_packing_report(_texts(spark, data_dir), tokenizer_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one fifth from training."""
    docs = _texts(spark, data_dir).withColumn("held_out", _in_fold(1, of=5))
    model = fit_class_model(docs.where("not held_out"))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every twentieth embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % 20 == 0), vectors, k=20
    )


def deduplicate_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus and return counts and digests."""
    return remove_repeated_bytes(_texts(spark, data_dir), 400, as_bytes=True).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a tree ensemble, holding out one quarter from training."""
    docs = _texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    forest = fit_quality_forest(
        with_quality_labels(docs.where("not held_out"), data_dir)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return score_quality(docs, forest).drop("text").withColumn("predicted", predicted)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(
        _resolve_tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return encode_texts(_texts(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicate_groups(_texts(spark, data_dir))


def bm25_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "benchmark"), _texts(spark, data_dir), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one quarter from training."""
    docs = _texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    labelled_docs = docs.where("not held_out").join(
        broadcast_if_small(labels.distinct()), "doc_id"
    )
    model = fit_toxicity_model(labelled_docs)
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
