"""Build packed training sequences from raw documents: two filters, two dedup stages, then packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra columns of any name. Every
stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from kpiwatch.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from kpiwatch.llm.near_duplicates import drop_near_duplicates
from kpiwatch.llm.packing import pack, sequences
from kpiwatch.llm.quality_rules import apply_quality_rules, fit_ngram_model
from kpiwatch.llm.queries import (
    SEQUENCE_LENGTH,
    tokenize_documents,
    build_packing_report,
    read_table,
    with_quality_labels,
)
from kpiwatch.llm.substring_dedup import remove_repeated_passages
from kpiwatch.llm.suffix_dedup import remove_repeated_bytes
from kpiwatch.runtime import build_session, materialize, transient_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Low enough to accept a document split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.35


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or classified as low quality.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    model = fit_ngram_model(with_quality_labels(docs, sf_dir))
    return apply_quality_rules(_wrap_rows(docs), model).where("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no row has a language label, only the letter check applies. Null and empty texts fail that
    check. Each row is evaluated independently on its full text, so duplicate rows get the same
    result.
    """
    model = fit_language_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs.where(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return identify_language(_wrap_rows(docs), model).where(is_known).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with null or empty text, or without an id, are always kept. Texts are compared in full,
    regardless of length.
    """
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 400-byte spans, then 50-word passages still present in an earlier document.

    The word-level pass catches what the byte-level pass misses: passages of short words and
    passages that differ in whitespace. ``n_chars`` is recomputed, and documents that become empty
    are kept. Null texts and all copies of a duplicate row become empty. Texts are searched in
    full, regardless of length.
    """
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    byte_deduped_df = materialize(
        remove_repeated_bytes(wrapped_df).select(*wrapped_df.columns)
    )
    return (
        remove_repeated_passages(byte_deduped_df)
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    Null or empty text yields only the end token, and long documents are split into chunks.
    Duplicate rows are packed separately.
    """
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    return _after(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Run the pipeline and export the token ids and sequence positions needed for training.

    Writes three new tables to ``folder``: the cleaned ``documents``, their ``pieces`` with token
    ids and positions, and the training ``sequences``.
    """
    with transient_tables(spark):
        _after(STAGES[:-1], spark, sf_dir).write.parquet(f"{folder}/documents.parquet")
    with transient_tables(spark):
        tokens_df = tokenize_documents(read_table(spark, folder, "documents"))
        pack(tokens_df, SEQUENCE_LENGTH, payload=["ids"]).write.parquet(
            f"{folder}/pieces.parquet"
        )
    sequences(read_table(spark, folder, "pieces")).write.parquet(
        f"{folder}/sequences.parquet"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=export.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument("--to", required=True, help="new folder for the three tables")
    args = parser.parse_args(argv)
    export(build_session(), args.data, args.to)


def _after(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run and materialize ``stages``, deleting each intermediate table once the next is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with transient_tables(spark) as persist_result:
        return persist_result(
            last_stage(spark, _after(upstream_stages, spark, sf_dir), sf_dir)
        )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus a ``row`` struct copy that their output cannot overwrite."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
