"""Class-based bigram language model (Brown et al., 1992) and perplexity scoring.

``P(word | previous) = P(class | previous class) * P(word | class)``. A text is tokenized into
ASCII-lowercased words followed by an end token, which is also the context for the first word.

Exact token counts are stored in a vocabulary table of unbounded size. Classes are assigned to
units: each frequent word is its own unit, and all other words, including unknown ones, are hashed
into suffix buckets that serve as units. Unit bigram counts over the whole corpus therefore fit in a
fixed-size matrix, which is the input to exchange clustering.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, annotate, map_batches, text_bytes
from kpiwatch.llm.chunks import iter_text_blocks
from kpiwatch.llm.hashing import mix64
from kpiwatch.llm.texts import TextBlock, is_space
from kpiwatch.llm.word_classes import count_class_bigrams, exchange_clustering
from kpiwatch.runtime import materialize, shuffle_partitions, workspace

NUM_SUFFIX_BUCKETS = 512
# Additive smoothing: added to every word's count and used as the count for unknown words.
PSEUDO_COUNT = 0.5

_BLOCK_BYTES = 5 * 1024 * 1024
_MAX_BUFFERED_TOKENS = 1 << 20
_BIGRAM_SCHEMA = "unit int, followers array<short>, counts array<long>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Model size settings. The top ``broadcast_words`` counts are broadcast; others are joined."""

    classes: int = 64
    clustered_words: int = 2048
    min_clustered_count: int = 10
    max_sweeps: int = 6
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, by descending ``counts``. The first ``clustered`` are units."""

    tokens: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (the lexicon's length if not found) and unit id."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        return indices, np.where(
            indices < self.clustered,
            NUM_SUFFIX_BUCKETS + indices,
            _get_suffix_buckets(tokens),
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``transitions`` and ``class_totals`` hold base-10 logarithms.

    For a token with ``count`` in ``vocabulary``, ``P(token | class)`` is
    ``(count + 0.5) / 10 ** class_totals[class]``. Each class reserves mass for one unknown word.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit a model on all texts in ``docs``. With empty input, every token is treated as unknown."""
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = map_batches(
        texts, "token binary, ending int, count long", _count_tokens
    )
    vocabulary = materialize(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(vocabulary, settings)
    unit_bigrams = _count_unit_bigrams(texts, lexicon)

    classes = exchange_clustering(unit_bigrams, settings.classes, settings.max_sweeps)
    class_bigrams = count_class_bigrams(unit_bigrams, classes, settings.classes)
    distinct_counts = np.bincount(
        classes, _count_distinct_by_unit(vocabulary, lexicon), settings.classes
    )
    totals = class_bigrams.sum(axis=0) + PSEUDO_COUNT * (distinct_counts + 1)
    return ClassModel(
        vocabulary=vocabulary.select("token", "count"),
        n_tokens=int(class_bigrams.sum()),
        n_distinct=int(distinct_counts.sum()),
        lexicon=lexicon,
        unit_classes=classes,
        transitions=np.log10(_smooth_witten_bell(class_bigrams)),
        class_totals=np.log10(totals),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Add language model scores to ``docs`` and drop the ``text`` column.

    ``score`` is the text's base-10 log probability and ``perplexity`` its per-token perplexity.
    ``base_score`` is the log probability under a unigram model with the same counts. ``n_known`` is
    how many of the ``n_tokens`` were seen in training. Null or empty text is scored as just the end
    token. Every row is scored without truncation, regardless of its id, and empty input returns no
    rows. Existing columns with the same names as the output columns are overwritten.
    """
    output_cols = ("n_tokens", "n_known", "base_score", "score", "perplexity")
    # Blank the text instead of dropping it, since Parquet cannot store a struct with no fields.
    row_struct = struct(docs.drop(*output_cols)["*"]).withField("text", lit(""))
    input_df = docs.select(row_struct.alias("row"), "text")
    with workspace(docs.sparkSession) as store:
        partial_scores = _score_common_tokens(input_df, model).drop("text")
        partial_scores = store(
            partial_scores.withColumn("row_number", monotonically_increasing_id())
        )
        rare_scores = (
            partial_scores.select("row_number", explode("rare").alias("token"))
            .join(model.vocabulary, "token")
            .groupBy("row_number")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("rare_gain"),
            )
        )
        totals = materialize(
            partial_scores.drop("rare").join(rare_scores, "row_number", "left")
        )

    log_counts = col("log_counts") + zeroifnull("rare_gain")
    log_unigram_total = np.log10(model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1))
    score = log_counts + col("class_terms")
    return totals.select(
        "row.*",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * float(log_unigram_total)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    ).drop("text")


def _tokenize_block(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Return a block's tokens and per-text offsets. An empty token marks the end of each text."""
    words, data = block.words(), block.lowered().data
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    tokens = ragged.binary_array(
        data[~is_space(data)], ragged.offsets_from_lengths(lengths)
    )
    return tokens, words.offsets + np.arange(len(block) + 1)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for _, block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            yield _tokenize_block(block)


def _get_suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last two bytes to a suffix bucket."""
    data, offsets = ragged.binary_parts(tokens)
    data = np.pad(data, (2, 0))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    last_byte = data[ends + 1] * (lengths > 0)
    prev_byte = data[ends] * (lengths > 1)
    bucket_lookup = (mix64(np.arange(1 << 16)) % NUM_SUFFIX_BUCKETS).astype(np.int32)
    return bucket_lookup[last_byte.astype(np.intp) << 8 | prev_byte]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Count tokens, pre-aggregating across blocks to reduce the number of rows each task emits."""

    def merge_counts(block_counts: list[pa.Array]) -> Columns:
        table = pa.Table.from_struct_array(pa.concat_arrays(block_counts))
        encoded = table["values"].combine_chunks().dictionary_encode()
        counts = np.bincount(encoded.indices, table["counts"].to_numpy()).astype(
            np.int64
        )
        return {
            "token": encoded.dictionary,
            "ending": _get_suffix_buckets(encoded.dictionary),
            "count": counts,
        }

    buffer = []
    for tokens, _ in _tokenize_batches(batches):
        buffer.append(tokens.value_counts())
        if sum(map(len, buffer)) > _MAX_BUFFERED_TOKENS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)
    # Later steps on this worker allocate through NumPy, which cannot reuse Arrow's memory pool.
    pa.default_memory_pool().release_unused()


def _build_lexicon(vocabulary: DataFrame, settings: ClassModelSettings) -> Lexicon:
    top_k = max(settings.broadcast_words, settings.clustered_words)
    # Derive a minimum count from the histogram, so tasks need not each send a full top-k list.
    histogram = (
        vocabulary.groupBy("count").agg(count("*")).orderBy(desc("count")).limit(top_k)
    )
    counts, n_words = (column.to_numpy() for column in histogram.toArrow())
    min_count = counts[np.cumsum(n_words) >= top_k].max(initial=0)
    top_tokens = vocabulary.where(col("count") >= int(min_count)).orderBy(
        desc("count"), "token"
    )
    table = top_tokens.select("token", "count").limit(top_k).toArrow()
    counts = table["count"].to_numpy()
    n_clustered = min(
        settings.clustered_words, int(np.sum(counts >= settings.min_clustered_count))
    )
    return Lexicon(
        table["token"].combine_chunks().cast(pa.large_binary()), counts, n_clustered
    )


def _count_distinct_by_unit(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    buckets, sizes = map(np.asarray, vocabulary.groupBy("ending").count().toArrow())
    n_clustered = np.bincount(
        _get_suffix_buckets(lexicon.tokens[: lexicon.clustered]),
        minlength=NUM_SUFFIX_BUCKETS,
    )
    return np.append(
        np.bincount(buckets, sizes, NUM_SUFFIX_BUCKETS) - n_clustered,
        np.ones(lexicon.clustered),
    )


def _count_unit_bigrams(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return the unit bigram count matrix. Tasks emit sparse rows, which are summed by unit."""
    top_indices = np.arange(lexicon.clustered)
    n_units = NUM_SUFFIX_BUCKETS + lexicon.clustered
    clustered_lexicon = Lexicon(
        lexicon.tokens.take(top_indices), lexicon.counts[top_indices], lexicon.clustered
    )

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        matrix = np.zeros((n_units, n_units), np.int64)
        for tokens, _ in _tokenize_batches(batches):
            # Every text finishes with the end token, so np.roll puts one before each first word.
            units = clustered_lexicon.look_up(tokens)[1].astype(np.intp)
            np.add.at(matrix.ravel(), np.roll(units, 1) * n_units + units, 1)
        yield _to_sparse_rows(matrix)

    partial_counts = map_batches(texts, _BIGRAM_SCHEMA, count_bigrams)
    by_unit = partial_counts.repartition(
        min(n_units, shuffle_partitions(texts.sparkSession)), "unit"
    )
    totals = map_batches(
        by_unit,
        _BIGRAM_SCHEMA,
        lambda batches: [_to_sparse_rows(_to_dense_matrix(batches, n_units))],
    )
    return _to_dense_matrix(totals.toArrow().to_batches(), n_units).astype(float)


def _to_sparse_rows(matrix: np.ndarray) -> Columns:
    units, next_units = np.divmod(np.flatnonzero(matrix > 0), len(matrix))
    offsets = ragged.run_offsets(units)
    return {
        "unit": units[offsets[:-1]],
        "followers": ragged.list_array(next_units, offsets),
        "counts": ragged.list_array(matrix[units, next_units], offsets),
    }


def _to_dense_matrix(batches: Iterable[pa.RecordBatch], n_units: int) -> np.ndarray:
    matrix = np.zeros((n_units, n_units), np.int64)
    for batch in batches:
        next_units, offsets = ragged.list_parts(batch["followers"])
        units = batch["unit"].to_numpy()[ragged.segment_ids(offsets)].astype(np.intp)
        flat_indices = units * n_units + next_units.to_numpy()
        np.add.at(matrix.ravel(), flat_indices, batch["counts"].flatten().to_numpy())
    return matrix


def _smooth_witten_bell(bigrams: np.ndarray) -> np.ndarray:
    """Return transition probabilities, smoothed more for classes with many distinct successors."""
    unigram_probs = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + len(bigrams))
    smoothed = (
        bigrams
        + np.maximum(np.count_nonzero(bigrams, axis=1), 1)[:, None] * unigram_probs
    )
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _score_common_tokens(df: DataFrame, model: ClassModel) -> DataFrame:
    """Add partial scores. Tokens not in the lexicon count as unknown and are listed in ``rare``."""
    lexicon = model.lexicon
    unit_classes = model.unit_classes
    class_terms = model.transitions - model.class_totals
    log_counts = np.log10(np.append(lexicon.counts, 0) + PSEUDO_COUNT)

    def score_block(block: TextBlock) -> Columns:
        tokens, offsets = _tokenize_block(block)
        indices, units = lexicon.look_up(tokens)
        classes = unit_classes[units]
        rare_positions = np.flatnonzero(indices == len(lexicon.tokens))
        bigram_terms = class_terms[np.roll(classes, 1), classes]
        rare_offsets = rare_positions.searchsorted(offsets)
        return {
            "n_tokens": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "log_counts": ragged.segment_sums(log_counts[indices], offsets, float),
            "class_terms": ragged.segment_sums(bigram_terms, offsets, float),
            "rare": ragged.list_array(tokens.take(rare_positions), rare_offsets),
        }

    sum_fields = "n_tokens long, n_common long, log_counts double, class_terms double"
    schema = f"{sum_fields}, rare array<binary>"
    return annotate(df, schema, score_block, block_bytes=_BLOCK_BYTES)
