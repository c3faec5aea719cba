"""Approximate nearest neighbours by inner product, over shards of collision-counting indexes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from kpiwatch.llm import ragged
from kpiwatch.llm.batches import Columns, map_groups
from kpiwatch.llm.collision_index import CollisionIndex, LshParams, Matches
from kpiwatch.llm.joins import deduplicate_rows
from kpiwatch.runtime import shuffle_partitions

# A longer vector counts as several rows, which bounds a tile's size in bytes for any dimension.
_NUMBERS_PER_ROW = 64
# A block with fewer queries than this does not justify rebuilding a shard's index.
_LEAST_BLOCK_QUERIES = 512
_QUERIES_AT_ONCE = 1024


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshParams = LshParams(),
    *,
    shard_rows: int = 32768,
    block_queries: int = 65536,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products found per query.

    Both DataFrames have ``vec_id, embedding``. Every vector is indexed in a shard chosen by hashing
    its id, so duplicate embeddings spread evenly. Every query block is searched against every
    shard, so blocks are as large as ``block_queries`` allows once all tasks have work. A query's
    results do not depend on its block. Scores are exact, in double precision, and ties go to the
    smaller id. A query never matches its own id.

    Rows with a null id are skipped, as are vectors that are null, empty, zero, or contain a null or
    non-finite value. Only vectors of equal dimension are compared, and these are deduplicated by
    id. Other columns are ignored, and empty input on either side returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _deduplicate_vectors(queries)
    vectors = _deduplicate_vectors(vectors)
    n_shards = math.ceil(_count_row_slots(vectors) / shard_rows)
    query_slots = _count_row_slots(queries)
    tasks_per_shard = shuffle_partitions(vectors.sparkSession) / n_shards
    n_blocks = math.ceil(
        max(
            query_slots / block_queries,
            min(query_slots / _LEAST_BLOCK_QUERIES, tasks_per_shard),
        )
    )
    tiles = _replicate_to_tiles(
        vectors, "shard", n_shards, "block", n_blocks, is_query=False
    ).union(
        _replicate_to_tiles(
            queries, "block", n_blocks, "shard", n_shards, is_query=True
        )
    )
    schema = "query_id long, found array<struct<vec_id: long, score: double>>"
    matches = map_groups(
        tiles, "tile", schema, partial(_search_tiles, k=k, hashing=hashing)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", inline("found")).withColumn("rank", rank)
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), "embedding").dropna(subset="vec_id")
    return deduplicate_rows(rows, "vec_id").where(size("embedding") > 0)


def _count_row_slots(rows: DataFrame) -> int:
    """Count the shard or block row slots that the vectors occupy, with a minimum of one."""
    return rows.agg(F.sum(ceil(size("embedding") / _NUMBERS_PER_ROW))).first()[0] or 1


def _replicate_to_tiles(
    rows: DataFrame,
    bucket_col: str,
    n_buckets: int,
    other: str,
    n_other_buckets: int,
    is_query: bool,
) -> DataFrame:
    """Hash each row into a bucket and replicate it for every bucket of the other side."""
    return (
        rows.withColumn(bucket_col, pmod(F.hash("vec_id"), lit(n_buckets)))
        .withColumn(other, explode(sequence(lit(0), lit(n_other_buckets - 1))))
        .select(
            xxhash64("shard", "block", size("embedding")).alias("tile"),
            lit(is_query).alias("is_query"),
            "vec_id",
            "embedding",
        )
    )


def _search_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, k: int, hashing: LshParams
) -> Iterator[Columns]:
    """Index each tile's vectors once, then run the tile's queries against the index in chunks."""
    for tile_start, tile_end in zip(tiles[:-1], tiles[1:]):
        tile = batch[tile_start:tile_end]
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        query_ids, queries = _get_valid_vectors(tile, is_query)
        ids, vectors = _get_valid_vectors(tile, ~is_query)
        if len(queries) and len(vectors):
            index, step = CollisionIndex(vectors, hashing), _QUERIES_AT_ONCE
            for chunk in (
                slice(start, start + step) for start in range(0, len(queries), step)
            ):
                yield _group_matches_by_query(
                    index.search(queries[chunk], k + 1), query_ids[chunk], ids
                )


def _group_matches_by_query(
    best: Matches, query_ids: np.ndarray, ids: np.ndarray
) -> Columns:
    """Collect each query's matches into a list, excluding self-matches."""
    not_self = ids[best.row] != query_ids[best.query]
    matches = [ids[best.row[not_self]], best.score[not_self]]
    matches = pa.StructArray.from_arrays(matches, ["vec_id", "score"])
    offsets = np.searchsorted(best.query[not_self], np.arange(len(query_ids) + 1))
    return {"query_id": query_ids, "found": ragged.list_array(matches, offsets)}


def _get_valid_vectors(
    tile: pa.RecordBatch, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids selected by ``mask``, with one finite, non-zero vector per id."""
    embeddings = (
        tile["embedding"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(tile), -1)
    )
    vectors = embeddings[mask].astype(float)
    ids = tile["vec_id"].to_numpy()[mask]
    rows = np.flatnonzero(np.isfinite(vectors).all(axis=1) & vectors.any(axis=1))
    vector_bytes = vectors.view(f"S{vectors.shape[1] * vectors.itemsize}").ravel()
    rows = rows[np.lexsort((vector_bytes[rows], ids[rows]))]
    rows = rows[ragged.run_offsets(ids[rows])[:-1]]
    return ids[rows], vectors[rows]
