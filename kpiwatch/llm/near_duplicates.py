"""Groups near-duplicate documents with a chosen-path join on MinHash tokens.

Documents with identical shingle sets are deduplicated before the trees are built. Every node is
split until it is small, and each leaf is compared exhaustively: first by four bits of every token,
then on the full sets. Only in nodes that are both large and dense are documents first compared with
a pivot, which resolves a large group of near-duplicates in linear time. Comparisons stay inside
bounded tiles, and each task emits only a spanning forest of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from kpiwatch.llm import chosen_path, ragged
from kpiwatch.llm.batches import Columns, annotate, map_batches, map_groups, text_bytes
from kpiwatch.llm.chosen_path import TOKENS, ChosenPathParams, leaves
from kpiwatch.llm.joins import deduplicate_rows, build_id_filter, join_summary
from kpiwatch.llm.shingles import ShingleSets
from kpiwatch.llm.texts import TextBlock
from kpiwatch.operators.components import connected_components, merge_components
from kpiwatch.runtime import materialize, transient_tables

# A long document counts as several in a block, which bounds a tile's size in bytes.
_SHINGLES_PER_WEIGHT = 2048
_PAIRS_AT_ONCE = 1 << 12
_LINKS_PER_TASK = 1_000_000
_LINK_BATCHES_AT_ONCE = 100
_SKETCH_BITS = 4
_LINK = "component long, other long"


def find_near_duplicate_groups(
    docs: DataFrame, search: ChosenPathParams = ChosenPathParams()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are connected if their shingle sets meet the similarity threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A text without words matches nothing. Rows that share an id are treated as one document with
    several texts. A row with a null id matches nothing, has a null component and is kept. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    with transient_tables(docs.sparkSession) as retain:
        schema = "n_shingles long, digest binary, tokens array<int>, sketch binary"
        all_signatures = materialize(
            annotate(texts, schema, partial(_compute_signatures, search=search)).drop(
                "text"
            )
        )
        groups = all_signatures.select(
            "doc_id", "n_shingles", col("doc_id").alias("component")
        )
        signatures = deduplicate_rows(
            all_signatures.where("n_shingles > 0 and doc_id is not null"), "doc_id"
        )
        groups = retain(
            reduce(_apply_merges, _find_merges(texts, signatures, search), groups)
        )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.withColumnRenamed("component", "component_id").withColumn(
        "kept", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathParams = ChosenPathParams()
) -> DataFrame:
    """Keep the document with the smallest id in each group, unchanged, and all rows with null ids.

    Rows that share an id are deduplicated to one.
    """
    id_counts = (
        find_near_duplicate_groups(docs, search)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    unique_docs = docs.join(
        build_id_filter(id_counts.where("not kept or count > 1")), "doc_id", "anti"
    )
    unique_docs = unique_docs.select(docs["*"])
    duplicate_ids = id_counts.where("kept and count > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "semi"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_merges(
    texts: DataFrame, signatures: DataFrame, search: ChosenPathParams
) -> tuple[DataFrame, DataFrame]:
    """Return two ``node, root`` mappings: identical sets and pivot matches, then leaf matches."""
    digest_stats = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    duplicates = join_summary(
        signatures, digest_stats.where("rows > 1"), "digest"
    ).where("doc_id != first")
    duplicates = materialize(duplicates.select("doc_id", "first", "digest"))
    weight = least(
        ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(search.group_size)
    )
    with_nodes = signatures.withColumns(
        {"weight": weight, "nodes": chosen_path.root_child_nodes(search)}
    )
    distinct = with_nodes.join(
        build_id_filter(duplicates, "digest"), ["doc_id", "digest"], "anti"
    )
    members = materialize(chosen_path.build_first_level(distinct, search))

    initial_component = {"component": col("doc_id")}
    edges = duplicates.select("doc_id", "first")
    if search.use_pivots and not members.dropna(subset="pivot").isEmpty():
        tiles = materialize(
            chosen_path.build_pivot_tiles(members, search).withColumns(
                initial_component
            )
        )
        edges = edges.union(_verify_candidates(tiles, texts, search))
    initial_merges = _find_components(edges)

    members = _apply_merges(
        members.drop("pivot").withColumns(initial_component), initial_merges
    )
    clusters = materialize(_find_candidate_clusters(members, signatures, search))
    tiles = chosen_path.assign_tiles(
        chosen_path.assign_blocks(clusters, F.sum("weight") / search.group_size)
    )
    return initial_merges, _find_components(
        _verify_candidates(materialize(tiles), texts, search)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the connected components as ``node, root``.

    Tasks first contract bounded batches of edges into star graphs, which saves iterations.
    """

    def contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        while chunk := list(islice(batches, _LINK_BATCHES_AT_ONCE)):
            endpoints = np.array(
                [column.to_numpy() for column in pa.concat_batches(chunk)]
            )
            nodes, inverse = np.unique(endpoints, return_inverse=True)
            roots = merge_components(np.arange(len(nodes)), *inverse.reshape(2, -1))
            yield {"component": nodes, "other": nodes[roots]}

    edges = materialize(edges)
    coalesced = edges.coalesce(1 + edges.count() // _LINKS_PER_TASK)
    return connected_components(map_batches(coalesced, _LINK, contract_to_stars))


def _find_candidate_clusters(
    members: DataFrame, signatures: DataFrame, search: ChosenPathParams
) -> DataFrame:
    """Build the trees and keep the documents whose sketch is similar to another in their leaf."""
    levels = chosen_path.iter_subtrees(
        members, signatures.select("doc_id", "tokens"), search
    )
    tiles = chosen_path.assign_tiles(reduce(DataFrame.unionByName, levels))
    with_sketches = tiles.join(signatures.select("doc_id", "sketch"), "doc_id")
    schema = "node long, doc_id long, weight long, component long"
    return map_groups(
        with_sketches, "tile", schema, partial(_filter_candidates, search=search)
    ).distinct()


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``rows`` with its root."""
    joined = rows.join(merges.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).select(
        *rows.columns
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, search: ChosenPathParams
) -> DataFrame:
    """Return enough edges between components to connect all similar pairs within each tile."""

    def verify_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        sets = ShingleSets.of(TextBlock.of(batch["text"]), search.shingle_words)
        roots = np.arange(len(batch))
        components = batch["component"].to_numpy()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            pairs = sets[start:end].similar_pairs(search.min_percent)
            roots[start:end] = start + merge_components(np.arange(end - start), *pairs)
        is_merged = components != components[roots]
        yield {
            "component": components[is_merged],
            "other": components[roots[is_merged]],
        }

    candidate_texts = deduplicate_rows(
        materialize(texts.join(build_id_filter(tiles), "doc_id", "semi")), "doc_id"
    )
    rows = tiles.join(candidate_texts, "doc_id").select("tile", "component", "text")
    return map_groups(rows, "tile", _LINK, verify_tiles)


def _compute_signatures(block: TextBlock, search: ChosenPathParams) -> Columns:
    sets = ShingleSets.of(block, search.shingle_words)
    tokens = sets.minwise_tokens(TOKENS)
    rows = np.arange(len(block) + 1)
    bit_planes = [
        np.packbits(tokens & (1 << 31 - bit) != 0, axis=1)
        for bit in range(_SKETCH_BITS)
    ]
    sketches = np.hstack(bit_planes)
    return {
        "n_shingles": sets.sizes(),
        "digest": sets.digests(),
        "tokens": ragged.list_array(tokens.view(np.int32).ravel(), TOKENS * rows),
        "sketch": ragged.binary_array(sketches, sketches.shape[1] * rows),
    }


def _filter_candidates(
    batch: pa.RecordBatch, _tiles: np.ndarray, search: ChosenPathParams
) -> Iterator[Columns]:
    """Yield connected clusters of the documents that may match across components within a leaf.

    A cluster's ``node`` is its smallest component id, so a cluster found by several trees is
    verified only once.
    """
    tile, depths, components = (
        batch[name].to_numpy() for name in ("tile", "depth", "component")
    )
    sketches = ragged.binary_parts(batch["sketch"])[0].reshape(len(batch), -1)
    bits = np.split(np.unpackbits(sketches, axis=1), _SKETCH_BITS, axis=1)
    tokens = reduce(lambda high, low: 2 * high + low, bits)
    roots = np.arange(len(batch))
    for rows, leaf_ids in leaves(tile, depths, components, tokens, search):
        for pairs in _find_candidate_pairs(
            leaf_ids, components[rows], sketches[rows].view(np.uint64), search
        ):
            roots = merge_components(roots, *rows[pairs])

    clustered = np.flatnonzero(np.bincount(roots)[roots] > 1)
    nodes = components.copy()
    np.minimum.at(nodes, roots, components)
    columns = {
        name: batch[name].take(clustered) for name in ("doc_id", "weight", "component")
    }
    yield {"node": nodes[roots[clustered]], **columns}


def _find_candidate_pairs(
    leaf_ids: np.ndarray,
    components: np.ndarray,
    bit_planes: np.ndarray,
    search: ChosenPathParams,
) -> Iterator[np.ndarray]:
    """Yield the cross-component pairs in each leaf whose sketches agree on enough tokens."""
    runs = ragged.run_offsets(leaf_ids, components)
    offsets = ragged.run_offsets(leaf_ids)
    right_starts = np.repeat(runs[1:], np.diff(runs))
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - right_starts
    for rows in ragged.bounded_slices(
        ragged.offsets_from_lengths(pair_counts), _PAIRS_AT_ONCE
    ):
        left = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        right = ragged.ranges(right_starts[rows], pair_counts[rows])
        unequal_bits = (
            bit_planes.take(left, axis=0) ^ bit_planes.take(right, axis=0)
        ).T.copy()
        unequal_tokens = reduce(np.bitwise_or, np.split(unequal_bits, _SKETCH_BITS))
        is_candidate = (
            TOKENS - np.bitwise_count(unequal_tokens).sum(axis=0)
            >= search.min_agreeing_tokens
        )
        yield np.array([left[is_candidate], right[is_candidate]])
