"""Best-fit packing of pieces into sequences, planned on the histogram of their lengths.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal free
space. It can therefore run on counts, in time that depends on the capacity but not on the number of
pieces. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from kpiwatch.runtime import materialize, shuffle_partitions


class SlotRun(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Each length adds at most two groups of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan's size.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    # Groups are (free space, first sequence, size). The initial group has one sequence per piece.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            free, first_seq, size = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, count - placed)
            used = min(size, (count - placed) // per_seq)
            plan.append(
                SlotRun(
                    length,
                    placed,
                    placed + used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            placed += used * per_seq
            insort(groups, (free - per_seq * length, first_seq, used))
            if used < size:
                insort(groups, (free, first_seq + used, size - used))
    return plan


def pack(pieces: DataFrame, capacity: int, payload: Sequence[str] = ()) -> DataFrame:
    """Add ``sequence_id, offset`` to ``pieces``, whose ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned slots in
    order of a hash of their columns, so the packing is deterministic; ``payload`` columns are
    passed through and excluded from the hash. Duplicate rows each get a slot. Empty input returns
    no rows. Existing ``sequence_id`` or ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    plan = plan_best_fit(dict(pieces.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRun._fields)).T
    slots = spark.createDataFrame(pa.table(list(columns), names=SlotRun._fields))
    return (
        _rank_within_length(pieces, payload)
        .join(broadcast(slots), "length")
        .where("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, lengths``: the concatenated ``ids`` and the pieces' lengths."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _rank_within_length(pieces: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Rank pieces within each length, returning ``row, length, rank``.

    To avoid skew on common lengths, rows are ranked per shard and offset by cumulative counts.
    """
    # Serialize to JSON so that the row can be hashed regardless of its column types.
    row = struct("*")
    row_hash = xxhash64(to_json(row.dropFields(*payload) if payload else row))
    rows = pieces.select(row.alias("row"), "length", row_hash.alias("draw"))
    rows = rows.withColumn(
        "shard", pmod("draw", lit(shuffle_partitions(pieces.sparkSession)))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shards = (
        rows.groupBy("length", "shard")
        .count()
        .withColumn("through_shard", running_total)
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    return rows.join(shards, ["length", "shard"]).select(
        "row", "length", (col("through_shard") - rank_in_shard).alias("rank")
    )
