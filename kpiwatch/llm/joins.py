"""Join helpers that handle key skew and minimise the amount of text shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kpiwatch.runtime import broadcast_if_small, materialize

_BROADCAST_ID_BYTES = 16 * 1024 * 1024


def join_summary(
    rows: DataFrame, summary: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has at most one row per key.

    Without the rebalance hint, the join would reuse the aggregate's partitioning and send all rows
    of a hot key to one task. Rebalancing lets adaptive query execution split the skewed partition.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)


def build_id_filter(rows: DataFrame, *more: str) -> DataFrame:
    """Select distinct keys (``doc_id`` plus ``more``) for a semi or anti join with the documents.

    The keys are broadcast if their measured size is small (up to about a million ids). Otherwise
    the join shuffles the texts.
    """
    return broadcast_if_small(
        rows.select("doc_id", *more).distinct(), _BROADCAST_ID_BYTES
    )


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows so they do not fan out a join on the non-null ``key``.

    Only rows that share a key are compared. Usually none do, so only the keys are shuffled.
    """
    duplicate_keys = rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = broadcast_if_small(duplicate_keys, _BROADCAST_ID_BYTES)
    deduplicated = materialize(rows.join(duplicate_keys, key, "semi").distinct())
    return rows.join(duplicate_keys, key, "anti").unionByName(deduplicated)
