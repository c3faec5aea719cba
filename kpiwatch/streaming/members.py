"""Exact bitmap index of the user ids already counted in each period.

Each bitmap is split into 64-bit words, and only non-empty words are stored. Dense ids therefore
cost one bit each, while sparse ids cost no more than a plain id list. Words are ordinary integers,
so Spark merges them with a map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    date_add,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from kpiwatch.clock import DAY
from kpiwatch.functions.columns import alias_columns, union_all
from kpiwatch.functions.timegrid import utc_date
from kpiwatch.sinks.layers import LayeredTable

# Blocks of 512 words (32,768 ids) are assigned round-robin to this many ranges.
RANGES = 256
_RUN_BITS = 9


def user_word_index() -> Column:
    """Return the bitmap word index for ``user_id``, or null if the id is null."""
    return shiftright("user_id", 6)


def user_bitmap_where(condition: Column) -> Column:
    """Aggregate one word's rows into a bitmap of the users with a row matching ``condition``."""
    return bit_or(when(condition, expr("shiftleft(1L, int(user_id & 63))")))


class IndexScope(NamedTuple):
    """The index days, periods and ranges affected by a batch. ``periods`` are epoch seconds."""

    days: list[str]
    periods: list[int]
    ranges: list[int]


class MembershipIndex:
    """Stores each audience's bitmap words by ``keys``, where ``ts`` is the period start.

    Words are partitioned by day and sorted by period and range within each file. A lookup can
    therefore prune partitions by day and skip pages outside the requested periods and ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: StructType,
        audiences: Sequence[str],
    ) -> None:
        self._audiences = audiences
        long_fields = [
            f"{name} long" for name in ("period", "range", "word", *audiences)
        ]
        schema = ", ".join([keys.toDDL(), *long_fields])
        sort_cols = ("period", "range", "word")
        self.table = LayeredTable(spark, folder, schema, utc_date("ts"), sort_cols)

    def reach_of(
        self, words_df: DataFrame, partition: Column
    ) -> tuple[IndexScope, list[str]]:
        """Return the affected index scope and the affected values of a table's ``partition``.

        ``words_df`` needs ``ts`` and ``word`` columns. Neither result grows with the row count.
        """
        indexed_df = _with_period_and_range(words_df).withColumn("part", partition)
        distinct_df = union_all(
            indexed_df.select(cols).distinct()
            for cols in (["ts", "period", "part"], ["range"])
        )
        scope_cols = (
            utc_date("ts").cast("string"),
            "period",
            "range",
            col("part").cast("string"),
        )
        *scope_values, partitions = distinct_df.agg(
            *map(collect_set, scope_cols)
        ).first()
        return IndexScope(*scope_values), partitions

    def read(self, scope: IndexScope) -> DataFrame:
        """Read the words in ``scope``. A word may span several rows, which must be ORed together."""
        in_scope = _is_in("period", scope.periods) & _is_in("range", scope.ranges)
        return self.table.read(scope.days).where(in_scope).drop("period", "range")

    def add(self, words_df: DataFrame, scope: IndexScope, batch_id: int) -> None:
        """Add a batch's members to the index. Adding a member is idempotent."""
        self.table.add(
            _with_period_and_range(words_df.dropna(subset="word")),
            scope.days,
            batch_id,
            self._united,
        )

    def rolling(
        self,
        audience: str,
        window_days: int,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return exact user counts per active ``event_date``, ``start_date`` through ``end_date``.

        ``dau`` counts that day's users, ``retained`` those also active the previous day, and
        ``wau`` the users in the trailing ``window_days`` days, including that day. Only the required
        partitions are read. Their words are shuffled once, before being exploded into windows.
        """
        if window_days < 1:
            raise ValueError("a window needs at least one day")
        lookback_days = max(window_days - 1, 1)
        offset = col("ahead")
        min_date = start_date - lookback_days * DAY if start_date else date.min
        max_date = end_date or date.max
        partitions = [
            day for day in self.table.groups() if str(min_date) <= day <= str(max_date)
        ]
        conditions = {
            "today": offset == 0,
            "day_before": offset == 1,
            "window": offset < window_days,
        }
        bitmap_aggs = {
            name: bit_or(when(condition, col(audience)))
            for name, condition in conditions.items()
        }
        bitmaps = {
            "dau": "today",
            "retained": expr("today & day_before"),
            "wau": "window",
        }
        user_counts = {
            name: zeroifnull(F.sum(bit_count(bitmap)))
            for name, bitmap in bitmaps.items()
        }
        counts_df = (
            self.table.read(partitions if start_date or end_date else None)
            .select(utc_date("ts").alias("day"), "word", audience)
            .repartition("word")
            .withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
            .groupBy("word", date_add("day", offset).alias("event_date"))
            .agg(*alias_columns(bitmap_aggs))
            .groupBy("event_date")
            .agg(*alias_columns(user_counts))
            .where(col("dau") > 0)
        )
        return (
            counts_df.where(col("event_date") >= start_date)
            if start_date
            else counts_df
        )

    def _united(self, words_df: DataFrame) -> DataFrame:
        bitmap_aggs = [bit_or(name).alias(name) for name in self._audiences]
        return words_df.groupBy(*words_df.drop(*self._audiences).columns).agg(
            *bitmap_aggs
        )


def _with_period_and_range(words_df: DataFrame) -> DataFrame:
    range_id = pmod(shiftright("word", _RUN_BITS), lit(RANGES))
    return words_df.withColumns({"period": unix_seconds("ts"), "range": range_id})


def _is_in(column: str, values: Iterable[int]) -> Column:
    # Passing Spark one SQL string is much faster than passing thousands of literals.
    in_list = ", ".join(f"{value}L" for value in values)
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)
