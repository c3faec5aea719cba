"""Exact incremental aggregates per period over a stream, including distinct user counts.

Distinct counts are not additive across batches without tracking which users were already counted.
A membership index tracks them instead of the streaming state store, so the query is stateless and
accepts arbitrarily late rows. Results are independent of batch order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, col, zeroifnull
from pyspark.sql.types import StructType

from kpiwatch.functions.columns import alias_columns, union_all
from kpiwatch.runtime import (
    broadcast_if_small,
    materialize,
    staged,
    num_partitions_for_rows,
    transient_tables,
)
from kpiwatch.sinks.snapshots import SnapshotTable
from kpiwatch.streaming.members import (
    MembershipIndex,
    user_bitmap_where,
    user_word_index,
)


class RunningAggregates:
    """Incrementally updates ``table`` from rows with its keys (including ``ts``) and a user id.

    Args:
        index_folder: Location of the membership index of users already counted.
        counts: Additive aggregate expressions.
        audiences: The row filter for each distinct user count.
        arrival: The table key that holds the arrival time. If set, a user is counted only under
            their earliest arrival in the period, even if a later one was processed first.
    """

    def __init__(
        self,
        table: SnapshotTable,
        index_folder: str,
        counts: Mapping[str, Column],
        audiences: Mapping[str, Column],
        arrival: str | None = None,
    ) -> None:
        self.table = table
        self.counts = counts
        self.audiences = audiences
        self.arrival = arrival
        key_schema = StructType(
            [f for f in StructType.fromDDL(table.schema) if f.name in table.keys]
        )
        self.members = MembershipIndex(
            table.spark, index_folder, key_schema, list(audiences)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the aggregates, skipping it if it was already committed.

        Aggregates are written before the index, so a retried batch can still identify new users.
        """
        if batch_id <= self.members.table.snapshot().last_batch:
            return
        spark = self.table.spark
        with transient_tables(spark), staged(self._words(batch_df), spark) as words_df:
            scope, partitions = self.members.reach_of(words_df, self.table.partition)
            if partitions and batch_id > self.table.snapshot().last_batch:
                dfs = [
                    self.table.read(partitions),
                    self._gains(words_df, self.members.read(scope)),
                ]
                self.table.replace(partitions, self._totals(union_all(dfs)), batch_id)
            self.members.add(words_df, scope, batch_id)

    def preview(self, batch_df: DataFrame) -> DataFrame:
        """Return the aggregates and deltas that adding ``batch_df`` would produce for its keys.

        Delta columns are named ``<aggregate>_gain``. Users already counted do not increase a
        distinct count. Neither the table nor the membership index is modified.
        """
        words_df = materialize(self._words(batch_df))
        keys = list(self.table.keys)
        scope, partitions = self.members.reach_of(words_df, self.table.partition)
        delta_cols = {name: f"{name}_gain" for name in (*self.audiences, *self.counts)}
        deltas_df = self._totals(
            self._gains(words_df, self.members.read(scope))
        ).withColumnsRenamed(delta_cols)
        totals = {
            name: zeroifnull(name) + col(delta_col)
            for name, delta_col in delta_cols.items()
        }
        return deltas_df.join(self.table.read(partitions), keys, "left").withColumns(
            totals
        )

    def _words(self, df: DataFrame) -> DataFrame:
        bitmaps = {
            name: user_bitmap_where(condition)
            for name, condition in self.audiences.items()
        }
        by_word = df.groupBy(*self.table.keys, user_word_index().alias("word"))
        return by_word.agg(*alias_columns({**self.counts, **bitmaps}))

    def _totals(self, partials_df: DataFrame) -> DataFrame:
        totals = {
            name: zeroifnull(F.sum(name)) for name in (*self.audiences, *self.counts)
        }
        return partials_df.groupBy(*self.table.keys).agg(*alias_columns(totals))

    def _gains(self, words_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the batch's additive counts and distinct count deltas per key and bitmap word.

        A new period with a single arrival has no previously counted users, so its words need no
        shuffle. The remaining words are compared only with the matching words in the index.
        """
        keys = self.table.keys
        period_keys = [key for key in keys if key != self.arrival]
        keys_df = union_all(
            df.select(*keys).distinct() for df in (words_df, existing_df)
        )
        repeated_periods_df = (
            keys_df.groupBy(*period_keys).count().where("count > 1").drop("count")
        )
        repeated_periods_df = broadcast_if_small(repeated_periods_df)
        new_df, overlap_df = (
            words_df.join(repeated_periods_df, period_keys, how)
            for how in ("left_anti", "left_semi")
        )
        user_counts = {
            name: bit_count(zeroifnull(name)).cast("long") for name in self.audiences
        }
        deltas_df = new_df.select(*keys, *self.counts, *alias_columns(user_counts))
        if not (overlap_count := overlap_df.count()):
            return deltas_df
        word_keys = [*period_keys, "word"]
        num_partitions = num_partitions_for_rows(self.table.spark, overlap_count)
        matched_df = existing_df.join(overlap_df, word_keys, "left_semi")
        return deltas_df.unionByName(
            self._compared(overlap_df, matched_df, word_keys, num_partitions)
        )

    def _compared(
        self,
        words_df: DataFrame,
        existing_df: DataFrame,
        word_keys: list[str],
        num_partitions: int,
    ) -> DataFrame:
        """Return deltas for words whose users may be in ``existing_df`` or in several arrivals."""
        prev_cols = {name: f"{name}_before" for name in self.audiences}
        combined_df = union_all(
            [
                words_df,
                existing_df.withColumns(
                    {prev: col(name) for name, prev in prev_cols.items()}
                ),
            ]
        )
        aggs = {name: bit_or(name) for name in (*prev_cols, *prev_cols.values())}
        aggs |= {name: F.sum(name) for name in self.counts}

        def count_first_seen_users(bitmap_col: str) -> Column:
            members = zeroifnull(bitmap_col)
            if self.arrival:
                arrival_window = Window.partitionBy(*word_keys).orderBy(self.arrival)
                prior_members = bit_or(bitmap_col).over(
                    arrival_window.rowsBetween(Window.unboundedPreceding, -1)
                )
                members = members.bitwiseAND(bitwise_not(zeroifnull(prior_members)))
            return bit_count(members).cast("long")

        deltas = {
            name: count_first_seen_users(name) - count_first_seen_users(prev)
            for name, prev in prev_cols.items()
        }
        by_word = combined_df.repartition(num_partitions, *word_keys).groupBy(
            *self.table.keys, "word"
        )
        return by_word.agg(*alias_columns(aggs)).select(
            *self.table.keys, *self.counts, *alias_columns(deltas)
        )
