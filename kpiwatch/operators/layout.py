"""Ordered and group-level computations on series of any length.

A window partitioned by series processes each series in one task. That is the fastest plan for
typical series: after one shuffle every further step is local. It causes skew when one series holds
a large share of the table. Operators are therefore built from a few primitives, which
``SingleTaskLayout`` runs as window functions and ``MultiTaskLayout`` runs in blocks across the
cluster, with the same results. ``apply_by_series_length`` routes each series to the appropriate
layout, and sizes the partition count for the short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from kpiwatch.functions.columns import ColumnOrName, alias_columns
from kpiwatch.runtime import (
    broadcast_if_small,
    materialize,
    num_partitions_for_rows,
    transient_tables,
)

TASK_ROWS_SETTING = "spark.kpiwatch.maxRowsPerSeriesTask"
DEFAULT_TASK_ROWS = 1_000_000

# Expected sample size when estimating the length of a series at the per-task row limit.
_SAMPLES_AT_LIMIT = 1000
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000

Columns = Mapping[str, Column]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class _BaseLayout:
    keys: tuple[str, ...] = ("metric",)

    def within(self, *columns: str) -> Self:
        """Return a copy of this layout with ``columns`` appended to the grouping keys."""
        return replace(self, keys=(*self.keys, *columns))


@dataclass(frozen=True)
class SingleTaskLayout(_BaseLayout):
    """Layout that processes each group of ``keys`` in one task. Use for groups of bounded size.

    ``tasks`` sets the number of partitions. If it is None, Spark chooses the number.
    """

    tasks: int | None = None

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``keys``, so that later operations on subgroups share one shuffle."""
        if self.tasks is None:
            return df.repartition(*self.keys)
        return df.repartition(self.tasks, *self.keys)

    def without_copies(self, df: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Deduplicate each group on the ``identity`` columns. Later steps reuse the sort."""
        window = Window.partitionBy(*self.keys).orderBy(*identity)
        is_first = row_number().over(window) == rank().over(window)
        return df.withColumn("_first", is_first).where("_first").drop("_first")

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        sums: Columns,
        minima: Columns | None = None,
    ) -> DataFrame:
        """Add cumulative sums and minima over each group, including the current row."""
        window = _cumulative_window(self.keys, order_by)
        return df.withColumns(
            {name: F.sum(value).over(window) for name, value in sums.items()}
            | {
                name: F.min(value).over(window)
                for name, value in (minima or {}).items()
            }
        )

    def trailing(
        self, df: DataFrame, lookback_rows: int, step: WindowStep
    ) -> DataFrame:
        """Add a 1-based row number ``position`` ordered by ``ts``, then apply ``step``.

        ``step`` receives the DataFrame and a time-ordered window. It may read up to
        ``lookback_rows`` preceding rows.
        """
        window = Window.partitionBy(*self.keys).orderBy("ts")
        return step(df.withColumn("position", row_number().over(window)), window)

    def totals(self, df: DataFrame, aggregates: Columns) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def quantiles(
        self, df: DataFrame, column: str, probabilities: Mapping[str, float]
    ) -> DataFrame:
        """Add exact, linearly interpolated quantiles of ``column`` over each group."""
        quantiles_df = self.totals(
            df, {"_found": percentile(column, list(probabilities.values()))}
        )
        quantile_cols = {
            name: col("_found")[index] for index, name in enumerate(probabilities)
        }
        return quantiles_df.withColumns(quantile_cols).drop("_found")


class MultiTaskLayout(_BaseLayout):
    """Layout that distributes each group of ``keys`` across many tasks. Keys must not be null.

    The methods have the same semantics as in ``SingleTaskLayout``. Only the ordered operations
    materialize the input rows. Totals and quantiles scan them and join a small summary back.
    """

    def gather(self, df: DataFrame) -> DataFrame:
        """Return the input unchanged, leaving groups distributed across partitions."""
        return df

    def without_copies(self, df: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Deduplicate each group on ``identity``, with a map-side pass before the shuffle."""
        return df.dropDuplicates([*self.keys, *identity])

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        sums: Columns,
        minima: Columns | None = None,
    ) -> DataFrame:
        """Accumulate within each range partition, then merge in earlier partitions' aggregates."""
        minima = minima or {}
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(minima, F.min)
        block_keys = (*self.keys, "_block")
        # Range bounds differ between evaluations, so materialize the blocks before reusing them.
        partitioned = df.repartitionByRange(*self.keys, *order_by).withColumns(
            {**sums, **minima}
        )
        blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))

        preceding_window = _cumulative_window(self.keys, ["_block"], last=-1)
        prefix_aggs = (
            blocks.groupBy(*block_keys)
            .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
            .select(
                *block_keys,
                *[
                    f(name).over(preceding_window).alias(f"_{name}")
                    for name, f in agg_funcs.items()
                ],
            )
        )
        block_window = _cumulative_window(block_keys, order_by)
        results = {
            name: F.sum(name).over(block_window) + zeroifnull(f"_{name}")
            for name in sums
        }
        results |= {
            name: least(F.min(name).over(block_window), f"_{name}") for name in minima
        }
        joined = blocks.join(broadcast_if_small(prefix_aggs), list(block_keys))
        return joined.select(*df.columns, *alias_columns(results))

    def trailing(
        self, df: DataFrame, lookback_rows: int, step: WindowStep
    ) -> DataFrame:
        """Apply ``step`` to chunks that each overlap the previous one by ``lookback_rows`` rows."""
        chunk_size = max(get_max_task_rows(df.sparkSession), lookback_rows)
        primary_chunk = floor(col("position") / chunk_size)
        last_chunk = floor((col("position") + lookback_rows) / chunk_size)
        window = Window.partitionBy(*self.keys, "_chunk").orderBy("ts")
        with transient_tables(df.sparkSession) as persist_result:
            numbered = self.running(df, ["ts"], {"position": lit(1)})
            chunks = numbered.withColumn(
                "_chunk", explode(sequence(primary_chunk, last_chunk))
            )
            return persist_result(
                step(chunks, window)
                .where(col("_chunk") == primary_chunk)
                .drop("_chunk")
            )

    def totals(self, df: DataFrame, aggregates: Columns) -> DataFrame:
        """Compute group-level aggregates using partial aggregation, and join them back."""
        return self._attach(df, df.groupBy(*self.keys).agg(*alias_columns(aggregates)))

    def quantiles(
        self, df: DataFrame, column: str, probabilities: Mapping[str, float]
    ) -> DataFrame:
        """Add exact quantiles by bracketing each with a sketch and ranking only the values inside."""
        value = col(column)
        margin = 3 / _SKETCH_ACCURACY
        raw_bounds = [
            p + offset for p in probabilities.values() for offset in (-margin, margin)
        ]
        bounds = [min(max(bound, 0.0), 1.0) for bound in raw_bounds]
        estimates = percentile_approx(value, bounds, _SKETCH_ACCURACY)
        sketch_aggs = {"size": count("*"), "edges": estimates}
        non_null_df = self.totals(
            df.select(*self.keys, column).dropna(subset=column), sketch_aggs
        )
        # Clamp values outside the brackets to a bracket edge, which preserves the ranks inside.
        brackets = [
            (col("edges")[n], col("edges")[n + 1]) for n in range(0, len(bounds), 2)
        ]
        candidates = [when(value >= low, least(value, high)) for low, high in brackets]
        clamped = when(
            col("size") > _SKETCH_ACCURACY, greatest(array_min("edges"), *candidates)
        )
        value_counts = non_null_df.groupBy(
            *self.keys, "size", clamped.otherwise(value).alias(column)
        ).count()

        def value_at(index: Column) -> Column:
            return F.min(when(col("reached") > index, col(column)))

        def interpolate_quantile(probability: float) -> Column:
            index = (col("size") - 1) * probability
            lower = value_at(floor(index))
            upper = value_at(ceil(index))
            return lower + (upper - lower) * F.max(index - floor(index))

        quantile_aggs = {
            name: interpolate_quantile(p) for name, p in probabilities.items()
        }
        ranked = self.running(value_counts, [column], {"reached": col("count")})
        return self._attach(
            df, ranked.groupBy(*self.keys).agg(*alias_columns(quantile_aggs))
        )

    def _attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(summary), list(self.keys), "left")


Layout = SingleTaskLayout | MultiTaskLayout
PER_METRIC = SingleTaskLayout()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a series is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def apply_by_series_length(
    df: DataFrame,
    operator: Callable[..., DataFrame],
    keys: tuple[str, ...] = ("metric",),
) -> DataFrame:
    """Run ``operator(df, layout=...)`` on all series, choosing each one's layout by its length.

    A short series is shuffled once. One that exceeds the per-task row limit, counting duplicates,
    is split. Lengths are estimated first, in a pass that reads only the keys; the estimate
    chooses between the two plans and sets the number of tasks. Every row is processed either way.
    """
    lengths = _estimate_series_lengths(df, keys)
    length = col("length")
    is_long = length > get_max_task_rows(df.sparkSession)
    any_long, short_row_count = lengths.agg(
        bool_or(is_long), F.sum(when(~is_long, length))
    ).first()
    single_task = SingleTaskLayout(
        keys, num_partitions_for_rows(df.sparkSession, short_row_count or 0)
    )
    if not any_long:
        return operator(single_task.gather(df), layout=single_task)
    long_keys = broadcast_if_small(lengths.where(is_long).select(*keys))
    short_df, long_df = (
        df.join(long_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    short_result = operator(single_task.gather(short_df), layout=single_task)
    return short_result.unionByName(operator(long_df, layout=MultiTaskLayout(keys)))


def each_series(
    df: DataFrame,
    operator: Callable[..., DataFrame],
    keys: tuple[str, ...] = ("metric",),
    identity: Sequence[str] = ("ts",),
) -> DataFrame:
    """Like ``apply_by_series_length``, but first deduplicate each series on ``identity``."""

    def deduplicate_and_apply(subset_df: DataFrame, layout: Layout) -> DataFrame:
        deduplicated = layout.without_copies(subset_df, identity)
        if isinstance(layout, SingleTaskLayout):
            return operator(deduplicated, layout=layout)
        # After deduplication, a long series may fit in a single task.
        return apply_by_series_length(materialize(deduplicated), operator, keys)

    return apply_by_series_length(df, deduplicate_and_apply, keys)


def _estimate_series_lengths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample_rate = min(1.0, _SAMPLES_AT_LIMIT / get_max_task_rows(df.sparkSession))
    sample_df = df.select(*keys).sample(sample_rate, seed=0)
    return sample_df.groupBy(*keys).agg((count("*") / sample_rate).alias("length"))


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )
