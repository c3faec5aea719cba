"""A log-structured table that lets a stream append without rewriting existing rows each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kpiwatch.functions.columns import as_map
from kpiwatch.sinks.snapshots import Snapshot, SnapshotTable

# Every 4th append to a group compacts the last 4 appends, every 16th the last 16, and so on.
_MERGE_PERIODS = (1, 4, 16, 64)
_FULL_MERGE_PERIOD = 256
MAX_LAYERS = 3 * len(_MERGE_PERIODS) + 1


def select_layers_to_compact(layers: Sequence[int], added: int) -> list[int]:
    """Return which of a group's ``layers`` to compact into the new layer numbered ``added``."""
    if added % _FULL_MERGE_PERIOD == 0:
        return list(layers)
    period = max(period for period in _MERGE_PERIODS if added % period == 0)
    return [layer for layer in layers if layer > added - period]


class LayeredTable:
    """A table partitioned into groups, such as days or shards, each stored as layers.

    An append atomically adds one layer to each affected group and leaves the others untouched.
    Earlier layers are periodically compacted into the new one, so no group exceeds ``MAX_LAYERS``.

    Args:
        group_expr: A low-cardinality expression that assigns rows to groups.
        sort_cols: Columns to sort each file by, so that filters on them benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_expr: Column,
        sort_cols: tuple[str, ...],
    ) -> None:
        self._group = group_expr.cast("string")
        self._layers = SnapshotTable(
            spark,
            path,
            f"{schema}, layer string",
            sort_cols,
            col("layer"),
            sorted_files=True,
        )

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        return self._layers.snapshot()

    def superseded(self) -> list[str]:
        """See ``SnapshotTable.superseded``."""
        return self._layers.superseded()

    def groups(self) -> dict[str, list[int]]:
        """Return the layer numbers of each group."""
        layers_by_group = {}
        for partition in self._layers.partitions():
            group, _, layer = partition.rpartition("_")
            layers_by_group.setdefault(group, []).append(int(layer))
        return layers_by_group

    def read(self, groups: Sequence[str] | None = None) -> DataFrame:
        """Read the given groups (all by default) without listing the files of other groups."""
        layers_by_group = self.groups()
        selected_groups = (
            layers_by_group if groups is None else layers_by_group.keys() & groups
        )
        partitions = [
            f"{group}_{layer}"
            for group in selected_groups
            for layer in layers_by_group[group]
        ]
        return self._layers.read(partitions).drop("layer")

    def add(
        self,
        df: DataFrame,
        groups: Sequence[str],
        batch_id: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` unless ``batch_id`` was already applied. All rows must be in ``groups``.

        ``compact_fn`` may reduce the rows of layers being compacted. ``df`` is counted first to
        size the sort tasks, so it should be cheap to recompute.
        """
        if not groups or (
            batch_id is not None and batch_id <= self.snapshot().last_batch
        ):
            return
        layers_by_group = self.groups()
        new_layers = {}
        to_compact = []
        for group in groups:
            layers = layers_by_group.get(group, [])
            next_layer = max(layers, default=0) + 1
            new_layers[group] = lit(f"{group}_{next_layer}")
            to_compact += [
                f"{group}_{layer}"
                for layer in select_layers_to_compact(layers, next_layer)
            ]
        row_count = df.count()
        if to_compact:
            existing_df = self._layers.read(to_compact).drop("layer")
            row_count += existing_df.count()
            df = compact_fn(existing_df.unionByName(df.select(*existing_df.columns)))
        layered_df = df.withColumn("layer", as_map(new_layers)[self._group])
        self._layers.replace(to_compact, layered_df, batch_id, row_count)
