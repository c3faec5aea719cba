"""Helpers for working with columns and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def as_map(columns: Mapping[object, ColumnOrName]) -> Column:
    """Build a map column with literal keys.

    Exploding the map turns columns into rows. Unlike ``unpivot``, this preserves the DataFrame's
    partitioning, so a downstream window or aggregation needs no extra shuffle.
    """
    entries = [
        expr for key, value in columns.items() for expr in (lit(key), as_column(value))
    ]
    return create_map(*entries)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
