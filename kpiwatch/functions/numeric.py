"""Ratios, rounding and bounds checks. Undefined results are null, never NaN or an error."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from kpiwatch.functions.columns import ColumnOrName, as_column

# Allow for floating-point error, which would otherwise trigger alerts on a constant series.
TOLERANCE = 1e-9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, since Spark would sort them as extreme values."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, map(as_column, columns))


def round_hundredths(value: Column) -> Column:
    """Round to two decimals using half-even rounding on the scaled double.

    1/8 gives 0.12 and 23/40 gives 0.57, where Spark's ``round`` and ``bround`` give 0.13 and 0.58.
    Adding zero normalizes -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def change_pct(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous``, rounded to two decimals."""
    return round_hundredths(
        try_divide(as_column(value) - as_column(previous), previous) * 100
    )


def deviation(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change from ``previous`` as an unrounded fraction."""
    return try_divide(value, previous) - 1


def outside(value: Column, low: Column, high: Column) -> Column:
    """Return whether ``value`` is strictly out of bounds, treating null comparisons as false."""
    return coalesce((value < low - TOLERANCE) | (value > high + TOLERANCE), lit(False))
