"""Number formatting for reports and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit

from kpiwatch.functions.columns import ColumnOrName, as_column

UNDEFINED = "n/a"


def two_decimals(value: ColumnOrName) -> Column:
    """Format a number with two decimals (``1234.50``), or as ``n/a`` if null."""
    return _format_value(value, "0.00")


def format_signed_percent(percent: ColumnOrName) -> Column:
    """Format a percentage with its sign (``+12.50%``, ``-3.00%``), or as ``n/a`` if null."""
    return _format_value(percent, "+0.00'%';-0.00'%'")


def _format_value(value: ColumnOrName, pattern: str) -> Column:
    formatted = call_function("format_number", as_column(value), lit(pattern))
    return coalesce(formatted, lit(UNDEFINED))
