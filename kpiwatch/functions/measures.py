"""Canonical KPI definitions, expressed as aggregations over log rows.

Daily views and likes count every row. The 15-minute metrics exclude rows with a null ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from kpiwatch.domain import ANDROID, IOS, LIKE, VIEW
from kpiwatch.functions.numeric import round_hundredths


def count_distinct_users() -> Column:
    """Return the exact count of distinct users.

    Spark partially aggregates within each task and then shuffles by group and user, so neither a
    large group nor a highly active user causes skew.
    """
    return count_distinct("user_id")


def count_user_actions(condition: Column | None = None) -> Column:
    """Count rows with a non-null ``user_id`` that satisfy ``condition``, if given."""
    return count("user_id" if condition is None else when(condition, col("user_id")))


def reaction_counts() -> dict[str, Column]:
    """Count likes and views, including anonymous ones."""
    return {
        "likes": count_if(col("action") == LIKE),
        "views": count_if(col("action") == VIEW),
    }


def action_counts() -> dict[str, Column]:
    """Count views and likes with a non-null ``user_id``."""
    return {
        "views": count_user_actions(col("action") == VIEW),
        "likes": count_user_actions(col("action") == LIKE),
    }


def os_counts(prefix: str) -> dict[str, Column]:
    """Count rows with a non-null ``user_id`` per operating system."""
    return {
        f"{prefix}_ios": count_user_actions(col("os") == IOS),
        f"{prefix}_android": count_user_actions(col("os") == ANDROID),
    }


def bucket_counts() -> dict[str, Column]:
    """Return the 15-minute metrics that are additive across subsets of a log."""
    return action_counts() | os_counts("actions")


def click_through_rate() -> Column:
    """Divide the aggregated ``likes`` column by ``views`` and round to two decimals."""
    return round_hundredths(try_divide("likes", "views"))
