"""Run NumPy code per group, for the few steps that need iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the grouping ``keys`` followed by its output columns.

    Each group is loaded into memory, so the caller must ensure that group sizes are bounded.
    """

    def apply_to_group(key, pdf):
        return pd.DataFrame({**dict(zip(keys, key)), **func(pdf)})

    fields = [df.schema[name] for name in keys] + StructType.fromDDL(schema).fields
    return df.groupBy(*keys).applyInPandas(apply_to_group, StructType(fields))
