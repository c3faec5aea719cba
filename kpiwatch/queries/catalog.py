"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kpiwatch.queries import (
    audience,
    delivery,
    diagnostics,
    learning,
    loading,
    monitor,
    reports,
    series,
    streams,
)

_MODULES = (
    reports,
    monitor,
    delivery,
    audience,
    series,
    diagnostics,
    learning,
    loading,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
