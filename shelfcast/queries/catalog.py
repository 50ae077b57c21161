"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    boosted,
    diagnostics,
    features,
    forecasts,
    gaps,
    panel,
    steps,
    streams,
    updates,
)

MODULES = (
    panel,
    steps,
    features,
    gaps,
    diagnostics,
    forecasts,
    updates,
    streams,
    boosted,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
