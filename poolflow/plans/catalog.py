"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolflow.plans import (
    backfills,
    features,
    models,
    pools,
    routes,
    stablecoins,
    streams,
    swap_logs,
    warehouse,
)

QUERY_MODULES = (
    swap_logs,
    warehouse,
    backfills,
    pools,
    features,
    stablecoins,
    routes,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
