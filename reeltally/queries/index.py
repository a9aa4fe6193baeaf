"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.queries import (
    channels,
    files,
    growth,
    loading,
    maintenance,
    models,
    quality,
    streams,
    tagging,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    files,
    loading,
    maintenance,
    quality,
    tagging,
    growth,
    channels,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
