"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    analyst,
    dashboard,
    feed,
    history,
    ingest,
    lake,
    live,
    models,
    quality,
    risk,
    sketches,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    topic,
    ingest,
    live,
    lake,
    dashboard,
    history,
    quality,
    risk,
    sketches,
    models,
    analyst,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
