"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowsmith.queries import (
    cleaning,
    estimates,
    evaluation,
    features,
    profiling,
    streams,
    training,
    transfer,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    transfer,
    cleaning,
    features,
    profiling,
    estimates,
    validation,
    training,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Map each query's name to its function."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise ``LookupError`` listing the available queries."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(f"there is no query {name}; choose from {', '.join(queries)}")
    return queries[name]
