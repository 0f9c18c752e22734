"""Catalog for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    articles,
    cleaning,
    followers,
    influence,
    learning,
    log_jobs,
    streams,
    structure,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cleaning,
    articles,
    log_jobs,
    followers,
    influence,
    structure,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name and ordered by module."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
