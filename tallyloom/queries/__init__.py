"""Predefined queries on the tables in a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Side outputs, such as quarantined records, are written to a new directory under ``spark.checkpoint.dir``; run the
corresponding job to choose the output path. Each ``*_sql`` module holds the equivalent DuckDB SQL, which the tests
use as the reference implementation.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from tallyloom.queries import books, ratings, screen_time, sensors, surveys, text


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


def get_queries() -> dict[str, Callable]:
    """Return all queries, keyed by name."""
    modules = text, surveys, screen_time, sensors, books, ratings
    return {
        name: function
        for module in modules
        for name, function in get_public_functions(module).items()
    }
