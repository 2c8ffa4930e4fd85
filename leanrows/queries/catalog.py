"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leanrows.queries import (
    csv_files,
    estimates,
    generation,
    narrowing,
    rows,
    run_log,
    runs,
    storage,
    streams,
    summaries,
    updates,
    user_rules,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(runs, generation, rows, summaries, windows, user_rules),
    *(narrowing, csv_files, storage, updates, streams, run_log, estimates),
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
