"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

Queries only select inputs and parameters; the logic lives in `operators`, `models` and `plans`.
Where a query can be expressed in plain SQL, an adjacent `<NAME>_SQL` constant holds a DuckDB
reference implementation, which is not designed to scale. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__):
        queries |= get_module_queries(
            importlib.import_module(f"{__name__}.{module.name}")
        )
    return queries
