"""Predefined queries: each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that write data use a new warehouse under the cluster's shared directory. Where a query can be expressed in
plain SQL, the DuckDB equivalent is defined next to it as ``<QUERY>_SQL``, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    """A predefined query and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def catalogue() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
