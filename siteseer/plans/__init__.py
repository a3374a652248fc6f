"""Predefined queries over a folder of input tables. Each is a function ``(spark, folder) -> DataFrame``.

Queries that wrap a job run it end to end and write its output to a new folder in the shared scratch directory. Where
a query can be expressed in SQL, ``sql/<query>.sql`` provides an independent reference implementation for DuckDB.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name. Every public function defined in this package's modules is a query."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statement(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_file = resources.files(__name__) / "sql" / f"{query_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
