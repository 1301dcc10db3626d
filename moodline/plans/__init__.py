"""Predefined queries over a directory of input tables. Each query is a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds the DuckDB reference SQL that the tests compare the matching Spark queries against.
Queries that write tables or run streams do so in a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_GROUPS = (
    "topics",
    "scoring",
    "series",
    "dashboard",
    "live",
    "trends",
    "audits",
    "estimates",
    "networks",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the ``QUERY_GROUPS`` modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{group}") for group in QUERY_GROUPS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
