"""Discover the queries in this package and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakewarden import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take exactly `(spark, data_dir)`, by name."""
    queries_by_name = {}
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_in_module and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name
