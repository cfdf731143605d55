"""Discover query functions and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public ``(spark, tables, ...)`` functions in this package's public modules."""
    queries_by_name = {}
    for module in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            is_public = "._" not in f"{function.__module__}.{name}"
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "tables"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
