"""Discovery of the named queries that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = "coverage estimates identity incremental models plans quality reports sources streaming".split()


def discover_queries(packages: Sequence[str] = QUERY_PACKAGES) -> dict[str, Query]:
    """Return the public functions in ``packages`` that require exactly ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(f"apolaris.{package}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"apolaris.{package}").__path__
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]
