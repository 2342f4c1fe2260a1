"""Discovery of built-in queries. Each takes a SparkSession and a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lossbook import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every incident ``queries`` module, keyed by name."""
    return {
        name: query
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, query in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(query)
        and query.__module__ == module.name
        and name[0] != "_"
    }
