"""Discover the queries that run on a dataset directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from memtide import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def dataset_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` functions in ``plans``, ``streaming`` and ``models``, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
