"""Registry of built-in dataset queries: every ``NAME_query(spark, data_dir)`` function in the library."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplake import analytics, graph, models, plans, quality

Query = Callable[[SparkSession, str], DataFrame]

_SUFFIX = "_query"


def dataset_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in alphabetical order."""
    queries = {}
    for package in (plans, analytics, quality, graph, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removesuffix(_SUFFIX): query
                for name, query in members.items()
                if name.endswith(_SUFFIX)
            }
    return dict(sorted(queries.items()))
