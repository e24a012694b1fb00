"""Predefined jobs and reports that run on a folder of fleet tables.

Each query is a function ``(spark, folder) -> DataFrame``. Queries that write tables also accept
an output folder, ``out``, which defaults to a new folder under ``spark.checkpoint.dir``.

Most queries have a matching ``<NAME>_SQL`` constant: an independent DuckDB SQL implementation
that the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= discover_queries(importlib.import_module(module_info.name))
    return queries


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
