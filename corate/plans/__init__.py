"""Predefined queries over a directory of warehouse tables.

Each query takes a Spark session and the data directory, and returns a DataFrame. Queries that
write data accept an ``output`` directory, which defaults to scratch space. Where the results can
be expressed in SQL, a companion ``<module>_sql`` module provides DuckDB reference queries. The
tests compare the two implementations.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "similarity_jobs",
    "stages",
    "ingestion",
    "rankings",
    "overlaps",
    "measures",
    "publishing",
    "reports",
    "recommendations",
    "graphs",
    "approximations",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
