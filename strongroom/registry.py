"""Query registry. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that contain a ``queries`` module.
PACKAGES = (
    "plans",
    "ingest",
    "vault",
    "marts",
    "history",
    "quality",
    "networks",
    "estimates",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"strongroom.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return DuckDB SQL that produces the same rows, or None if the query has no SQL equivalent."""
    module_name = query.__module__.removesuffix("queries") + "sql"
    if not find_spec(module_name):
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
