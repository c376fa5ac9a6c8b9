"""Registry of the named queries that the CLI can list and run, and their reference SQL."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("milepost.streaming", "milepost.plans", "milepost.research")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function of ``(spark, data_dir)`` as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The statements are stored in the ``sql`` directory next to the query's module. They ignore
    skew and cost to stay short, and the tests compare each Spark job against its statement.
    A ``{{other}}`` placeholder expands to the statement of that name as a subquery.
    """
    for package in ("milepost", *_PACKAGES):
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            sql = file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{get_reference_sql(match[1])})",
                sql,
            )
    return None
