"""Discover the named queries and look up their equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import (
    learning,
    maintenance,
    news,
    prices,
    research,
    stages,
    steps,
    strategies,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    maintenance,
    prices,
    news,
    strategies,
    research,
    learning,
    streams,
    steps,
)
_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )(\w+)(?:\((\w+)\))?")


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _sql_files() -> dict[str, str]:
    entries = resources.files("tickertone.plans").joinpath("sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has equivalent SQL. Queries based on trained models or estimates do not."""
    return name in _sql_files()


def equivalent_sql(name: str) -> str:
    """Build a single DuckDB statement over the raw tables that returns the same rows as the query.

    A SQL file can reference another by name, or as ``name(table)`` if the referenced file reads ``$source``.
    Dependencies are included as common table expressions (CTEs).
    """
    statements, ctes = _sql_files(), {}

    def register_cte(query_name: str, source: str | None = None) -> str:
        alias = f"{query_name}_{source}" if source else query_name
        if alias not in ctes:
            sql = statements[query_name].replace("$source", source or "")
            body = _TABLE_REFERENCE_PATTERN.sub(
                lambda m: register_cte(*m.groups()) if m[1] in statements else m[0], sql
            )
            ctes[alias] = f"{alias} AS (\n{body})"
        return alias

    register_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
