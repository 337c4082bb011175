"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "crawl",
    "history",
    "store",
    "prices",
    "market",
    "supply",
    "subscribers",
    "vehicles",
    "valuation",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"{__package__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_statements() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has it, keyed by query name.

    Each statement is looked up by the uppercased query name in the matching ``_sql`` module.
    """
    statements = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in get_all_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
