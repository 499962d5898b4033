"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scrubwell.queries import (
    analysis,
    audits,
    cleaning,
    companies,
    duplicates,
    fills,
    inspection,
    loading,
    models,
    profiles,
    standardizing,
    streams,
    tables,
)

_MODULES = (
    cleaning,
    loading,
    tables,
    inspection,
    profiles,
    duplicates,
    standardizing,
    fills,
    companies,
    audits,
    analysis,
    models,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A predefined query and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for every public function in the query modules, keyed by name."""
    return {
        name: Query(
            function, inspect.getdoc(function), vars(module).get(f"{name.upper()}_SQL")
        )
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
