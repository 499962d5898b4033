"""Filtering, updating and deleting rows by condition. None of these operations shuffles."""

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, like, lit, when

from scrubwell.functions.compare import (
    Comparison,
    all_of,
    exact,
    is_string_column,
    value_key,
)
from scrubwell.functions.text import fold, is_missing
from scrubwell.operators.columns import require_columns


def is_one_of(
    df: DataFrame, column: str, values: Sequence[Any], compare: Comparison = fold
) -> Column:
    """Return whether ``column`` equals one of ``values``, or null where the column is null."""
    normalize = compare if is_string_column(df, column) else exact
    return value_key(df, column, compare).isin(
        [normalize(lit(value)) for value in values]
    )


def starts_with(column: str, prefix: str, compare: Comparison = fold) -> Column:
    """Return whether ``column`` starts with the literal ``prefix`` (no wildcards)."""
    return compare(col(column)).startswith(compare(lit(prefix)))


def all_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are null. Empty strings and NaN do not count as null."""
    if not columns:
        raise ValueError("name at least one column")
    return all_of([col(name).isNull() for name in columns])


def filter_equals(
    df: DataFrame, column: str, value: Any, compare: Comparison = fold
) -> DataFrame:
    """Return the rows where ``column`` equals ``value``."""
    return filter_in(df, column, [value], compare)


def filter_in(
    df: DataFrame, column: str, values: Sequence[Any], compare: Comparison = fold
) -> DataFrame:
    """Return the rows where ``column`` equals one of ``values``."""
    return df.filter(is_one_of(df, column, values, compare))


def filter_prefix(
    df: DataFrame, column: str, prefix: str, compare: Comparison = fold
) -> DataFrame:
    """Return the rows where ``column`` starts with ``prefix``."""
    return df.filter(starts_with(column, prefix, compare))


def filter_like(
    df: DataFrame, column: str, pattern: str, compare: Comparison = fold
) -> DataFrame:
    """Return the rows matching a ``LIKE`` pattern, compared with ``fold`` or ``exact``.

    The pattern's literal prefix is a separate predicate so it can be pushed down to the file scan.
    """
    literal_prefix = re.match(r"[^%_\\]*", pattern).group()
    matches = like(compare(col(column)), compare(lit(pattern)))
    return df.filter(starts_with(column, literal_prefix, compare) & matches)


def filter_null(df: DataFrame, column: str, negate: bool = False) -> DataFrame:
    """Return the rows where ``column`` is null, or not null if ``negate`` is set."""
    return df.filter(col(column).isNotNull() if negate else col(column).isNull())


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where a string column is null or empty."""
    return df.filter(is_missing(col(column)))


def filter_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all ``columns`` are null."""
    return df.filter(all_null(columns))


def update_where(
    df: DataFrame, column: str, value: Column, condition: Column | None = None
) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true, or in all rows if it is omitted."""
    require_columns(df, [column])
    if condition is not None:
        value = when(condition, value).otherwise(col(column))
    return df.withColumn(column, value.cast(df.schema[column].dataType))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def drop_all_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the rows where all ``columns`` are null."""
    return df.filter(~all_null(columns))
