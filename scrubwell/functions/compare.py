"""Comparison keys and equality semantics for values and rows.

A comparison maps a string to its comparison key. Operators accept one as ``compare`` and apply
it to keys only, so their output preserves the original values. Three are available:

* ``fold`` (the default) is case- and accent-insensitive and returns plain strings, which Spark
  can hash and sort efficiently;
* ``exact`` compares bytes;
* ``collated(name)`` uses a Spark collation such as ``UNICODE_CI_AI``, which also
  equates ``ß`` with ``ss`` but is several times slower.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from scrubwell.functions.text import fold

Comparison = Callable[[Column], Column]

# Types whose cast to string is one-to-one and, like folded text, has no uppercase letters.
_JOINABLE_TYPES = (StringType, IntegralType, DateType, BooleanType)


def exact(text: Column) -> Column:
    """Compare text byte for byte."""
    return text


def collated(collation: str) -> Comparison:
    """Return a comparison that uses the given Spark collation."""
    return lambda text: collate(text, collation)


# Unicode sort order: whitespace, punctuation, digits, letters. Case- and accent-insensitive.
dictionary_order = collated("UNICODE_CI_AI")


def is_empty(text: Column, compare: Comparison = fold) -> Column:
    """Check whether ``text`` is ``''`` or, under a collation, has only ignorable characters."""
    return text == "" if compare is fold else compare(text) == ""


def is_string_column(df: DataFrame, column: str) -> bool:
    """Check whether ``column`` has a string type."""
    return isinstance(df.schema[column].dataType, StringType)


def sortable_columns(df: DataFrame) -> list[str]:
    """Return the columns Spark can sort and hash, i.e. those containing no maps or variants."""
    return [field.name for field in df.schema if _is_sortable(field.dataType)]


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def value_key(df: DataFrame, column: str, compare: Comparison = fold) -> Column:
    """Return the comparison key for a single column. Nulls are preserved."""
    return compare(col(column)) if is_string_column(df, column) else col(column)


def row_key(
    df: DataFrame, columns: Sequence[str], compare: Comparison = fold
) -> Column:
    """Build a non-null composite key that matches if and only if rows are equal on ``columns``.

    The comparison is null-safe: null equals null but not ``''``.
    """
    keys = [value_key(df, column, compare) for column in columns]
    if compare is fold and all(
        isinstance(df.schema[c].dataType, _JOINABLE_TYPES) for c in columns
    ):
        # A single string sorts and hashes much faster than a struct. The key parts never contain
        # uppercase letters, so those can serve as the delimiter and null marker without escaping.
        return concat_ws("X", *[coalesce(key.cast("string"), lit("N")) for key in keys])
    return struct(*[key.alias(f"key_{position}") for position, key in enumerate(keys)])


def is_hash_compatible(df: DataFrame, column: str) -> bool:
    """Check whether equal ``column`` values have equal ``xxhash64``, which ignores collations."""
    return " collate " not in df.schema[column].dataType.simpleString()


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return all_of([isnotnull(name) for name in columns])


def stable_hash(values: Sequence[Column], seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(
        lit(seed), *[part for value in values for part in (value.isNull(), value)]
    )


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions) if conditions else lit(True)
