"""Semi joins, anti joins, upserts and diffs between two tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, struct, when

from scrubwell.functions.compare import (
    Comparison,
    is_hash_compatible,
    all_not_null,
    row_key,
    stable_hash,
)
from scrubwell.functions.text import fold
from scrubwell.operators.lookup import KEY, Lookup, Touched


def _build_key_lookup(
    df: DataFrame, on: Sequence[str], compare: Comparison, condition: Column | None
) -> Lookup:
    filtered_df = df if condition is None else df.filter(condition)
    return Lookup(
        filtered_df.select(row_key(df, on, compare).alias(KEY)).distinct(),
        selective=True,
    )


def semi_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    compare: Comparison = fold,
) -> DataFrame:
    """Return the rows whose join key ``on`` appears in ``other``, without duplicating them.

    A key containing a null matches nothing, unless ``null_safe`` treats nulls as equal.
    """
    return prepare_semi_join(other, on, null_safe, compare)(df)


def prepare_semi_join(
    other: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    compare: Comparison = fold,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``semi_join`` transform, materializing the keys of ``other`` only once."""
    condition = None if null_safe else all_not_null(on)
    key_lookup = _build_key_lookup(other, on, compare, condition)
    return lambda df: key_lookup.matching(df, row_key(df, on, compare), condition)


def delete_matching(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    compare: Comparison = fold,
) -> DataFrame:
    """Return the rows that ``semi_join`` excludes (left anti join)."""
    condition = None if null_safe else all_not_null(on)
    return _build_key_lookup(other, on, compare, condition).not_matching(
        df, row_key(df, on, compare), condition
    )


def upsert(
    df: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    status_col: str,
    compare: Comparison = fold,
) -> DataFrame:
    """Update the rows that match ``changes``, and insert the changes that match no row.

    ``changes`` has one row per key and a subset of the columns of ``df``; its nulls also overwrite.
    ``status_col`` is set to "updated" or "inserted"; other rows keep their status, or get "kept"
    if ``df`` has no such column yet. Changes whose key contains a null are ignored.
    """
    key = row_key(df, on, compare)
    change_lookup = Lookup(
        changes.filter(all_not_null(on)).select(
            key.alias(KEY), struct("*").alias("_change")
        ),
        selective=True,
    )
    matched_keys = Lookup(
        change_lookup.matching(df.select(key.alias(KEY)), col(KEY)).distinct()
    )

    change = col("_change")
    new_values = {name: change[name] for name in changes.columns if name not in on}
    new_values[status_col] = lit("updated")
    target_df = (
        df if status_col in df.columns else df.withColumn(status_col, lit("kept"))
    )
    updated_df = change_lookup.attach(target_df, key).withColumns(
        {
            name: when(change.isNotNull(), value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )
    inserted_df = matched_keys.not_matching(change_lookup.entries, col(KEY)).select(
        "_change.*", lit("inserted").alias(status_col)
    )
    return updated_df.drop("_change").unionByName(inserted_df, allowMissingColumns=True)


def count_differences(
    first: DataFrame, second: DataFrame, first_count_col: str, second_count_col: str
) -> DataFrame:
    """Return each distinct row whose exact count differs between the tables, with both counts.

    An eager first pass shuffles only a 92-bit fingerprint of each row. Rows whose fingerprints
    cancel out between the tables are skipped, and the rest are counted by their full values.
    Both inputs must be deterministic, returning the same rows on every read.
    """
    combined = first.withColumn("_in_first", lit(True)).unionByName(
        second.withColumn("_in_first", lit(False))
    )
    in_first = col("_in_first")
    if all(is_hash_compatible(combined, name) for name in first.columns):
        values = [col(name) for name in first.columns]
        hashed = combined.withColumn("_hash", stable_hash(values))
        weight = shiftrightunsigned(stable_hash(values, seed=1), 36) + 1
        balance = F.sum(when(in_first, 1).otherwise(-1) * weight).alias("balance")
        mismatched_hashes = hashed.groupBy("_hash").agg(balance).filter("balance != 0")
        combined = Touched(mismatched_hashes, col("_hash")).inside(hashed)
    return (
        combined.groupBy(*first.columns)
        .agg(
            count_if(in_first).alias(first_count_col),
            count_if(~in_first).alias(second_count_col),
        )
        .filter(col(first_count_col) != col(second_count_col))
    )
