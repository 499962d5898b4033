"""Exact data profiling: distinct values, formats, nulls and spelling variants.

Each profile scans the table once, regardless of the number of columns. Raw values are counted
first, so that normalization and pattern matching run once per distinct value, not once per row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from scrubwell.functions.compare import Comparison, is_string_column, value_key
from scrubwell.functions.text import core, fold, shape
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.sources.scratch import materialize


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and exact ``value``."""
    return (
        stack_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], compare: Comparison = fold
) -> DataFrame:
    """Return each column's distinct values, including null and ``''``.

    Values that are equal under ``compare`` use their minimum spelling as the ``label``.
    """
    counts = value_counts(df, columns)
    return (
        counts.groupBy(
            "column_name", value_key(counts, "value", compare).alias("_match")
        )
        .agg(F.min("value").alias("label"), F.sum("row_count").alias("row_count"))
        .drop("_match")
    )


def preview_change(
    df: DataFrame,
    column: str,
    transform: Callable[[Column], Column],
    output_col: str,
    compare: Comparison = fold,
) -> DataFrame:
    """Return each distinct value of ``column`` with the result of applying ``transform`` to it."""
    label = col("label")
    values = distinct_values(df, [column], compare)
    return values.select(label.alias(column), transform(label).alias(output_col))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row per column with its named aggregates, even if the table is empty."""
    structs = [
        struct(lit(name).alias("column_name"), *build_metrics(name)) for name in columns
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the null, empty and space-only values in each column."""

    def build_metrics(name: str) -> list[Column]:
        text = col(name) if is_string_column(df, name) else lit(None).cast("string")
        return [
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(text == "").alias("empty_count"),
            count_if((text != "") & (trim(text) == "")).alias("spaces_count"),
        ]

    return aggregate_per_column(df, columns or df.columns, build_metrics)


def shape_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns of string columns, each with a ``row_count`` and ``example``."""
    return (
        value_counts(df, columns)
        .groupBy("column_name", shape(col("value")).alias("shape"))
        .agg(F.sum("row_count").alias("row_count"), F.min("value").alias("example"))
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count; ties go to the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def top_two_values(counts: DataFrame) -> Lookup:
    """Reduce the ``count`` of each ``KEY`` and ``value`` to a lookup with one entry per key.

    An entry has the ``total`` and the two most frequent values as ``first`` and ``second``, each a
    struct of value and count. Only two rows per key and task are shuffled.
    """
    rank = row_number().over(Window.partitionBy(KEY).orderBy(desc("count"), "value"))
    value_and_count = struct("value", "count")
    top_values = (
        counts.withColumn("place", rank)
        .filter(col("place") <= 2)
        .groupBy(KEY)
        .agg(
            F.max(when(col("place") == 1, value_and_count)).alias("first"),
            F.max(when(col("place") == 2, value_and_count)).alias("second"),
        )
    )
    return Lookup(
        top_values.join(counts.groupBy(KEY).agg(F.sum("count").alias("total")), KEY)
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find spellings with the same letters and digits, and suggest each group's most frequent."""
    spellings = materialize(
        value_counts(df, columns).withColumn("core", core(col("value")))
    )
    variant_key = struct("column_name", "core")
    variant_groups = Lookup(
        spellings.filter(col("core") != "")
        .groupBy(variant_key.alias(KEY))
        .agg(
            most_frequent("value", "row_count").alias("suggested"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return variant_groups.attach(spellings, variant_key, "inner").select(
        "column_name", col("value").alias("spelling"), "row_count", "suggested"
    )
