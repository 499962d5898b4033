"""Impute missing values in a string column from related rows, and preview the effect of a fill.

Null and empty values count as missing. Each group is aggregated to one fill value before the
join, which avoids a row-level self-join and keeps the cost linear regardless of group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from scrubwell.functions.compare import Comparison, is_hash_compatible, value_key
from scrubwell.functions.text import fold, is_missing
from scrubwell.operators.graph import connected_components
from scrubwell.operators.lookup import KEY, Lookup, Touched
from scrubwell.operators.profile import most_frequent
from scrubwell.session import run_concurrently
from scrubwell.sources.scratch import materialize


def _null_if_empty(column: str) -> Column:
    return nullif(col(column), lit(""))


def _with_key(df: DataFrame, by: str, compare: Comparison) -> DataFrame:
    return df.filter(col(by).isNotNull()).withColumn(KEY, value_key(df, by, compare))


class FillLookup:
    """Maps each non-null ``by`` key to its bytewise minimum non-missing ``column`` value."""

    def __init__(
        self, df: DataFrame, column: str, by: str, compare: Comparison = fold
    ) -> None:
        self._column = column
        self._by = by
        self._compare = compare
        non_missing_df = _with_key(df.filter(~is_missing(col(column))), by, compare)
        self.lookup = Lookup(
            non_missing_df.groupBy(KEY).agg(F.min(column).alias("_donor"))
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Fill missing values in ``df``, setting those with no match to null.

        Only rows with a missing value are joined.
        """
        column = self._column
        key = value_key(df, self._by, self._compare)
        joined = self.lookup.attach(df, key, only=is_missing(col(column)))
        return joined.withColumn(
            column, coalesce(_null_if_empty(column), "_donor")
        ).drop("_donor")


def filter_groups_with_missing(
    df: DataFrame,
    incomplete_df: DataFrame,
    column: str,
    by: str,
    compare: Comparison = fold,
) -> DataFrame:
    """Filter ``df``, without shuffling it, to groups with a missing value in ``incomplete_df``.

    Only these groups can supply a fill value. The result may also include rows from other groups.
    """
    key = value_key(df, by, compare)
    if not is_hash_compatible(df.select(key.alias(KEY)), KEY):
        return df
    return Touched(incomplete_df.filter(is_missing(col(column))), key).inside(df)


def fill_from_group(
    df: DataFrame,
    column: str,
    by: str,
    flag: str | None = None,
    compare: Comparison = fold,
) -> DataFrame:
    """Fill missing values from rows with the same ``by``; the ``flag`` column marks filled rows."""
    fill_lookup = FillLookup(df, column, by, compare)
    if flag is None:
        return fill_lookup.fill(df)
    filled = fill_lookup.fill(df.withColumn(flag, is_missing(col(column))))
    return filled.withColumn(flag, col(flag) & col(column).isNotNull())


def fill_with_mode(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Fill missing values with the non-missing mode, in place or in the new column ``name``."""
    counts = (
        df.filter(~is_missing(col(column))).groupBy(col(column).alias("value")).count()
    )
    mode = counts.agg(most_frequent("value", "count")).scalar()
    return df.withColumn(
        name or column, coalesce(_null_if_empty(column), mode, col(column))
    )


def fill_from_linked_groups(
    df: DataFrame, column: str, by: str, links: DataFrame
) -> DataFrame:
    """Fill missing values from the row's own group, falling back to transitively linked groups.

    ``links`` is an edge list with two columns of ``by`` values. The added ``fill_source`` column
    is "stated" (already present), the name of the ``by`` column (own group), "family" (linked
    group) or "none".
    """
    edges = links.select(
        *[value_key(links, name).alias(name) for name in links.columns]
    )
    group_values, components = run_concurrently(
        df.sparkSession,
        lambda: FillLookup(df, column, by).lookup.entries,
        lambda: connected_components(edges).withColumnRenamed("node", KEY),
    )
    component_lookup = Lookup(
        components.join(group_values, KEY)
        .groupBy(col("component").alias(KEY))
        .agg(F.min("_donor").alias("_family_donor"))
    )
    fallback_values = component_lookup.attach(
        components, col("component"), "inner"
    ).drop("component")
    fill_lookup = Lookup(group_values.join(fallback_values, KEY, "full"))
    is_value_missing = is_missing(col(column))
    fill_source = (
        when(~is_value_missing, "stated")
        .when(col("_donor").isNotNull(), by)
        .when(col("_family_donor").isNotNull(), "family")
        .otherwise("none")
    )
    filled_value = coalesce(_null_if_empty(column), "_donor", "_family_donor")
    return (
        fill_lookup.attach(df, value_key(df, by), only=is_value_missing)
        .withColumns({"fill_source": fill_source, column: filled_value})
        .drop("_donor", "_family_donor")
    )


def count_fillable(
    df: DataFrame, column: str, by: str, compare: Comparison = fold
) -> DataFrame:
    """Count the missing values that ``fill_from_group`` would fill, as a single-value DataFrame.

    Groups with no missing values are filtered out in a first pass, so ``df`` must return the same
    rows each time it is read.
    """
    is_value_missing = is_missing(col(column))
    return materialize(
        _with_key(filter_groups_with_missing(df, df, column, by, compare), by, compare)
        .groupBy(KEY)
        .agg(
            count_if(is_value_missing).alias("gaps"),
            bool_or(~is_value_missing).alias("has_donor"),
        )
        .filter("has_donor")
        .agg(coalesce(F.sum("gaps"), lit(0)).alias("fillable"))
    )


def _count_values_per_group(
    df: DataFrame, column: str, by: str, compare: Comparison
) -> DataFrame:
    """Count ``_rows`` per group and value, including null and ``''`` values.

    Equivalent spellings of a key or value are represented by their minimum.
    """
    return (
        _with_key(df, by, compare)
        .groupBy(KEY, value_key(df, column, compare).alias("_value"))
        .agg(
            F.min(by).alias(by), F.min(column).alias(column), count("*").alias("_rows")
        )
    )


def fill_candidates(
    df: DataFrame, column: str, by: str, compare: Comparison = fold
) -> DataFrame:
    """List each group's non-null candidate fill values and the number of row pairs for each.

    Pair counts are the product of two row counts; the pairs themselves are never generated.
    """
    value_counts = materialize(_count_values_per_group(df, column, by, compare))
    missing_kinds = {"null": col(column).isNull(), "empty": col(column) == ""}
    missing_counts = [
        F.sum(when(condition, col("_rows"))).alias(kind)
        for kind, condition in missing_kinds.items()
    ]
    missing_lookup = Lookup(
        value_counts.groupBy(KEY)
        .agg(F.min(by).alias(by), *missing_counts)
        .unpivot([KEY, by], list(missing_kinds), "gap_kind", "_gaps")
        .filter(col("_gaps") > 0)
    )
    candidates_df = value_counts.filter(col(column).isNotNull()).drop(by)
    return missing_lookup.attach(candidates_df, col(KEY), "inner").select(
        by,
        "gap_kind",
        col(column).alias(f"peer_{column}"),
        (col("_gaps") * col("_rows")).alias("pair_count"),
    )


def find_conflicting_fill_values(
    df: DataFrame, column: str, by: str, compare: Comparison = fold
) -> DataFrame:
    """Return groups with conflicting values, showing the minimum (used to fill) and the mode."""
    value = _null_if_empty(column)
    by_frequency = when(value.isNotNull(), struct(-col("_rows"), value.alias("value")))
    return (
        _count_values_per_group(df, column, by, compare)
        .groupBy(KEY)
        .agg(
            F.min(by).alias(by),
            count(value).alias(f"{column}_count"),
            F.min(value).alias(f"least_{column}"),
            F.min(by_frequency)["value"].alias(f"commonest_{column}"),
            F.sum(when(value.isNull(), col("_rows")).otherwise(0)).alias(
                "missing_rows"
            ),
        )
        .filter(col(f"{column}_count") > 1)
        .drop(KEY)
    )


def find_unfillable_groups(
    df: DataFrame, column: str, by: str, compare: Comparison = fold
) -> DataFrame:
    """Return groups with only missing values, and whether trimming the key would find a match."""
    trimmed_key_window = Window.partitionBy(trim(KEY))
    return (
        _with_key(df, by, compare)
        .groupBy(KEY)
        .agg(
            F.min(by).alias(by),
            count("*").alias("row_count"),
            bool_or(~is_missing(col(column))).alias("_has_donor"),
        )
        .withColumn("fixed_by_trimming", F.max("_has_donor").over(trimmed_key_window))
        .filter(~col("_has_donor"))
        .select(by, "row_count", "fixed_by_trimming")
    )
