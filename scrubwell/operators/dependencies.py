"""Profile functional dependencies between columns and find the rows that violate them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from scrubwell.functions.compare import value_key
from scrubwell.functions.text import is_abbreviation, core
from scrubwell.operators.lookup import KEY, Lookup, detect_hot_keys
from scrubwell.operators.profile import most_frequent
from scrubwell.session import get_shuffle_partitions
from scrubwell.sources.scratch import materialize

# Above this column cardinality, map-side aggregation barely reduces the shuffle.
_MANY_VALUES = 50_000
_ROWS_PER_TASK = 200_000
_COUNT_COLUMNS = ("key_at", "value_at", "key", "value", "count")
_SWAPPED_COUNT_COLUMNS = (
    "value_at AS key_at",
    "key_at AS value_at",
    "value AS key",
    "key AS value",
    "count",
)


def profile_dependencies(df: DataFrame) -> DataFrame:
    """Measure how well each ``key_column`` functionally determines each other ``value_column``.

    Duplicate rows count once, null keys are excluded, and null or empty values count as missing.
    ``stated_keys`` and ``stated_rows`` count the keys and rows that have a value. Of those,
    ``conflicting_keys`` have multiple values and ``dissenting_rows`` differ from their key's most
    frequent value. Rows with a missing value count as ``fillable_rows`` if their key has exactly
    one distinct value, and as ``doubtful_rows`` if it has more.
    """
    pair_columns = ["key_at", "value_at"]
    key_stats = _key_stats_for_all_pairs(df)
    distinct_count = col("kinds")
    missing_count = col("rows") - col("stated")
    metrics = {
        "stated_keys": count_if(distinct_count > 0),
        "conflicting_keys": count_if(distinct_count > 1),
        "stated_rows": F.sum("stated"),
        "dissenting_rows": F.sum(col("stated") - col("agreeing")),
        "fillable_rows": F.sum(when(distinct_count == 1, missing_count)),
        "doubtful_rows": F.sum(when(distinct_count > 1, missing_count)),
    }
    pair_stats = key_stats.groupBy(*pair_columns).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    column_names = lit(df.columns)
    return (
        df.sparkSession.range(1)
        .select(posexplode(column_names).alias("key_at", "key_column"))
        .select("*", posexplode(column_names).alias("value_at", "value_column"))
        .filter("key_at != value_at")
        .join(pair_stats, pair_columns, "left")
        .drop(*pair_columns)
        .fillna(0)
    )


def _key_stats_for_all_pairs(df: DataFrame) -> DataFrame:
    """Apply ``_aggregate_by_key`` to every ordered column pair, reusing counts in both directions.

    Rows are repartitioned once per high-cardinality column, so its pairs with all other columns
    can be counted within each partition. Its hot keys, and the low-cardinality columns, are
    pre-aggregated pair by pair before the shuffle, so a task holds only one pair's counts at a
    time.
    """
    keys = [value_key(df, name).cast("string") for name in df.columns]
    cells = materialize(
        df.select(*keys).toDF(*map(_cell_column_name, range(len(keys)))).distinct()
    )
    row_count, *cardinalities = cells.agg(
        count("*"), *map(approx_count_distinct, cells.columns)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), row_count // _ROWS_PER_TASK
    )
    both_directions = array(
        struct(*_COUNT_COLUMNS), struct(*map(expr, _SWAPPED_COUNT_COLUMNS))
    )

    key_stats = []
    pending_counts = [_count_pairs(cells, 0, [0]).limit(0)]
    remaining_indices = sorted(range(len(keys)), key=cardinalities.__getitem__)
    while len(remaining_indices) > 1:
        key_index = remaining_indices.pop()
        if cardinalities[key_index] <= _MANY_VALUES:
            counts = [
                _count_pairs(cells, key_index, [value_index])
                for value_index in remaining_indices
            ]
        else:
            is_hot = detect_hot_keys(cells, _cell_column_name(key_index), _MANY_VALUES)
            non_hot_df = cells if is_hot is None else cells.filter(~is_hot)
            partitioned_counts = _count_pairs(
                non_hot_df.repartition(num_partitions, _cell_column_name(key_index)),
                key_index,
                remaining_indices,
            )
            key_stats.append(_aggregate_by_key(partitioned_counts))
            pending_counts.append(
                partitioned_counts.selectExpr(*_SWAPPED_COUNT_COLUMNS)
            )
            counts = (
                []
                if is_hot is None
                else [_count_pairs(cells.filter(is_hot), key_index, remaining_indices)]
            )
        pending_counts += [
            pair_counts.select(inline(both_directions)) for pair_counts in counts
        ]
    return reduce(
        DataFrame.union,
        key_stats,
        _aggregate_by_key(reduce(DataFrame.union, pending_counts)),
    )


def _cell_column_name(at: int) -> str:
    return f"cell_{at}"


def _count_pairs(
    cells: DataFrame, key_index: int, value_indices: Sequence[int]
) -> DataFrame:
    """Count ``key``/``value`` co-occurrences between the key column and each value column."""
    values = [
        expr(f"struct({index} AS value_at, {_cell_column_name(index)} AS value)")
        for index in value_indices
    ]
    return (
        cells.select(
            col(_cell_column_name(key_index)).alias("key"), inline(array(*values))
        )
        .groupBy("key", "value_at", "value")
        .count()
        .withColumn("key_at", lit(key_index))
        .select(*_COUNT_COLUMNS)
    )


def _aggregate_by_key(counts: DataFrame) -> DataFrame:
    """Aggregate pair counts into per-key statistics.

    Returns the number of distinct non-missing values (``kinds``), rows with a value (``stated``),
    rows with the most frequent value (``agreeing``) and total ``rows``. All values of a null key
    are treated as missing.
    """
    non_missing_count = when(isnotnull("key") & (col("value") != ""), col("count"))
    return counts.groupBy("key_at", "value_at", "key").agg(
        count(non_missing_count).alias("kinds"),
        F.sum(non_missing_count).alias("stated"),
        F.max(non_missing_count).alias("agreeing"),
        F.sum("count").alias("rows"),
    )


def find_dependency_violations(
    df: DataFrame, determinant: str, dependent: str, min_share: float = 0.8
) -> DataFrame:
    """Return the rows that violate an approximate functional dependency between string columns.

    Adds the most frequent dependent value (``usual``) and its share of the determinant's rows
    (``usual_share``). Values are compared on letters and digits only, and an abbreviation of the
    most frequent value counts as a match. Values with no letters or digits are ignored.
    """
    key = core(col(determinant))
    value = col(dependent)
    value_counts = materialize(
        df.groupBy(determinant, dependent)
        .count()
        .filter((key != "") & (core(value) != ""))
        .groupBy(key.alias(KEY), dependent)
        .agg(F.sum("count").alias("count"))
    )
    mode_lookup = Lookup(
        value_counts.groupBy(KEY, core(value))
        .agg(
            most_frequent(dependent, "count").alias("usual"),
            F.sum("count").alias("count"),
        )
        .groupBy(KEY)
        .agg(most_frequent("usual", "count").alias("usual"))
    )
    matches_mode = (core(value) == core(col("usual"))) | is_abbreviation(
        value, col("usual")
    )
    matches_mode |= is_abbreviation(col("usual"), value)
    flagged = materialize(
        mode_lookup.attach(value_counts, col(KEY), "inner").withColumn(
            "agrees", matches_mode
        )
    )
    share = F.sum(when(col("agrees"), col("count"))) / F.sum("count")
    mode_shares = flagged.groupBy(KEY).agg(share.alias("usual_share"))
    violations = (
        Lookup(mode_shares.filter(col("usual_share") >= min_share))
        .attach(flagged.filter("NOT agrees"), col(KEY), "inner")
        .select(array(KEY, value).alias(KEY), "usual", "usual_share")
    )
    return Lookup(violations, selective=True).attach(df, array(key, value), "inner")
