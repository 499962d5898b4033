"""Sorting, ranking and numbering without moving a whole table or group into one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from scrubwell.functions.compare import (
    Comparison,
    dictionary_order,
    sortable_columns,
    value_key,
)
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.session import get_shuffle_partitions
from scrubwell.sources.scratch import materialize


def sort_by(
    df: DataFrame, *columns: str, compare: Comparison = dictionary_order
) -> DataFrame:
    """Sort ascending with nulls first.

    Ties are broken by a hash, so the rows of a skewed value can span many partitions.
    """
    keys = [value_key(df, column, compare).asc_nulls_first() for column in columns]
    tiebreak = xxhash64(spark_partition_id(), *sortable_columns(df))
    return (
        df.withColumn("_tiebreak", tiebreak)
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, "_tiebreak")
        .orderBy(*keys, "_tiebreak")
        .drop("_tiebreak")
    )


def sort_by_position(
    df: DataFrame, *positions: int, compare: Comparison = dictionary_order
) -> DataFrame:
    """Sort by the columns at the given 1-based ``positions``."""
    if not all(1 <= position <= len(df.columns) for position in positions):
        raise ValueError(f"positions run from 1 to {len(df.columns)}, got {positions}")
    return sort_by(
        df, *[df.columns[position - 1] for position in positions], compare=compare
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    weight: Column,
    within: Column | None = None,
) -> DataFrame:
    """Add the cumulative ``weight`` of the rows that sort strictly earlier, per ``within`` group."""
    partitioned = _range_partition(
        df.withColumn("_weight", weight), order_by, within, F.sum("_weight"), F.sum
    )
    window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_sum = F.sum("_weight").over(window)
    tied_sum = F.sum("_weight").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    preceding_sum = coalesce("_carried", lit(0)) + running_sum - tied_sum
    return partitioned.select(*df.columns, preceding_sum.alias(output_col))


def with_previous(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    within: Column | None = None,
) -> DataFrame:
    """Add the previous row's ``order_by`` columns as a struct (a lag), per ``within`` group."""
    sort_key = struct(*order_by)
    partitioned = _range_partition(
        df, [col(column) for column in order_by], within, F.max(sort_key), F.max
    )
    window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    return partitioned.select(
        *df.columns, coalesce(lag(sort_key).over(window), "_carried").alias(output_col)
    )


def _range_partition(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Column | None,
    partial_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Range-partition the rows evenly, so that a window never needs a whole group in one task.

    Adds ``_group``, ``_slice`` (the partition ID) and ``_carried``: the ``partial_agg`` of the
    group's earlier partitions, merged with ``combine``. The partitions are materialized because
    resampling could change the range boundaries. ``within`` must not be null.
    """
    grouped = df.withColumn("_group", lit(0) if within is None else within)
    partitioned = materialize(
        grouped.repartitionByRange("_group", *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    prefix_aggs = (
        partitioned.groupBy("_group", "_slice")
        .agg(partial_agg.alias("_summary"))
        .select(
            "_group",
            "_slice",
            combine("_summary").over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    return partitioned.join(broadcast(prefix_aggs), ["_group", "_slice"], "left")


def add_position(
    df: DataFrame,
    column: str,
    output_col: str = "sort_position",
    within: str | None = None,
    compare: Comparison = dictionary_order,
) -> DataFrame:
    """Add a 1-based row number in sorted order, nulls first. The values must be distinct."""
    order_by = [value_key(df, column, compare), col(column)]
    group = None if within is None else struct(within)
    return with_preceding_sum(df, output_col, order_by, lit(1), group).withColumn(
        output_col, col(output_col) + 1
    )


def add_rank(
    df: DataFrame, column: str, output_col: str, compare: Comparison = dictionary_order
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows whose ``column`` sorts strictly earlier.

    Only the distinct values go through the expensive collated sort.
    """
    counts = df.groupBy(col(column).alias("_value")).count()
    ranked = with_preceding_sum(
        counts, output_col, [value_key(counts, "_value", compare)], col("count")
    )
    ranks = Lookup(
        ranked.select(
            struct("_value").alias(KEY), (col(output_col) + 1).alias(output_col)
        )
    )
    return ranks.attach(df, struct(col(column).alias("_value")))


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row into one per number from ``start`` to ``end`` inclusive, as ``output_col``.

    Ranges longer than ``chunk`` are split and repartitioned first, so that no single task has to
    generate all copies of one row.
    """
    ranges = df.withColumns({"_first": start, "_last": end})
    length = col("_last") - col("_first") + 1
    chunks = (
        ranges.filter(length > chunk)
        .withColumn("_first", explode(sequence("_first", "_last", lit(chunk))))
        .withColumn("_last", least("_last", col("_first") + (chunk - 1)))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    bounded_ranges = ranges.filter(length.between(1, chunk)).unionByName(chunks)
    return bounded_ranges.select(
        *df.columns, explode(sequence("_first", "_last")).alias(output_col)
    )
