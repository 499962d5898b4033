"""Single-shuffle operations on many small groups of rows, such as each company's reports.

Aggregating and joining back shuffles both the input and an aggregate table almost as large. Here
the rows are shuffled once, and the partition count scales with the table so sorts do not spill.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnotnull, lit, pmod, when, xxhash64

from scrubwell.operators.lookup import KEY, Lookup, detect_hot_keys
from scrubwell.session import get_broadcast_threshold, get_shuffle_partitions
from scrubwell.sources.scratch import materialize

SLOT = "_group_slot"
GROUP_COLUMNS = (SLOT, KEY)

_ROWS_PER_TASK = 500_000
_SLOTS_PER_TASK = 256
# Skipping the shuffle pays off for groups of about 10,000 rows or more, which a 1% sample detects.
_PROBED_SHARE, _LEAST_PROBED_ROWS = 0.01, 100
# Approximate broadcast size of the group aggregates per input row, assuming a few rows per group.
_BROADCAST_BYTES_PER_ROW = 50


def repartition_by_key(rows: DataFrame, key: Column, row_count: int) -> DataFrame:
    """Co-locate equal keys so that aggregates and windows over ``GROUP_COLUMNS`` need no shuffle.

    ``row_count`` may be approximate. The key must not be collated, and is recomputed after the
    shuffle rather than shuffled with the rows.
    """
    num_partitions = _get_num_partitions(rows, row_count)
    slot = pmod(xxhash64(key), lit(num_partitions * _SLOTS_PER_TASK))
    return (
        rows.withColumn(SLOT, slot)
        .repartition(num_partitions, SLOT)
        .withColumn(KEY, key)
    )


def repartition_excluding_hot_keys(
    rows: DataFrame, key: Column, row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hot rows after ``repartition_by_key``, and the hot-key rows (or None).

    Hot keys are estimated from a sample, which affects only performance.
    """
    sampled_keys = rows.sample(_PROBED_SHARE, seed=0).select(key.alias(KEY))
    is_hot = detect_hot_keys(
        sampled_keys, KEY, _LEAST_PROBED_ROWS, _get_num_partitions(rows, row_count)
    )
    if is_hot is None:
        return repartition_by_key(rows, key, row_count), None
    keyed = rows.withColumn(KEY, key)
    return repartition_by_key(
        keyed.filter(~is_hot).drop(KEY), key, row_count
    ), keyed.filter(is_hot).drop(KEY)


def with_group_aggregates(
    rows: DataFrame, key: Column, **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Rows with a null key get nulls.

    Small tables and hot keys skip the repartition and get their aggregates from a lookup join.
    """

    def join_aggregates(df: DataFrame) -> DataFrame:
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        return Lookup(df.groupBy(key.alias(KEY)).agg(*agg_exprs)).attach(df, key)

    row_count = rows.count()
    if row_count * _BROADCAST_BYTES_PER_ROW <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return join_aggregates(materialize(rows))
    partitioned_df, hot_df = repartition_excluding_hot_keys(rows, key, row_count)
    window = Window.partitionBy(*GROUP_COLUMNS)
    window_exprs = [
        when(isnotnull(KEY), agg.over(window)).alias(name)
        for name, agg in aggregates.items()
    ]
    windowed_df = partitioned_df.select(*rows.columns, *window_exprs)
    return (
        windowed_df
        if hot_df is None
        else windowed_df.unionByName(join_aggregates(hot_df))
    )


def _get_num_partitions(rows: DataFrame, row_count: int) -> int:
    return max(get_shuffle_partitions(rows.sparkSession), row_count // _ROWS_PER_TASK)
