"""Approximate profiling in a single scan. Only fixed-size sketches are shuffled, never rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scrubwell.functions.compare import Comparison, value_key
from scrubwell.functions.text import fold
from scrubwell.operators.profile import aggregate_per_column


def approx_distinct_profile(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return each column's exact non-null count and approximate count of distinct normalized values.

    The standard error is about ``1 / sqrt(2 ** precision)``: 0.6% by default.
    """

    def build_aggregates(name: str) -> list[Column]:
        # Hash first, because the HLL sketch skips empty strings and supports few data types.
        hashed = when(col(name).isNotNull(), xxhash64(value_key(df, name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, precision))
        return [
            count(name).alias("non_null_count"),
            estimate.alias("distinct_estimate"),
        ]

    return aggregate_per_column(df, df.columns, build_aggregates)


def approx_frequent_values(
    df: DataFrame, column: str, share: float = 0.01
) -> DataFrame:
    """Return normalized values found in at least ``share`` of non-null rows, with estimated counts.

    No such value is missed, and no value below half of ``share`` is returned: the sketch error is
    less than ``share / 20``, and the cutoff lies midway between the two bounds.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    k = math.ceil(2 / share)
    max_tracked = math.ceil(100 / share)
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(max_tracked))
    return (
        df.filter(col(column).isNotNull())
        .select(value_key(df, column).alias("value"))
        .agg(top_k.alias("leaders"), count("*").alias("rows"))
        .select(inline("leaders"), "rows")
        .filter(col("count") >= 0.75 * share * col("rows"))
        .select(col("item").alias(f"{column}_key"), col("count").alias("row_estimate"))
    )


def approx_quantiles(
    df: DataFrame,
    group_column: str,
    measures: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
    compare: Comparison = fold,
) -> DataFrame:
    """Return each measure's quantiles per group, with a rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, accuracy).alias("quantiles"),
        )
        for name in measures
    ]
    return (
        df.groupBy(value_key(df, group_column, compare).alias("_match"))
        .agg(
            F.min(group_column).alias(group_column),
            array(*summaries).alias("summaries"),
        )
        .select(group_column, inline("summaries"))
        .select("*", posexplode("quantiles").alias("position", "quantile_value"))
        .withColumn("percent_point", lit(list(percentiles))[col("position")])
        .select(
            group_column, "measure", "percent_point", "value_count", "quantile_value"
        )
    )
