"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from scrubwell.functions.compare import Comparison, row_key, stable_hash
from scrubwell.functions.text import fold


def stratified_sample(
    df: DataFrame, by: str, sample_size: int, seed: int = 0, compare: Comparison = fold
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement per stratum, or all rows of a smaller one.

    Prepends ``stratum``, ``draw_no`` and ``stratum_rows``. Each row gets an exponentially
    distributed arrival time, and the earliest rows of each stratum are selected. The times are
    derived from hashes of the values, so the sample depends on ``seed`` but not on file layout.

    Duplicates count as separate rows. Of n duplicates only the earliest ``sample_size`` can be
    selected, so their times are generated directly as order statistics: after k arrivals, the
    time to the next is exponential with rate n - k.
    """

    def draw_interval(num_arrived: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("_hash", num_arrived), 12) + 0.5
        ) / 2.0**52
        return -log(uniform) / (col("_copies") - num_arrived)

    copy_indices = sequence(lit(0), least("_copies", lit(sample_size)) - 1)
    arrival_time = aggregate(
        sequence(lit(0), "_copy"), lit(0.0), lambda acc, k: acc + draw_interval(k)
    )
    window = Window.partitionBy("_stratum").orderBy("_time", *df.columns)
    stratum = row_key(df, [by], compare).alias("_stratum")
    sampled = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .select("*", stratum)
        .withColumn("_hash", stable_hash([col(name) for name in df.columns], seed))
        .withColumn("_copy", explode(copy_indices))
        .withColumn("_time", arrival_time)
        .withColumn("draw_no", row_number().over(window))
        .filter(col("draw_no") <= sample_size)
    )
    strata = (
        df.groupBy(by)
        .count()
        .groupBy(stratum)
        .agg(F.min(by).alias("stratum"), F.sum("count").alias("stratum_rows"))
    )
    return sampled.join(strata, "_stratum").select(
        "stratum", "draw_no", "stratum_rows", *df.columns
    )
