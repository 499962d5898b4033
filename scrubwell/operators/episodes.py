"""Sessionize dated rows into episodes, splitting wherever the gap between dates is too long."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, lag

from scrubwell.functions.compare import Comparison, row_key
from scrubwell.functions.text import fold


def group_episodes(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measure: str,
    max_gap_days: int,
    compare: Comparison = fold,
) -> DataFrame:
    """Group rows with equal ``keys`` into episodes with no gap longer than ``max_gap_days``.

    Returns one row per episode with the minimum value of each key column, ``first_date``,
    ``last_date``, ``row_count`` and the ``least`` and ``greatest`` measure. Rows with a null key or
    date are excluded. Rows are pre-aggregated by day, so each window partition holds at most one
    row per date.
    """
    min_keys = [F.min(name).alias(name) for name in keys]
    daily_df = (
        df.dropna(subset=[*keys, date_column])
        .groupBy(row_key(df, keys, compare).alias("_match"), date_column)
        .agg(
            *min_keys,
            count("*").alias("row_count"),
            F.min(measure).alias("least"),
            F.max(measure).alias("greatest"),
        )
    )
    window = Window.partitionBy("_match").orderBy(date_column)
    is_new_episode = datediff(date_column, lag(date_column).over(window)) > max_gap_days
    return (
        daily_df.withColumn("_after_pause", is_new_episode)
        .withColumn("_episode", count_if("_after_pause").over(window))
        .groupBy("_match", "_episode")
        .agg(
            *min_keys,
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            F.sum("row_count").alias("row_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        .drop("_match", "_episode")
    )
