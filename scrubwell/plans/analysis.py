"""Aggregations over cleaned reports. Each uses map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    trunc,
    year,
)

from scrubwell.functions.text import fold
from scrubwell.operators.profile import stack_columns
from scrubwell.schema import CATEGORY_COLUMNS


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Return total layoffs per calendar month, with a running total."""
    # An unpartitioned window is safe here: it has one row per month regardless of table size.
    running_window = Window.orderBy("month_start")
    return (
        reports.filter(col("date").isNotNull())
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("reports"),
            count_if(col("total_laid_off").isNull()).alias("reports_without_total"),
            F.sum("total_laid_off").alias("laid_off"),
        )
        .withColumn(
            "running_laid_off", coalesce(F.sum("laid_off").over(running_window), lit(0))
        )
    )


def top_companies(reports: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` companies by total layoffs in each year, including ties."""
    rank_window = Window.partitionBy("report_year").orderBy(desc("laid_off"))
    return (
        reports.dropna(subset=["date", "company", "total_laid_off"])
        .groupBy(year("date").alias("report_year"), fold(col("company")).alias("_name"))
        .agg(
            F.min("company").alias("company"), F.sum("total_laid_off").alias("laid_off")
        )
        .select(
            "report_year",
            "company",
            "laid_off",
            rank().over(rank_window).alias("year_rank"),
        )
        .filter(col("year_rank") <= top)
    )


def totals_by_label(
    reports: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the report count and total layoffs for each value of each column in ``columns``."""
    return (
        stack_columns(reports, columns, keep=["total_laid_off"])
        .groupBy("column_name", "value")
        .agg(count("*").alias("reports"), F.sum("total_laid_off").alias("laid_off"))
        .groupBy("column_name", fold(col("value")).alias("_match"))
        .agg(
            F.min("value").alias("label"),
            F.sum("reports").alias("reports"),
            F.sum("laid_off").alias("laid_off"),
        )
        .drop("_match")
    )
