"""Exploratory summaries of the cleaned reports, for use in charts."""

from pyspark.sql import DataFrame, SparkSession

from scrubwell.operators.rows import drop_all_null_rows
from scrubwell.plans import analysis
from scrubwell.plans.recipes import MAIN, clean, deduplicate_reports
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import read_layoffs
from scrubwell.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS


def _get_valid_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the main job keeps and that have a non-null date.

    The industry fill is skipped because no aggregate by date depends on it. Duplicates have nulls
    in the same columns, so the null filters run before deduplication and push down to the scan.
    """
    dated_df = drop_all_null_rows(
        read_layoffs(spark, data_dir), MEASURE_COLUMNS
    ).filter("date IS NOT NULL")
    return MAIN.usable(deduplicate_reports(dated_df))


def monthly_layoff_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum layoffs per month, with a running total."""
    return analysis.monthly_totals(_get_valid_dated_reports(spark, data_dir))


MONTHLY_LAYOFF_TOTALS_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS reports,
    count(*) - count(total_laid_off) AS reports_without_total,
    sum(total_laid_off)::BIGINT AS laid_off,
    coalesce(sum(laid_off) OVER (ORDER BY month_start), 0)::BIGINT AS running_laid_off
FROM {sql.clean_reports("layoffs")} WHERE date IS NOT NULL GROUP BY month_start"""


def top_companies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five companies by total layoffs in each year."""
    return analysis.top_companies(_get_valid_dated_reports(spark, data_dir), top=5)


TOP_COMPANIES_BY_YEAR_SQL = f"""
SELECT year(date)::INT AS report_year, min(company) AS company,
    sum(total_laid_off)::BIGINT AS laid_off,
    (rank() OVER (PARTITION BY report_year ORDER BY laid_off DESC))::INT AS year_rank
FROM {sql.clean_reports("layoffs")}
WHERE date IS NOT NULL AND company IS NOT NULL AND total_laid_off IS NOT NULL
GROUP BY report_year, {sql.NORMALIZED_COMPANY} QUALIFY year_rank <= 5"""


def layoff_totals_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned reports by industry, by country and by stage."""
    return analysis.totals_by_label(clean(read_layoffs(spark, data_dir)))


_LABEL_TOTALS_TEMPLATE = f"""
    SELECT '$column' AS column_name, min($column) AS label, count(*) AS reports,
        sum(total_laid_off)::BIGINT AS laid_off
    FROM published GROUP BY {sql.normalize_columns("$column")}"""
LAYOFF_TOTALS_BY_LABEL_SQL = f"""
WITH published AS {sql.clean_reports("layoffs")} {sql.union_over_columns(CATEGORY_COLUMNS, _LABEL_TOTALS_TEMPLATE)}"""
