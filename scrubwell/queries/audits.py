"""Data quality checks and audit reports for the cleaning job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrubwell.operators.duplicates import count_copies
from scrubwell.operators.validation import validate
from scrubwell.plans import audit
from scrubwell.plans.checks import all_checks
from scrubwell.plans.recipes import clean
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.cleaning import CLEAN_LAYOFFS_ALT_SQL, CLEAN_LAYOFFS_SQL
from scrubwell.queries.workspace import deliveries, read_layoffs
from scrubwell.schema import REPORT_COLUMNS
from scrubwell.session import scale_shuffle_partitions


def _violations_sql(source: str, unreadable_date: str = sql.IS_UNPARSEABLE_DATE) -> str:
    return f"""(UNPIVOT (
    SELECT count(*) - count(DISTINCT ({sql.NORMALIZED_ROW_KEY})) AS duplicate_row,
        count(*) FILTER (industry = '') AS empty_industry,
        count(*) FILTER (industry IS NULL) AS null_industry,
        count(*) FILTER ({sql.IS_MISSING_INDUSTRY} AND company IS NOT NULL AND donors > 0)
            AS fillable_industry,
        count(*) FILTER ({sql.IS_CRYPTO_VARIANT}) AS crypto_variant,
        count(*) FILTER (country LIKE '%.') AS country_period,
        count(*) FILTER ({unreadable_date}) AS unreadable_date,
        count(*) FILTER ({sql.IS_MISSING_MEASURES}) AS no_measure
    FROM (
        SELECT *, count(nullif(industry, '')) OVER (PARTITION BY {sql.NORMALIZED_COMPANY}) AS donors
        FROM {source})
    ) ON COLUMNS(*) INTO NAME check_name VALUE violations)"""


def validate_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule in the raw table and in the main job's output."""
    return audit.validate_before_and_after(read_layoffs(spark, data_dir))


VALIDATE_LAYOFFS_SQL = f"""
SELECT 'raw' AS dataset, * FROM {_violations_sql("layoffs")}
UNION ALL
SELECT 'clean', * FROM {_violations_sql(sql.clean_reports("layoffs"), unreadable_date="false")}"""


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule in the delivered reports before they are merged."""
    reports = deliveries(spark, data_dir).select(*REPORT_COLUMNS)
    return validate(reports, all_checks(reports))


VALIDATE_DELIVERIES_SQL = f"SELECT * FROM {_violations_sql('layoff_deliveries')}"


def raw_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw row as kept by the main job or with the reason it is dropped."""
    return audit.row_outcomes(read_layoffs(spark, data_dir))


RAW_ROW_OUTCOMES_SQL = f"""
SELECT {sql.REPORT_COLUMN_LIST},
    CASE WHEN row_num > 1 THEN 'duplicate' WHEN {sql.IS_UNPARSEABLE_DATE} THEN 'unreadable_date'
        WHEN {sql.IS_MISSING_MEASURES} THEN 'no_measure' ELSE 'kept' END AS outcome
FROM {sql.with_row_num("layoffs")}"""


def value_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each industry and country value that the main job changed, with its row count."""
    return audit.value_changes(read_layoffs(spark, data_dir))


_VALUE_CHANGES_TEMPLATE = "SELECT '$column', raw_$column, $column FROM published"
VALUE_CHANGE_LOG_SQL = f"""
WITH kept AS (
    SELECT *, industry AS raw_industry, country AS raw_country FROM {sql.distinct("layoffs")}),
published AS {sql.standardize_reports("kept")}
SELECT *, count(*) AS row_count
FROM ({sql.union_over_columns(("industry", "country"), _VALUE_CHANGES_TEMPLATE)}) t(column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL"""


def compare_job_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the rows that differ between the outputs of the two recipes."""
    return audit.compare_recipes(read_layoffs(spark, data_dir))


COMPARE_JOB_VARIANTS_SQL = f"""
SELECT {sql.REPORT_COLUMN_LIST}, count(*) FILTER (is_main) AS main_count,
    count(*) FILTER (NOT is_main) AS alt_count
FROM (SELECT *, true AS is_main FROM ({CLEAN_LAYOFFS_SQL})
    UNION ALL SELECT *, false FROM ({CLEAN_LAYOFFS_ALT_SQL}))
GROUP BY ALL HAVING main_count <> alt_count"""


def duplicates_after_standardizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published rows that only became duplicates after filling and standardizing."""
    raw_df = read_layoffs(spark, data_dir)
    with scale_shuffle_partitions(raw_df):
        return count_copies(clean(raw_df)).filter(col("copies") > 1)


DUPLICATES_AFTER_STANDARDIZING_SQL = f"""
SELECT {sql.REPORT_COLUMN_LIST}, count(*) OVER (PARTITION BY {sql.NORMALIZED_ROW_KEY}) AS copies
FROM {sql.with_row_num(sql.clean_reports("layoffs"))} QUALIFY row_num = 1 AND copies > 1"""
