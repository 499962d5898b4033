"""Queries that run each standardization step in isolation to preview it before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from scrubwell.functions.dates import is_unparseable_date
from scrubwell.operators import labels, standardize
from scrubwell.operators.rows import delete_where, drop_all_null_rows, update_where
from scrubwell.plans.recipes import INDUSTRY_VARIANTS
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import deliveries, read_layoffs
from scrubwell.schema import LABEL_COLUMNS, MEASURE_COLUMNS
from scrubwell.sources.datasets import read_dataset


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the label columns using the exact and prefix match rules in ``label_rules``."""
    rules = read_dataset(spark, data_dir, "label_rules")
    return labels.apply_label_rules(read_layoffs(spark, data_dir), rules, LABEL_COLUMNS)


_LABEL_REPLACEMENTS = ", ".join(f"""
    coalesce((SELECT arg_min([new_label], rule_id) FROM label_rules WHERE column_name = '{name}'
        AND CASE match_kind WHEN 'equals' THEN {sql.normalize_columns(name)} = {sql.normalize_columns("spelling")}
            WHEN 'prefix' THEN starts_with({sql.normalize_columns(name, "spelling")}) END
    ), [{name}])[1] AS {name}""" for name in LABEL_COLUMNS)
APPLY_LABEL_RULES_SQL = f"SELECT * REPLACE ({_LABEL_REPLACEMENTS}) FROM layoffs"


def preview_short_year_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string alongside its value parsed as day, month and two-digit year."""
    return standardize.parse_date_short_year(
        read_layoffs(spark, data_dir).select("date"), "date"
    )


_SHORT_YEAR_DATE = r"""CASE WHEN regexp_full_match(date, ' *\d{1,2}/\d{1,2}/\d\d *')
    THEN try_strptime(
        trim(date)[:-3] || if(trim(date)[-2:] >= '70', '19', '20') || trim(date)[-2:], '%d/%m/%Y'
    )::DATE END"""
PREVIEW_SHORT_YEAR_DATES_SQL = (
    f"SELECT date, {_SHORT_YEAR_DATE} AS parsed_date FROM layoffs"
)


def rescue_short_year_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries whose date can be parsed as day, month and two-digit year."""
    parsed_df = standardize.parse_date_short_year(deliveries(spark, data_dir), "date")
    return parsed_df.filter(col("parsed_date").isNotNull())


RESCUE_SHORT_YEAR_DELIVERIES_SQL = f"""
SELECT *, {_SHORT_YEAR_DATE} AS parsed_date FROM layoff_deliveries WHERE parsed_date IS NOT NULL"""


def normalize_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat parseable dates as ISO strings, leaving the rest unchanged for manual correction."""
    return standardize.normalize_date_text(read_layoffs(spark, data_dir), "date")


NORMALIZE_DATE_TEXT_SQL = f"""
SELECT * REPLACE (coalesce(({sql.MONTH_FIRST_DATE})::VARCHAR, date) AS date) FROM layoffs"""


def type_readable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with unparseable dates, then strictly parse the date column."""
    parseable_df = delete_where(
        read_layoffs(spark, data_dir), is_unparseable_date(col("date"))
    )
    return standardize.parse_date(parseable_df, "date")


TYPE_READABLE_DATES_SQL = f"""
SELECT * REPLACE ({sql.MONTH_FIRST_DATE} AS date) FROM layoffs WHERE NOT {sql.IS_UNPARSEABLE_DATE}"""


def parse_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse percentage strings into fractions and flag missing or invalid values."""
    reports = read_layoffs(spark, data_dir)
    return standardize.parse_share(
        reports, "percentage_laid_off", "share_laid_off", "share_status"
    )


PARSE_PERCENTAGES_SQL = rf"""
SELECT {sql.REPORT_COLUMN_LIST}, if(number <= 1, number, NULL) AS share_laid_off,
    CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN number <= 1 THEN 'ok'
        WHEN number > 1 THEN 'too_large' ELSE 'unreadable' END AS share_status
FROM (
    SELECT *, trim(percentage_laid_off, ' ') AS text,
        CASE WHEN regexp_full_match(text, '(\d+\.?\d*|\.\d+)%?')
            THEN try_cast(replace(text, '%', 'e-2') AS DOUBLE) END AS number
    FROM layoffs)"""


def trim_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from company names."""
    return standardize.trim_spaces(read_layoffs(spark, data_dir), "company")


TRIM_COMPANY_NAMES_SQL = "SELECT * REPLACE (trim(company, ' ') AS company) FROM layoffs"


def strip_country_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip trailing periods from country names."""
    return standardize.strip_trailing(read_layoffs(spark, data_dir), "country", ".")


STRIP_COUNTRY_PERIODS_SQL = (
    "SELECT * REPLACE (rtrim(country, '.') AS country) FROM layoffs"
)


def clear_blank_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the label columns with nulls."""
    return standardize.blank_to_null(read_layoffs(spark, data_dir), *LABEL_COLUMNS)


CLEAR_BLANK_LABELS_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in LABEL_COLUMNS)})
FROM layoffs"""


def merge_listed_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map known industry variants to their canonical label, as the main recipe does."""
    return standardize.canonicalize_values(
        read_layoffs(spark, data_dir), "industry", INDUSTRY_VARIANTS
    )


MERGE_LISTED_INDUSTRIES_SQL = f"""
SELECT * REPLACE (if({sql.IS_CRYPTO_VARIANT}, 'Crypto', industry) AS industry) FROM layoffs"""


def merge_industries_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map industries starting with "crypto" to "crypto", as the alternative recipe does."""
    return standardize.canonicalize_prefix(
        read_layoffs(spark, data_dir), "industry", "crypto", "crypto"
    )


MERGE_INDUSTRIES_BY_PREFIX_SQL = f"""
SELECT * REPLACE (
    if(starts_with({sql.normalize_columns("industry")}, 'crypto'), 'crypto', industry) AS industry)
FROM layoffs"""


def clear_negative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative ``total_laid_off`` values, which are sentinels for "unknown", with nulls."""
    is_negative = col("total_laid_off") < 0
    return update_where(
        read_layoffs(spark, data_dir), "total_laid_off", lit(None), is_negative
    )


CLEAR_NEGATIVE_TOTALS_SQL = """
SELECT * REPLACE (if(total_laid_off < 0, NULL, total_laid_off) AS total_laid_off) FROM layoffs"""


def drop_nameless_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deliveries with a blank company name. Rows with a null company are kept."""
    return delete_where(deliveries(spark, data_dir), trim("company") == "")


DROP_NAMELESS_DELIVERIES_SQL = """
SELECT * FROM layoff_deliveries WHERE trim(company, ' ') IS DISTINCT FROM ''"""


def drop_unusable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports where both ``total_laid_off`` and ``percentage_laid_off`` are null."""
    return drop_all_null_rows(read_layoffs(spark, data_dir), MEASURE_COLUMNS)


DROP_UNUSABLE_REPORTS_SQL = f"SELECT * FROM layoffs WHERE NOT {sql.IS_MISSING_MEASURES}"
