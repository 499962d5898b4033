"""Exploratory queries on the raw reports: lookups, filters, sorts and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, try_divide

from scrubwell.functions.compare import exact
from scrubwell.functions.numbers import read_share
from scrubwell.functions.text import is_missing
from scrubwell.operators import rows
from scrubwell.operators.ordering import add_rank, sort_by, sort_by_position
from scrubwell.operators.sampling import stratified_sample
from scrubwell.plans.recipes import INDUSTRY_VARIANTS
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.standardizing import PARSE_PERCENTAGES_SQL
from scrubwell.queries.workspace import deliveries, read_layoffs
from scrubwell.schema import MEASURE_COLUMNS
from scrubwell.sources.datasets import read_dataset


def lookup_company(
    spark: SparkSession, data_dir: str, name: str = "ostrevane foods"
) -> DataFrame:
    """Return all reports for the given company."""
    return rows.filter_equals(read_layoffs(spark, data_dir), "company", name)


LOOKUP_COMPANY_SQL = (
    f"SELECT * FROM layoffs WHERE {sql.NORMALIZED_COMPANY} = 'ostrevane foods'"
)


def lookup_company_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "Crypto"
) -> DataFrame:
    """Return all reports whose company name starts with ``prefix``."""
    return rows.filter_prefix(read_layoffs(spark, data_dir), "company", prefix)


LOOKUP_COMPANY_PREFIX_SQL = (
    f"SELECT * FROM layoffs WHERE starts_with({sql.NORMALIZED_COMPANY}, 'crypto')"
)


def companies_with_leading_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company names with a leading space alongside their trimmed values."""
    untrimmed = rows.filter_like(read_layoffs(spark, data_dir), "company", " _%", exact)
    return untrimmed.select("company", trim("company").alias("trimmed_company"))


COMPANIES_WITH_LEADING_SPACE_SQL = """
SELECT company, trim(company, ' ') AS trimmed_company FROM layoffs
WHERE starts_with(company, ' ') AND length(company) > 1"""


def rows_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a null or empty industry, nulls first."""
    missing_industry = rows.filter_missing(read_layoffs(spark, data_dir), "industry")
    return sort_by(missing_industry, "industry", compare=exact)


ROWS_MISSING_INDUSTRY_SQL = f"SELECT * FROM layoffs WHERE {sql.IS_MISSING_INDUSTRY}"


def rows_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a null ``total_laid_off``, flagging those where all measures are null."""
    missing_total = rows.filter_null(read_layoffs(spark, data_dir), "total_laid_off")
    return missing_total.withColumn("unusable", rows.all_null(MEASURE_COLUMNS))


ROWS_MISSING_MEASURES_SQL = f"""
SELECT *, {sql.IS_MISSING_MEASURES} AS unusable FROM layoffs WHERE total_laid_off IS NULL"""


def rows_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a missing location, which cannot be safely joined to corrections."""
    return rows.filter_missing(read_layoffs(spark, data_dir), "location")


ROWS_MISSING_LOCATION_SQL = "SELECT * FROM layoffs WHERE coalesce(location, '') = ''"


def undated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a null date, which are published but excluded from time series."""
    return rows.filter_null(read_layoffs(spark, data_dir), "date")


UNDATED_REPORTS_SQL = "SELECT * FROM layoffs WHERE date IS NULL"


def unusable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that the cleaning job will drop because all measures are null."""
    return rows.filter_all_null(read_layoffs(spark, data_dir), MEASURE_COLUMNS)


UNUSABLE_REPORTS_SQL = f"SELECT * FROM layoffs WHERE {sql.IS_MISSING_MEASURES}"


def reports_with_unstated_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose stage is the placeholder "Not Stated" rather than null."""
    return rows.filter_equals(read_layoffs(spark, data_dir), "stage", "Not Stated")


REPORTS_WITH_UNSTATED_STAGE_SQL = f"""
SELECT * FROM layoffs WHERE {sql.normalize_columns("stage")} = 'not stated'"""


def reports_with_industry_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose industry is a variant that the main job standardizes to "Crypto"."""
    return rows.filter_in(
        read_layoffs(spark, data_dir), "industry", INDUSTRY_VARIANTS["Crypto"]
    )


REPORTS_WITH_INDUSTRY_VARIANT_SQL = (
    f"SELECT * FROM layoffs WHERE {sql.IS_CRYPTO_VARIANT}"
)


def remote_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose location starts with "remote" instead of a city name."""
    return rows.filter_prefix(read_layoffs(spark, data_dir), "location", "remote")


REMOTE_REPORTS_SQL = f"SELECT * FROM layoffs WHERE starts_with({sql.normalize_columns('location')}, 'remote')"


def companies_with_pasted_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose company name ends with a note in parentheses."""
    return rows.filter_like(read_layoffs(spark, data_dir), "company", "_% (%)")


COMPANIES_WITH_PASTED_NOTES_SQL = (
    f"SELECT * FROM layoffs WHERE {sql.NORMALIZED_COMPANY} LIKE '_% (%)'"
)


def largest_layoffs(
    spark: SparkSession, data_dir: str, at_least: int = 5000
) -> DataFrame:
    """Return reports with ``total_laid_off >= at_least``, which may include sentinel values."""
    return read_layoffs(spark, data_dir).filter(col("total_laid_off") >= at_least)


LARGEST_LAYOFFS_SQL = "SELECT * FROM layoffs WHERE total_laid_off >= 5000"


def reports_worth_completing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large layoffs with a missing industry or country, which distort the aggregates."""
    is_incomplete = is_missing(col("industry")) | is_missing(col("country"))
    is_large = (col("total_laid_off") > 1000) | (col("percentage_laid_off") == "1")
    return read_layoffs(spark, data_dir).filter(is_incomplete & is_large)


REPORTS_WORTH_COMPLETING_SQL = f"""
SELECT * FROM layoffs WHERE ({sql.IS_MISSING_INDUSTRY} OR coalesce(country, '') = '')
    AND (total_laid_off > 1000 OR percentage_laid_off = '1')"""


def implied_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount implied by each report's total and percentage to cross-check them."""
    headcount = try_divide("total_laid_off", read_share(col("percentage_laid_off")))
    return read_layoffs(spark, data_dir).select(
        "company", *MEASURE_COLUMNS, headcount.alias("implied_staff")
    )


IMPLIED_STAFF_SQL = f"""
SELECT company, {", ".join(MEASURE_COLUMNS)}, total_laid_off / nullif(share_laid_off, 0) AS implied_staff
FROM ({PARSE_PERCENTAGES_SQL})"""


def sort_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all reports alphabetically by company and add each company's rank."""
    return sort_by(
        add_rank(read_layoffs(spark, data_dir), "company", "company_rank"),
        "company_rank",
    )


SORT_BY_COMPANY_SQL = f"""
SELECT *, rank() OVER (ORDER BY {sql.NORMALIZED_COMPANY} COLLATE en NULLS FIRST) AS company_rank
FROM layoffs ORDER BY company_rank"""


def sort_deliveries_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the deliveries by country and location to make misspellings easier to spot."""
    return sort_by(deliveries(spark, data_dir), "country", "location")


SORT_DELIVERIES_BY_PLACE_SQL = f"""
SELECT * FROM layoff_deliveries ORDER BY {sql.normalize_columns("country")} COLLATE en NULLS FIRST,
    {sql.normalize_columns("location")} COLLATE en NULLS FIRST"""


def sort_aliases_by_new_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the aliases by their second column (``new_name``) to group acquisitions by acquirer."""
    return sort_by_position(read_dataset(spark, data_dir, "company_aliases"), 2)


SORT_ALIASES_BY_NEW_NAME_SQL = f"""
SELECT * FROM company_aliases ORDER BY {sql.normalize_columns("new_name")} COLLATE en NULLS FIRST"""


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a small, reproducible random sample stratified by industry for manual review."""
    return stratified_sample(read_layoffs(spark, data_dir), "industry", size, seed)
