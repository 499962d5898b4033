"""Table operations: copies, schema changes, updates, deletes, upserts and resets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim
from pyspark.sql.types import StructType

from scrubwell.functions.dates import MONTH_FIRST, YEAR_FIRST, is_unparseable_date
from scrubwell.functions.text import without_trailing
from scrubwell.operators.columns import add_column, change_column_type, drop_columns
from scrubwell.operators.rows import (
    delete_where,
    drop_all_null_rows,
    starts_with,
    update_where,
)
from scrubwell.operators.standardize import normalize_date_text
from scrubwell.plans import staging
from scrubwell.plans.audit import compare_with_raw
from scrubwell.plans.revisions import apply_corrections, apply_retractions
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import (
    STAGING_TABLE,
    deliveries,
    with_raw_table,
    create_database_with_staging,
)
from scrubwell.schema import (
    CORRECTION_SCHEMA,
    EVENT_KEY,
    MEASURE_COLUMNS,
    RAW_REPORT_SCHEMA,
    REPORT_COLUMNS,
)
from scrubwell.sources.database import Database, scan_table
from scrubwell.sources.datasets import read_dataset


def stage_raw_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging table with the raw table's schema and copy all rows into it."""
    return create_database_with_staging(spark, data_dir).read(STAGING_TABLE)


STAGE_RAW_COPY_SQL = "SELECT * FROM layoffs"


def stage_deliveries_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the deliveries, including ingestion metadata, to staging so the source is not modified."""
    return create_database_with_staging(spark, data_dir, "layoff_deliveries").read(
        STAGING_TABLE
    )


STAGE_DELIVERIES_COPY_SQL = "SELECT * FROM layoff_deliveries"


def scan_aliases_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the alias files in the catalog and read them by database and table name."""
    database, _ = with_raw_table(spark, data_dir, "company_aliases")
    return scan_table(spark, "company_aliases", database.name)


SCAN_ALIASES_BY_NAME_SQL = "SELECT * FROM company_aliases"


def archive_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the retracted reports in a table created with the raw table's schema."""
    database, raw_table = with_raw_table(spark, data_dir)
    database.create_like("withdrawn", raw_table)
    database.insert("withdrawn", read_dataset(spark, data_dir, "layoff_retractions"))
    return database.read("withdrawn")


ARCHIVE_RETRACTIONS_SQL = "SELECT * FROM layoff_retractions"


def archive_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated corrections in a table created with ``CORRECTION_SCHEMA``."""
    database = Database.temporary(spark)
    database.create("corrections", CORRECTION_SCHEMA)
    database.append(
        "corrections", read_dataset(spark, data_dir, "layoff_corrections").distinct()
    )
    return database.read("corrections")


ARCHIVE_CORRECTIONS_SQL = "SELECT DISTINCT * FROM layoff_corrections"


def insert_corrections_as_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert corrections into a report table with company names trimmed and omitted columns null."""
    corrections_df = read_dataset(spark, data_dir, "layoff_corrections").select(
        "date", "location", trim("company").alias("company"), "total_laid_off"
    )
    database = Database.temporary(spark)
    database.create("revised_reports", RAW_REPORT_SCHEMA)
    database.insert("revised_reports", corrections_df, columns=corrections_df.columns)
    return database.read("revised_reports")


INSERT_CORRECTIONS_AS_REPORTS_SQL = """
SELECT * FROM layoffs WHERE false UNION ALL BY NAME
SELECT date, location, trim(company, ' ') AS company, total_laid_off FROM layoff_corrections"""


def reset_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, modify and reset the staging table, comparing each snapshot with the raw table."""
    database, raw_table = with_raw_table(spark, data_dir)

    def apply_changes(df: DataFrame) -> DataFrame:
        return add_column(drop_all_null_rows(df, MEASURE_COLUMNS), "row_num", "int")

    # Each read is pinned to the table version that was current when the DataFrame was created.
    staging.copy_to_staging(database, raw_table, STAGING_TABLE)
    snapshots = {"staged": database.read(STAGING_TABLE)}
    database.rewrite(STAGING_TABLE, apply_changes)
    snapshots["changed"] = database.read(STAGING_TABLE)
    staging.reset_staging(database, raw_table, STAGING_TABLE)
    snapshots["reset"] = database.read(STAGING_TABLE)
    return compare_with_raw(spark.table(raw_table), snapshots)


RESET_STAGING_SQL = f"""
SELECT unnest(['staged', 'changed', 'reset']) AS phase,
    unnest([n, n - unusable, n]) AS row_count, unnest([9, 10, 9]) AS column_count,
    unnest([0, unusable, 0]) AS missing_rows
FROM (SELECT count(*) AS n, count(*) FILTER ({sql.IS_MISSING_MEASURES}) AS unusable FROM layoffs)"""


def evolve_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns to the populated staging table, then insert the deliveries by column list."""
    database = create_database_with_staging(spark, data_dir)
    database.add_columns(
        STAGING_TABLE, StructType.fromDDL("row_num INT, delivery_id BIGINT")
    )
    insert_columns = ["delivery_id", *REPORT_COLUMNS]
    database.insert(
        STAGING_TABLE,
        deliveries(spark, data_dir).select(*insert_columns),
        columns=insert_columns,
    )
    return database.read(STAGING_TABLE)


EVOLVE_TABLE_SCHEMA_SQL = f"""
SELECT *, NULL::INT AS row_num FROM layoffs
UNION ALL BY NAME SELECT delivery_id, {sql.REPORT_COLUMN_LIST} FROM layoff_deliveries"""


def add_review_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null ``note`` string column to the retractions for recording the retraction reason."""
    return add_column(
        read_dataset(spark, data_dir, "layoff_retractions"), "note", "string"
    )


ADD_REVIEW_NOTE_SQL = "SELECT *, NULL::VARCHAR AS note FROM layoff_retractions"


def retype_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged deliveries with unparseable dates, then cast ``date`` from string to date."""
    is_unparseable = is_unparseable_date(col("date"), MONTH_FIRST, YEAR_FIRST)

    def cast_dates(df: DataFrame) -> DataFrame:
        normalized_df = normalize_date_text(delete_where(df, is_unparseable), "date")
        return change_column_type(normalized_df, "date", "date")

    database = create_database_with_staging(spark, data_dir, "layoff_deliveries")
    database.rewrite(STAGING_TABLE, cast_dates)
    return database.read(STAGING_TABLE)


RETYPE_DELIVERY_DATES_SQL = f"""
SELECT * EXCLUDE (day) REPLACE (day AS date)
FROM (SELECT *, coalesce({sql.MONTH_FIRST_DATE}, {sql.YEAR_FIRST_DATE}) AS day FROM layoff_deliveries)
WHERE date IS NULL OR day IS NOT NULL"""


def drop_arrival_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ingestion metadata from the staged deliveries, leaving only the report columns."""
    database = create_database_with_staging(spark, data_dir, "layoff_deliveries")
    database.rewrite(
        STAGING_TABLE, lambda df: drop_columns(df, "delivery_id", "reported_at")
    )
    return database.read(STAGING_TABLE)


DROP_ARRIVAL_COLUMNS_SQL = f"SELECT {sql.REPORT_COLUMN_LIST} FROM layoff_deliveries"


def update_rows_where(
    spark: SparkSession, data_dir: str, country: str = "united veldmark"
) -> DataFrame:
    """Strip trailing periods from staged country names that start with ``country``."""
    stripped_country = without_trailing(col("country"), ".")
    matches_country = starts_with("country", country)
    database = create_database_with_staging(spark, data_dir)
    database.rewrite(
        STAGING_TABLE,
        lambda df: update_where(df, "country", stripped_country, matches_country),
    )
    return database.read(STAGING_TABLE)


UPDATE_ROWS_WHERE_SQL = f"""
SELECT * REPLACE (if(starts_with({sql.normalize_columns("country")}, 'united veldmark'),
    rtrim(country, '.'), country) AS country)
FROM layoffs"""


def delete_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete staged reports with no layoffs. Null measures do not count as zero."""
    has_no_layoffs = (col("total_laid_off") < 1) | (col("percentage_laid_off") == "0")
    database = create_database_with_staging(spark, data_dir)
    database.rewrite(STAGING_TABLE, lambda df: delete_where(df, has_no_layoffs))
    return database.read(STAGING_TABLE)


DELETE_ROWS_WHERE_SQL = """
SELECT * FROM layoffs WHERE (total_laid_off < 1 OR percentage_laid_off = '0') IS NOT TRUE"""


def _delete_retracted_from_staging(
    spark: SparkSession, data_dir: str, null_safe: bool
) -> DataFrame:
    database = create_database_with_staging(spark, data_dir)
    retractions = read_dataset(spark, data_dir, "layoff_retractions")
    apply_retractions(database, STAGING_TABLE, retractions, null_safe)
    return database.read(STAGING_TABLE)


def delete_retracted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retracted reports from the staging table. Rows containing a null never match."""
    return _delete_retracted_from_staging(spark, data_dir, null_safe=False)


DELETE_RETRACTED_ROWS_SQL = f"""
SELECT * FROM layoffs l ANTI JOIN layoff_retractions r ON {sql.match_condition("l", "r", REPORT_COLUMNS)}"""


def delete_retracted_rows_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retracted reports from the staging table using null-safe equality."""
    return _delete_retracted_from_staging(spark, data_dir, null_safe=True)


DELETE_RETRACTED_ROWS_NULL_SAFE_SQL = f"""
SELECT * FROM layoffs l ANTI JOIN layoff_retractions r
ON {sql.match_condition("l", "r", REPORT_COLUMNS, "IS NOT DISTINCT FROM")}"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each event key into the staging table."""
    database = create_database_with_staging(spark, data_dir)
    apply_corrections(
        database, STAGING_TABLE, read_dataset(spark, data_dir, "layoff_corrections")
    )
    return database.read(STAGING_TABLE)


LATEST_CORRECTIONS = f"""
SELECT * FROM layoff_corrections
WHERE company IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY {sql.normalize_columns(*EVENT_KEY)} ORDER BY issued_at DESC, correction_id DESC)"""

UPSERT_CORRECTIONS_SQL = f"""
WITH winners AS ({LATEST_CORRECTIONS})
SELECT l.* REPLACE (
    if(correction_id IS NULL, l.total_laid_off, w.total_laid_off) AS total_laid_off,
    if(correction_id IS NULL, l.percentage_laid_off, w.percentage_laid_off)
        AS percentage_laid_off),
    if(correction_id IS NULL, 'kept', 'updated') AS change_kind
FROM layoffs l LEFT JOIN winners w ON {sql.match_condition("l", "w", EVENT_KEY)}
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, issued_at), 'inserted' AS change_kind
FROM winners w ANTI JOIN layoffs l ON {sql.match_condition("l", "w", EVENT_KEY)}"""
