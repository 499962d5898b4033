"""Queries that backfill each streaming job by replaying its stored feed, with stops and restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scrubwell.plans.job import CleaningJob
from scrubwell.plans.loading import LoadTables
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.loading import LOAD_RAW_FILES_SQL
from scrubwell.queries.tables import LATEST_CORRECTIONS
from scrubwell.queries.workspace import STAGING_TABLE, deliveries, read_layoffs
from scrubwell.schema import (
    CATEGORY_COLUMNS,
    CORRECTION_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_REPORT_SCHEMA,
)
from scrubwell.sources.database import Database
from scrubwell.sources.datasets import read_dataset
from scrubwell.streaming import ingest, maintain
from scrubwell.streaming.replay import StreamingJob, replay_files, replay_table


def _replay_deliveries(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    replay_table(deliveries(spark, data_dir), DELIVERY_SCHEMA, "delivery_id", job)


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the raw table exactly once as they land in a directory."""
    database = Database.temporary(spark)
    archive = read_dataset(spark, data_dir, "layoff_file_lines")
    replay_files(
        archive, RAW_REPORT_SCHEMA, lambda lines: ingest.load_files(lines, database)
    )
    return database.read(LoadTables.raw)


STREAM_LOAD_FILES_SQL = LOAD_RAW_FILES_SQL


def stream_stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming reports to the staging table exactly once."""
    database = Database.temporary(spark)
    _replay_deliveries(
        spark,
        data_dir,
        lambda stream_df: ingest.stream_to_staging(stream_df, database, STAGING_TABLE),
    )
    return database.read(STAGING_TABLE)


STREAM_STAGE_DELIVERIES_SQL = "SELECT * FROM layoff_deliveries"


def stream_remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first occurrence of each report."""
    database = Database.temporary(spark)
    table = "first_arrivals"
    job = partial(ingest.pass_first_arrivals, database=database, table=table)
    _replay_deliveries(spark, data_dir, job)
    return database.read(table)


STREAM_REMOVE_DUPLICATES_SQL = f"""
SELECT delivery_id, {sql.REPORT_COLUMN_LIST} FROM layoff_deliveries
QUALIFY row_number() OVER (PARTITION BY {sql.NORMALIZED_ROW_KEY} ORDER BY delivery_id, {sql.REPORT_COLUMN_LIST}) = 1"""


def stream_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize incoming reports, filling missing industries from historical data."""
    database = Database.temporary(spark)
    table = "standardized"
    job = partial(
        ingest.standardize_arrivals,
        history=read_layoffs(spark, data_dir),
        database=database,
        table=table,
        quarantine="unreadable_dates",
    )
    _replay_deliveries(spark, data_dir, job)
    return database.read(table).drop("reported_at")


STREAM_STANDARDIZE_SQL = f"""
SELECT delivery_id, {sql.REPORT_COLUMN_LIST} FROM {sql.standardize_reports("layoff_deliveries", donors="layoffs")}"""


def stream_clean_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main cleaning job as a stream, updating published rows as new reports arrive."""
    job = CleaningJob(Database.temporary(spark))
    _replay_deliveries(
        spark,
        data_dir,
        lambda stream_df: maintain.maintain_published_table(stream_df, job),
    )
    return job.published()


STREAM_CLEAN_LAYOFFS_SQL = f"SELECT * FROM {sql.clean_reports('layoff_deliveries')}"


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest correction per event key, handling late and duplicate records."""
    database = Database.temporary(spark)
    table = "current_figures"
    job = partial(
        maintain.keep_current_figures,
        database=database,
        table=table,
        quarantine="without_key",
    )
    corrections = read_dataset(spark, data_dir, "layoff_corrections")
    replay_table(corrections, CORRECTION_SCHEMA, "correction_id", job)
    return database.read(table)


STREAM_LATEST_CORRECTIONS_SQL = LATEST_CORRECTIONS


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type and day so that upstream problems are detected early."""
    database = Database.temporary(spark)
    table = "daily_quality"
    job = partial(maintain.keep_daily_quality, database=database, table=table)
    _replay_deliveries(spark, data_dir, job)
    return database.read(table)


STREAM_DAILY_QUALITY_SQL = f"""
SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day, count(*) AS row_count,
    count(*) FILTER ({sql.IS_MISSING_INDUSTRY}) AS missing_industry,
    count(*) FILTER (country LIKE '%.') AS country_period,
    count(*) FILTER ({sql.IS_UNPARSEABLE_DATE}) AS unreadable_date,
    count(*) FILTER ({sql.IS_MISSING_MEASURES}) AS no_measure
FROM layoff_deliveries GROUP BY report_day"""


def stream_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming industries, stages and countries that are not present in the raw table."""
    database = Database.temporary(spark)
    table = "new_labels"
    history = read_layoffs(spark, data_dir)
    job = partial(
        maintain.keep_new_labels, history=history, database=database, table=table
    )
    _replay_deliveries(spark, data_dir, job)
    return database.read(table)


STREAM_NEW_LABELS_SQL = sql.union_over_columns(
    CATEGORY_COLUMNS,
    f"""
    SELECT '$column' AS column_name, min($column) AS label, min(delivery_id) AS first_delivery_id,
        count(*) AS row_count
    FROM layoff_deliveries d ANTI JOIN layoffs l ON {sql.match_condition("d", "l", ("$column",))}
    WHERE $column <> '' GROUP BY {sql.normalize_columns("$column")}""",
)
