"""Queries that load the CSV export, archived as one row per line in ``layoff_file_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scrubwell.plans.job import CleaningJob
from scrubwell.plans.loading import LoadTables, clean_files, load_files, repair_numbers
from scrubwell.queries.sql_parts import clean_reports
from scrubwell.schema import RAW_REPORT_SCHEMA
from scrubwell.sources import csv_files
from scrubwell.sources.database import Database
from scrubwell.sources.datasets import dataset_path, read_dataset
from scrubwell.sources.scratch import get_scratch_folder

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_PARSED_LINES = f"""(
    SELECT file_id, line_text,
        list_transform(regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1), lambda f: nullif(
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')), 'NULL')) AS fields,
        CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
            WHEN NOT regexp_full_match(line_text || ',', '({_FIELD_PATTERN},){{9}}') THEN 'bad_shape'
            WHEN len(list_filter([fields[4], fields[9]], lambda f: f IS NOT NULL AND (
                NOT regexp_full_match(f, '[+-]?[0-9]+') OR try_cast(f AS INT) IS NULL))) > 0
                THEN 'bad_integer'
            ELSE 'loaded' END AS outcome
    FROM layoff_file_lines)"""


def _restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    folder = get_scratch_folder(spark).fresh_child("export").uri
    csv_files.restore_files(
        read_dataset(spark, data_dir, "layoff_file_lines"), folder, RAW_REPORT_SCHEMA
    )
    return folder


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the raw table, quarantining malformed lines."""
    database = Database.temporary(spark)
    load_files(database, _restore_csv_folder(spark, data_dir), line_end="\n")
    return database.read(LoadTables.raw)


LOAD_RAW_FILES_SQL = f"""
SELECT fields[1] AS company, fields[2] AS location, fields[3] AS industry,
    try_cast(fields[4] AS INT) AS total_laid_off, fields[5] AS percentage_laid_off,
    fields[6] AS date, fields[7] AS stage, fields[8] AS country,
    try_cast(fields[9] AS INT) AS funds_raised_millions
FROM {_PARSED_LINES} WHERE outcome = 'loaded'"""


def clean_layoffs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and publish the CSV data, as the ``clean-files`` command does."""
    job = CleaningJob(Database.temporary(spark))
    clean_files(job, _restore_csv_folder(spark, data_dir), line_end="\n")
    return job.published()


CLEAN_LAYOFFS_FROM_FILES_SQL = f"""
WITH loaded AS ({LOAD_RAW_FILES_SQL}) SELECT * FROM {clean_reports("loaded")}"""


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, then repair lines rejected only because of number formatting."""
    database = Database.temporary(spark)
    load_files(database, _restore_csv_folder(spark, data_dir), line_end="\n")
    return repair_numbers(database).select(
        col("line").alias("line_text"), "repaired", "record.*"
    )


def _rounded_int_sql(field: str, currency_pattern: str = "") -> str:
    pattern = (
        f" *[+-]?{currency_pattern}([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)([.][0-9]+)? *"
    )
    decimal_expr = (
        f"try_cast(regexp_replace({field}, '[ ,$]', '', 'g') AS DECIMAL(38, 18))"
    )
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast(round({decimal_expr}) AS INT), NULL)"


REPAIR_REJECTED_LINES_SQL = f"""
WITH judged AS (
    SELECT *, {_rounded_int_sql("fields[4]")} AS total, {_rounded_int_sql("fields[9]", "[$]?")} AS funds,
        outcome = 'bad_integer' AND (fields[4] IS NULL OR total IS NOT NULL)
            AND (fields[9] IS NULL OR funds IS NOT NULL) AS repaired,
        if(repaired, fields, NULL) AS kept
    FROM {_PARSED_LINES} WHERE outcome LIKE 'bad%')
SELECT line_text, repaired, kept[1] AS company, kept[2] AS location, kept[3] AS industry,
    if(repaired, total, NULL) AS total_laid_off, kept[5] AS percentage_laid_off, kept[6] AS date,
    kept[7] AS stage, kept[8] AS country, if(repaired, funds, NULL) AS funds_raised_millions
FROM judged"""


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines in each file."""
    archive = read_dataset(spark, data_dir, "layoff_file_lines")
    lines = archive.withColumnRenamed("line_text", "line")
    parsed = csv_files.parse_lines(
        lines, RAW_REPORT_SCHEMA, is_header=col("line_no") == 1
    )
    return csv_files.build_load_report(parsed, by="file_id")


FILE_LOAD_REPORT_SQL = f"""
SELECT file_id, count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (outcome = 'bad_integer') AS bad_integer_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines
FROM {_PARSED_LINES} GROUP BY file_id"""


def load_delivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery files with the raw table's schema, ignoring extra columns."""
    path = dataset_path(data_dir, "layoff_deliveries")
    return csv_files.load_raw(spark, path, RAW_REPORT_SCHEMA, "parquet")


LOAD_DELIVERED_REPORTS_SQL = (
    "SELECT * EXCLUDE (delivery_id, reported_at) FROM layoff_deliveries"
)
