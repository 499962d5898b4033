"""Staging copies of the raw table, which is treated as read-only."""

from pyspark.sql import DataFrame

from scrubwell.operators.duplicates import (
    count_duplicates,
    number_rows,
    remove_duplicates,
)
from scrubwell.operators.validation import require_valid
from scrubwell.schema import NUMBERED_REPORT_SCHEMA, REPORT_COLUMNS
from scrubwell.sources.database import Database, TableError
from scrubwell.sources.datasets import repartition_small_scan


def check_raw_not_overwritten(
    database: Database, raw_table: str, *target_tables: str
) -> None:
    """Raise ``TableError`` if writing to a target would modify the catalog table ``raw_table``."""
    for table in target_tables:
        if database.holds(table, raw_table):
            raise TableError(
                f"{database.qualified(table)} is the raw table {raw_table}"
            )


def copy_to_staging(database: Database, raw_table: str, staging_table: str) -> None:
    """Create ``staging_table`` with the schema and rows of the catalog table ``raw_table``."""
    check_raw_not_overwritten(database, raw_table, staging_table)
    database.create_like(staging_table, raw_table)
    database.insert(
        staging_table, repartition_small_scan(database.spark.table(raw_table))
    )


def reset_staging(database: Database, raw_table: str, staging_table: str) -> None:
    """Drop ``staging_table``, regardless of its state, and recreate it from ``raw_table``."""
    check_raw_not_overwritten(database, raw_table, staging_table)
    database.drop(staging_table)
    copy_to_staging(database, raw_table, staging_table)


def write_numbered_reports(database: Database, reports: DataFrame, table: str) -> None:
    """Create a table of all reports, with ``row_num`` numbering the rows of each duplicate group."""
    numbered_df = number_rows(reports.select(*REPORT_COLUMNS))
    database.create(table, NUMBERED_REPORT_SCHEMA)
    database.insert(table, numbered_df, columns=numbered_df.columns)


def write_deduplicated(database: Database, df: DataFrame, table: str) -> None:
    """Write deduplicated rows to ``table``, checking the files for duplicates before publishing."""
    draft = database.draft(table, remove_duplicates(df))
    require_valid(
        draft.rows, {"duplicate_row": count_duplicates}, database.qualified(table)
    )
    database.publish(draft)
