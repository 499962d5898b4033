"""Input table readers and temporary database setup shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from scrubwell.plans.staging import copy_to_staging
from scrubwell.sources.database import Database
from scrubwell.sources.datasets import dataset_path, read_dataset

STAGING_TABLE = "layoffs_staging"


def read_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layoff reports."""
    return read_dataset(spark, data_dir, "layoffs")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental reports delivered after the initial load of the raw table."""
    return read_dataset(spark, data_dir, "layoff_deliveries")


def with_raw_table(
    spark: SparkSession, data_dir: str, dataset_name: str = "layoffs"
) -> tuple[Database, str]:
    """Register a dataset in a new temporary database; return the database and the table's catalog name."""
    database = Database.temporary(spark)
    return database, database.link(dataset_name, dataset_path(data_dir, dataset_name))


def create_database_with_staging(
    spark: SparkSession, data_dir: str, dataset_name: str = "layoffs"
) -> Database:
    """Create a temporary database with a copy of the dataset stored in ``STAGING_TABLE``."""
    database, raw_table = with_raw_table(spark, data_dir, dataset_name)
    copy_to_staging(database, raw_table, STAGING_TABLE)
    return database
