"""Readers for the input tables, which are stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores, ahead of expensive per-row work.

    Larger tables already have enough partitions and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
