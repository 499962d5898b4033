"""Add, cast and drop columns. Use ``Database.rewrite`` to apply the changes to a stored table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, DateType

from scrubwell.functions.compare import is_string_column
from scrubwell.functions.dates import YEAR_FIRST, require_date


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise on unknown column names, which Spark's ``drop`` and ``withColumn`` silently accept."""
    if unknown := [name for name in columns if name not in df.columns]:
        raise ValueError(f"unknown columns {unknown}; there are {df.columns}")


def add_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Append a typed column that is null in every row."""
    if name.lower() in (existing.lower() for existing in df.columns):
        raise ValueError(f"there is a column {name!r} already")
    return df.withColumn(name, lit(None).cast(data_type))


def change_column_type(
    df: DataFrame, column: str, data_type: DataType | str
) -> DataFrame:
    """Cast a column in place, failing the job if any value cannot be converted.

    Strings are converted to dates only if they are a full year-month-day; a plain cast would also
    accept ``2023`` and trailing text.
    """
    require_columns(df, [column])
    value = col(column)
    target_type = (
        DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    )
    if target_type == DateType() and is_string_column(df, column):
        return df.withColumn(column, require_date(value, YEAR_FIRST))
    message = concat(
        lit(f"not a valid {target_type.simpleString()}: "), value.cast("string")
    )
    converted = coalesce(value.try_cast(target_type), raise_error(message))
    return df.withColumn(column, when(value.isNotNull(), converted))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, all of which must exist."""
    require_columns(df, columns)
    return df.drop(*columns)
