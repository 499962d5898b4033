"""Row-level transformations that standardize values. They also work on streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, trim, when

from scrubwell.functions.compare import Comparison
from scrubwell.functions.dates import (
    DAY_FIRST_SHORT_YEAR,
    MONTH_FIRST,
    read_date,
    require_date,
)
from scrubwell.functions.numbers import read_share, share_status
from scrubwell.functions.text import fold, without_trailing
from scrubwell.operators.rows import is_one_of, starts_with, update_where


def trim_spaces(df: DataFrame, *columns: str) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return df.withColumns({name: trim(name) for name in columns})


def blank_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with null, so missing values have a single representation."""
    return df.withColumns({name: nullif(col(name), lit("")) for name in columns})


def strip_trailing(df: DataFrame, column: str, character: str = ".") -> DataFrame:
    """Remove all trailing occurrences of ``character``."""
    return update_where(df, column, without_trailing(col(column), character))


def canonicalize_values(
    df: DataFrame,
    column: str,
    variants: Mapping[str, Sequence[str]],
    compare: Comparison = fold,
) -> DataFrame:
    """Map each spelling in ``variants`` to its canonical label. Replacements do not chain."""
    value = col(column)
    for label, spellings in reversed(list(variants.items())):
        value = when(is_one_of(df, column, spellings, compare), label).otherwise(value)
    return update_where(df, column, value)


def canonicalize_prefix(
    df: DataFrame, column: str, prefix: str, label: str, compare: Comparison = fold
) -> DataFrame:
    """Replace every value that starts with ``prefix`` with ``label``."""
    return update_where(df, column, lit(label), starts_with(column, prefix, compare))


def parse_date(df: DataFrame, column: str, date_format: str = MONTH_FIRST) -> DataFrame:
    """Parse a string column as dates. Nulls are preserved; unparseable values fail the job."""
    return df.withColumn(column, require_date(col(column), date_format))


def parse_date_short_year(
    df: DataFrame, column: str, output_column: str = "parsed_date"
) -> DataFrame:
    """Add the date parsed as day/month/two-digit year (1970 to 2069), or null if unparseable."""
    return df.withColumn(output_column, read_date(col(column), DAY_FIRST_SHORT_YEAR))


def normalize_date_text(
    df: DataFrame, column: str, date_format: str = MONTH_FIRST
) -> DataFrame:
    """Reformat parseable dates as ISO date strings and leave all other values unchanged."""
    text = col(column)
    return df.withColumn(
        column, coalesce(read_date(text, date_format).cast("string"), text)
    )


def parse_share(
    df: DataFrame, column: str, value_column: str, status_column: str
) -> DataFrame:
    """Add the numeric value and parse status of a proportion such as ``.1`` or ``10%``."""
    text = col(column)
    return df.withColumns(
        {value_column: read_share(text), status_column: share_status(text)}
    )
