"""Test helpers and pure-Python reference implementations for verifying Spark results."""

import contextlib
import datetime
import io
import itertools
import re
import unicodedata
from collections import Counter, namedtuple
from unittest import mock

from pyspark.sql.functions import col

from scrubwell.schema import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from scrubwell.sources.database import Database
from scrubwell.sources.scratch import materialize

# All companies, locations and numbers in the tests are fictional.
Report = namedtuple(
    "Report",
    REPORT_COLUMNS,
    defaults=["Acme", "Austin", "Retail", 100, "0.1", "3/6/2023", "Seed", "Peru", 50],
)


def make_reports_df(spark, rows):
    return spark.createDataFrame(list(rows), RAW_REPORT_SCHEMA)


def make_text_df(spark, values, column_name="value"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def evaluate_expression(spark, column_fn, values):
    """Apply a column function to each string and return a dict of input to result."""
    return dict(
        make_text_df(spark, values).select("value", column_fn(col("value"))).collect()
    )


def to_multiset(rows):
    """Convert an iterable of rows or a DataFrame to a Counter for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def collect_column(df, column_name):
    return [row[column_name] for row in df.collect()]


def get_query_plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of the final stage."""
    sizes = collect_column(
        materialize(df).groupBy("_metadata.file_name").count(), "count"
    )
    return max(sizes) / sum(sizes)


@contextlib.contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a crash."""


@contextlib.contextmanager
def stopping(target, method, after_calls=0, finish_call=False):
    """Patch a method to raise ``Stop`` on every call after the first ``after_calls``.

    With ``finish_call``, the original method runs before the exception is raised.
    """
    original = getattr(target, method)
    call_counter = itertools.count()

    def failing_method(*args, **kwargs):
        if next(call_counter) < after_calls:
            return original(*args, **kwargs)
        if finish_call:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(target, method, failing_method):
        yield


def reopen_database(database):
    """Reopen the database with an empty catalog to simulate a new process."""
    for object_type in ("VIEW", "TABLE"):
        for _, name, is_temporary in database.spark.sql(
            f"SHOW {object_type}S IN {database.name}"
        ).collect():
            if not is_temporary:
                database.spark.sql(f"DROP {object_type} {database.name}.{name}")
    return Database(database.spark, database.name, database.location.uri)


def folded(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def nulls_first(row):
    return [(value is not None, value) for value in row]


def reference_deduplicate(rows):
    rows_by_key = {}
    for row in sorted(rows, key=nulls_first):
        rows_by_key.setdefault(tuple(map(folded, row)), row)
    return list(rows_by_key.values())


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and b[prefix_len + 1 :] == a[prefix_len + (len(a) == len(b)) :]


def reference_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(frozenset(edge).union(*overlapping))
    return set(components)


def reference_parse_date(text):
    match = re.fullmatch(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *", text or "")
    try:
        return match and datetime.date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def reference_clean_reports(rows):
    """Return the rows the main recipe is expected to publish and to quarantine."""
    deduplicated = reference_deduplicate(rows)
    published, quarantined = [], []
    for row in deduplicated:
        company_key = folded(row.company)
        company_rows = [
            r
            for r in deduplicated
            if company_key is not None and folded(r.company) == company_key
        ]
        industry = row.industry or min(
            (r.industry for r in company_rows if r.industry), default=None
        )
        if folded(industry) in ("crypto currency", "cryptocurrency"):
            industry = "Crypto"
        parsed_date = reference_parse_date(row.date)
        if row.date is not None and parsed_date is None:
            quarantined.append(row)
        elif row.total_laid_off is not None or row.percentage_laid_off is not None:
            country = row.country and row.country.rstrip(".")
            published.append(
                row._replace(industry=industry, country=country, date=parsed_date)
            )
    return published, quarantined
