"""Streaming jobs that update a table after each micro-batch to reflect all data received so far.

Each function returns a writer that is ready to start. Batch processing is idempotent, which makes
restarts safe, and late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from scrubwell.functions.compare import row_key
from scrubwell.functions.text import is_missing
from scrubwell.operators.lookup import KEY
from scrubwell.operators.profile import stack_columns
from scrubwell.plans.checks import all_checks
from scrubwell.plans.increments import DEFAULT_BUCKETS, Buckets
from scrubwell.plans.job import CleaningJob
from scrubwell.plans.revisions import has_full_key, get_latest_corrections
from scrubwell.schema import CATEGORY_COLUMNS, EVENT_KEY
from scrubwell.session import run_concurrently
from scrubwell.sources.database import Database, TableError
from scrubwell.sources.scratch import materialize
from scrubwell.streaming.batches import for_each_batch

_SECONDS_PER_DAY = 86_400


def maintain_published_table(arrivals: DataFrame, job: CleaningJob) -> DataStreamWriter:
    """Incrementally update the published table of ``job`` to match a full run over all reports."""
    job.start_empty()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        job.merge(batch_df)

    return for_each_batch(arrivals, job.database, job.tables.published, process_batch)


def keep_current_figures(
    corrections: DataFrame,
    database: Database,
    table: str,
    quarantine: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Upsert the latest correction for each report into ``table``.

    Rows with incomplete keys go to ``quarantine``. Each batch reads only the buckets its keys
    map to, and rewrites only those in which it replaces an existing row.
    """
    tag = f"buckets {buckets}"
    database.create(table, corrections.schema, exist_ok=True, tag=tag, bucketed=True)
    database.create(quarantine, corrections.schema, exist_ok=True)
    if database.tag(table) != tag:
        raise TableError(
            f"{database.qualified(table)} is not stored in {buckets} buckets"
        )
    layout = Buckets(database, EVENT_KEY, buckets)

    def upsert(updates_df: DataFrame) -> None:
        matched_df = materialize(layout.matching(table, updates_df))
        changes = layout.changes(
            matched_df, get_latest_corrections(matched_df.unionByName(updates_df))
        )
        if changes.figures["rows"]:
            database.publish(
                layout.revised(table, changes.rows, changes.figures["stale"]), tag
            )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_concurrently(
            database.spark,
            lambda: database.append(
                quarantine, batch_df.filter(~has_full_key()), batch_name
            ),
            lambda: upsert(batch_df.filter(has_full_key())),
        )

    return for_each_batch(corrections, database, table, process_batch)


def keep_daily_quality(
    arrivals: DataFrame, database: Database, table: str
) -> DataStreamWriter:
    """Maintain counts of each data quality issue per UTC day of ``reported_at``.

    The state store holds one row per day.
    """
    checks = all_checks(arrivals) | {"missing_industry": is_missing(col("industry"))}
    check_names = (
        "missing_industry",
        "country_period",
        "unreadable_date",
        "no_measure",
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("reported_at") / _SECONDS_PER_DAY).cast("int")
    )
    daily_counts_df = arrivals.groupBy(utc_day.alias("report_day")).agg(
        count("*").alias("row_count"),
        *[count_if(checks[name]).alias(name) for name in check_names],
    )
    database.create(table, daily_counts_df.schema, exist_ok=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        database.replace(table, batch_df, tag=batch_name)

    return for_each_batch(daily_counts_df, database, table, process_batch, "complete")


def keep_new_labels(
    arrivals: DataFrame,
    history: DataFrame,
    database: Database,
    table: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataStreamWriter:
    """Maintain a table of incoming values that do not appear in the same column of ``history``.

    The state store holds one row per distinct value, so only those rows are anti-joined against
    the distinct values of ``history``, which are computed once, at call time.
    """
    history_values_df = stack_columns(history, columns).distinct()
    join_key = row_key(history_values_df, ["column_name", "value"]).alias(KEY)
    known_keys_df = materialize(history_values_df.select(join_key))
    label_counts_df = (
        stack_columns(arrivals, columns, keep=["delivery_id"])
        .filter(~is_missing(col("value")))
        .groupBy(join_key, "column_name")
        .agg(
            F.min("value").alias("label"),
            F.min("delivery_id").alias("first_delivery_id"),
            count("*").alias("row_count"),
        )
    )
    database.create(table, label_counts_df.drop(KEY).schema, exist_ok=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        database.replace(
            table,
            batch_df.join(known_keys_df, KEY, "left_anti").drop(KEY),
            tag=batch_name,
        )

    return for_each_batch(label_counts_df, database, table, process_batch, "complete")
