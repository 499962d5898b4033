"""Late-arriving changes to stored reports: corrections, retractions and new deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, desc_nulls_last, lit, when

from scrubwell.functions.compare import Comparison, all_not_null
from scrubwell.functions.dates import is_unparseable_date
from scrubwell.functions.text import fold
from scrubwell.operators.duplicates import remove_duplicates
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.operators.matching import delete_matching, semi_join, upsert
from scrubwell.operators.standardize import parse_date
from scrubwell.schema import (
    CORRECTION_SCHEMA,
    EVENT_KEY,
    REPORT_COLUMNS,
    TYPED_DELIVERY_SCHEMA,
)
from scrubwell.session import run_concurrently
from scrubwell.sources.database import Database
from scrubwell.sources.scratch import materialize, scratch_scope


def has_full_key() -> Column:
    """Return a predicate that is true when all event key columns are non-null."""
    return all_not_null(EVENT_KEY)


def get_latest_corrections(
    corrections: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """Return the latest correction per company, location and date; ties go to the highest ID."""
    newest_first = [desc("issued_at"), desc("correction_id")]
    valid_df = corrections.filter(has_full_key())
    return remove_duplicates(valid_df, EVENT_KEY, newest_first, compare=compare)


def build_corrected_reports(
    reports: DataFrame,
    retractions: DataFrame,
    corrections: DataFrame,
    compare: Comparison = fold,
) -> DataFrame:
    """Return the non-retracted reports with the latest corrections upserted.

    An unmatched correction is inserted as a new report, unless it refers to a retracted report.
    """
    match_args = (reports, retractions, REPORT_COLUMNS, True, compare)
    retracted_df = semi_join(*match_args).withColumn("withdrawn", lit(True))
    flagged_df = delete_matching(*match_args).unionByName(
        retracted_df, allowMissingColumns=True
    )
    updates_df = get_latest_corrections(corrections, compare).drop(
        "correction_id", "issued_at"
    )
    corrected_df = upsert(
        materialize(flagged_df), updates_df, EVENT_KEY, "change_kind", compare
    )
    return corrected_df.filter("withdrawn IS NULL").select(*REPORT_COLUMNS)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the last delivered report per company, location and date.

    Ties go to the latest ``reported_at``.
    """
    newest_first = [desc("delivery_id"), desc_nulls_last("reported_at")]
    return remove_duplicates(deliveries, EVENT_KEY, newest_first)


def apply_corrections(
    database: Database,
    table: str,
    corrections: DataFrame,
    quarantine: str = "corrections_without_key",
) -> None:
    """Upsert the latest corrections into ``table``, setting each row's ``change_kind``.

    Corrections with an incomplete key are appended to ``quarantine`` without duplicates.
    Reapplying the same corrections leaves the reports unchanged.
    """
    updates_df = get_latest_corrections(corrections).drop("correction_id", "issued_at")
    database.create(quarantine, CORRECTION_SCHEMA, exist_ok=True)

    def quarantine_incomplete() -> None:
        incomplete_df = corrections.filter(~has_full_key()).select(
            *CORRECTION_SCHEMA.names
        )
        database.append(quarantine, incomplete_df.subtract(database.read(quarantine)))

    def upsert_corrections() -> None:
        database.rewrite(
            table, lambda df: upsert(df, updates_df, EVENT_KEY, "change_kind")
        )

    with scratch_scope(database.spark):
        run_concurrently(database.spark, quarantine_incomplete, upsert_corrections)


def apply_retractions(
    database: Database, table: str, retractions: DataFrame, null_safe: bool = False
) -> None:
    """Delete every row of ``table`` that matches a report in ``retractions``.

    Without ``null_safe``, matching follows SQL ``IN`` semantics, so rows containing a null are kept.
    """
    with scratch_scope(database.spark):
        database.rewrite(
            table,
            lambda df: delete_matching(df, retractions, REPORT_COLUMNS, null_safe),
        )


def append_valid_deliveries(
    database: Database, table: str, deliveries: DataFrame
) -> DataFrame:
    """Append the deliveries that have no unparseable dates to ``table``, with ``date`` parsed.

    Each delivery is appended atomically and at most once. Returns one validation result per
    delivery; ``stored_rows`` is its row count in the table after the append.
    """
    delivery_id = col("delivery_id")
    invalid_date = when(is_unparseable_date(col("date")), col("date"))
    validation_df = materialize(
        deliveries.groupBy(delivery_id.alias(KEY)).agg(
            count("*").alias("row_count"),
            count(invalid_date).alias("unreadable_rows"),
            (count(invalid_date) == 0).alias("accepted"),
            F.min(invalid_date).alias("bad_example"),
        )
    )

    def count_stored_rows() -> DataFrame:
        return database.read(table).groupBy(delivery_id.alias(KEY)).count()

    database.create(table, TYPED_DELIVERY_SCHEMA, exist_ok=True)
    ids_to_append = Lookup(
        validation_df.filter("accepted")
        .join(count_stored_rows(), KEY, "left_anti")
        .select(KEY)
    )
    database.append(
        table, parse_date(ids_to_append.matching(deliveries, delivery_id), "date")
    )
    return validation_df.join(count_stored_rows(), KEY, "left").select(
        col(KEY).alias("delivery_id"),
        "row_count",
        "unreadable_rows",
        "accepted",
        coalesce("count", lit(0)).alias("stored_rows"),
        "bad_example",
    )
