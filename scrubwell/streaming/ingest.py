"""Streaming jobs that append incoming rows to a table exactly once, even across restarts.

Each public function returns a writer that is ready to start. No watermarks are used, so late
data is never dropped.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, current_timestamp, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from scrubwell.functions.compare import row_key
from scrubwell.plans.loading import LoadTables
from scrubwell.plans.recipes import MAIN, build_industry_lookup
from scrubwell.schema import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from scrubwell.session import run_concurrently
from scrubwell.sources.csv_files import parse_files, parse_lines
from scrubwell.sources.database import Database
from scrubwell.streaming.batches import RocksDBStreamWriter, for_each_batch


def _append_all(
    database: Database, dfs_by_table: Mapping[str, DataFrame], batch_name: str
) -> None:
    tasks = [
        partial(database.append, table, df, batch_name)
        for table, df in dfs_by_table.items()
    ]
    run_concurrently(database.spark, *tasks)


def load_files(
    lines_df: DataFrame, database: Database, tables: LoadTables = LoadTables()
) -> DataStreamWriter:
    """Parse a stream of CSV files from ``read_lines`` and append the records to the raw table."""
    for table, df in tables.contents(parse_lines(lines_df, RAW_REPORT_SCHEMA)).items():
        database.create(table, df.schema, exist_ok=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _append_all(
            database,
            tables.contents(parse_files(batch_df, RAW_REPORT_SCHEMA)),
            batch_name,
        )

    return for_each_batch(lines_df, database, tables.raw, process_batch)


def stream_to_staging(
    arrivals: DataFrame, database: Database, table: str
) -> DataStreamWriter:
    """Append incoming rows to ``table`` unchanged."""
    database.create(table, arrivals.schema, exist_ok=True)
    return for_each_batch(arrivals, database, table, partial(database.append, table))


def pass_first_arrivals(
    arrivals: DataFrame,
    database: Database,
    table: str,
    columns: Sequence[str] = REPORT_COLUMNS,
    arrival: str = "delivery_id",
) -> DataStreamWriter:
    """Deduplicate on ``columns`` and append each distinct row with its first ``arrival`` value.

    The state store tracks the rows already seen, so a batch never reads the target table. State
    grows with the number of distinct rows, so it is keyed by a hash and stored on disk.

    ``dropDuplicates`` would keep an arbitrary duplicate, whereas this aggregation picks the
    minimum. A row is new if and only if its first and last occurrences are in the same batch.
    """
    dedup_key = to_json(array(row_key(arrivals, columns)))
    first_seen_df = (
        arrivals.withColumn("_batch_time", current_timestamp())
        .groupBy(unhex(sha2(dedup_key, 256)).alias("digest"))
        .agg(
            F.min(struct(arrival, *columns)).alias("first"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("first.*")
    )
    database.create(table, first_seen_df.schema, exist_ok=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not database.append(table, batch_df, batch_name):
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(
        first_seen_df, database, table, process_batch, "update", RocksDBStreamWriter
    )


def standardize_arrivals(
    arrivals: DataFrame,
    history: DataFrame,
    database: Database,
    table: str,
    quarantine: str,
) -> DataStreamWriter:
    """Standardize and append incoming reports, imputing missing industries from ``history`` only.

    The industry lookup is built once, at call time, and earlier output is never updated.
    """
    industry_lookup = build_industry_lookup(history)
    database.create(table, MAIN.usable(arrivals).schema, exist_ok=True)
    database.create(quarantine, arrivals.schema, exist_ok=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        dfs_by_table = {
            table: MAIN.standardize(batch_df, industry_lookup),
            quarantine: MAIN.quarantined(batch_df),
        }
        _append_all(database, dfs_by_table, batch_name)

    return for_each_batch(arrivals, database, table, process_batch)
