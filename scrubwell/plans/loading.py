"""Batch ingestion of a folder of CSV files into the raw table and then the published table."""

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from scrubwell.functions.compare import all_of
from scrubwell.functions.numbers import read_rounded
from scrubwell.plans.job import CleaningJob
from scrubwell.schema import RAW_REPORT_SCHEMA
from scrubwell.session import run_concurrently
from scrubwell.sources import csv_files
from scrubwell.sources.database import Database, TableError
from scrubwell.sources.scratch import scratch_scope, store


@dataclass(frozen=True)
class LoadTables:
    """Names of the output tables of a load."""

    raw: str = "layoffs"
    rejected: str = "layoffs_rejected_lines"
    report: str = "layoffs_load_report"

    def contents(self, parsed_df: DataFrame) -> dict[str, DataFrame]:
        """Map each table name to its rows from the parsed lines. The raw table comes last."""
        return {
            self.rejected: csv_files.get_rejected_lines(parsed_df),
            self.report: csv_files.build_load_report(parsed_df),
            self.raw: csv_files.get_loaded_records(parsed_df),
        }


def load_files(
    database: Database,
    folder: str,
    tables: LoadTables = LoadTables(),
    line_end: str | None = None,
    tag: str | None = None,
) -> None:
    """Overwrite the raw table with the well-formed lines of the files under ``folder``.

    Malformed lines and per-file line counts are written to separate tables. The load is
    idempotent. For incremental ingestion, use the streaming counterpart of the same name.
    """
    spark = database.spark
    with scratch_scope(spark):
        parsed_df = csv_files.parse_files(
            csv_files.read_lines(spark, folder, line_end), RAW_REPORT_SCHEMA
        )
        writes = [
            partial(database.draft, *item)
            for item in tables.contents(parsed_df).items()
        ]
        for draft in run_concurrently(spark, *writes):
            database.publish(draft, tag)


def repair_numbers(database: Database, tables: LoadTables = LoadTables()) -> DataFrame:
    """Repair lines rejected only for their number formatting and move them to the raw table.

    Returns every rejected ``line``, a ``repaired`` flag and, if repaired, its ``record``. The
    append's batch ID is a hash of its lines, so retrying an interrupted repair adds no duplicates.
    """
    fields = col("fields")
    currency_symbols = {"total_laid_off": "", "funds_raised_millions": "$"}
    numbers = {
        name: read_rounded(fields[name], symbol)
        for name, symbol in currency_symbols.items()
    }
    all_parsed = all_of(
        [fields[name].isNull() | number.isNotNull() for name, number in numbers.items()]
    )
    record = struct(
        *[
            numbers.get(name, fields[name]).alias(name)
            for name in RAW_REPORT_SCHEMA.names
        ]
    )

    rejected_df = database.read(tables.rejected)
    repair_result = store(
        rejected_df.withColumn(
            "fields", csv_files.split_fields(col("line"), RAW_REPORT_SCHEMA)
        )
        .withColumn("repaired", fields.isNotNull() & all_parsed)
        .select(
            *rejected_df.columns,
            "repaired",
            when(col("repaired"), record).alias("record"),
        ),
        digest=F.sum(
            when(col("repaired"), xxhash64("file", "line").cast("decimal(28)"))
        ),
    )
    if (digest := repair_result.figures["digest"]) is not None:
        repaired_df = repair_result.rows.filter("repaired").select("record.*")
        database.append(tables.raw, repaired_df, batch=f"repair{digest}")
        unrepaired_df = repair_result.rows.filter("NOT repaired").select(
            *rejected_df.columns
        )
        database.replace(tables.rejected, unrepaired_df, database.tag(tables.rejected))
    return repair_result.rows.select("line", "repaired", "record")


def clean_files(
    job: CleaningJob,
    folder: str,
    tables: LoadTables = LoadTables(),
    line_end: str | None = None,
    run_id: str | None = None,
) -> None:
    """Load the files under ``folder`` and run ``job`` on them. Reuse a ``run_id`` to resume."""
    table_names = [name.lower() for name in astuple(tables) + astuple(job.tables)]
    if len(set(table_names)) < len(table_names):
        raise TableError(f"each table needs a name of its own: {table_names}")
    tag = run_id and f"run {run_id} of {folder}"
    if tag is None or job.database.tag(tables.raw) != tag:
        load_files(job.database, folder, tables, line_end, tag)
    job.run(job.database.expose(tables.raw), run_id and f"{run_id} from {folder}")
