"""The command line, for scheduled runs. A refused or invalid run exits with status 1."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException

from scrubwell.operators.validation import ValidationError, require_valid, validate
from scrubwell.plans.checks import all_checks, publication_checks
from scrubwell.plans.increments import DEFAULT_BUCKETS
from scrubwell.plans.job import STEPS, CleaningJob, Tables
from scrubwell.plans.loading import LoadTables, clean_files, repair_numbers
from scrubwell.plans.recipes import RECIPES
from scrubwell.queries.catalog import all_queries
from scrubwell.schema import CORRECTION_SCHEMA, RAW_REPORT_SCHEMA
from scrubwell.session import get_session
from scrubwell.sources.csv_files import load_raw, read_lines
from scrubwell.sources.database import Database, TableError
from scrubwell.streaming.batches import run_available_now, read_parquet_stream
from scrubwell.streaming.maintain import maintain_published_table

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scrubwell").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, TableError, ValidationError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _get_database(options: Options) -> Database:
    return Database(get_session(), options.database, options.location)


def _build_job(options: Options) -> CleaningJob:
    tables = Tables(
        **{role: getattr(options, f"{role}_table") for role in vars(Tables())}
    )
    recipe = RECIPES[options.recipe].collated(options.collation)
    return CleaningJob(
        _get_database(options), recipe, tables, options.strict, options.buckets or None
    )


def _print_summary(job: CleaningJob) -> None:
    for table in (job.tables.published, job.tables.quarantine):
        if job.database.exists(table):
            print(
                f"{job.database.name}.{table}: {job.database.read(table).count()} rows"
            )


def _clean_files(options: Options) -> None:
    """load a folder of CSV files, clean the reports and publish them"""
    job = _build_job(options)
    if not read_lines(job.database.spark, options.input).inputFiles():
        raise TableError(
            f"{options.input} holds no files, so the tables would be emptied"
        )
    tables = LoadTables(options.raw_table, options.rejected_table, options.report_table)
    clean_files(job, options.input, tables, run_id=options.run_id)
    _print_summary(job)


def _clean_table(options: Options) -> None:
    """clean the reports of a catalog table and publish them"""
    job = _build_job(options)
    job.run(options.raw_table, options.run_id, options.until)
    _print_summary(job)


def _merge(options: Options) -> None:
    """merge newly delivered reports into the published table"""
    job = _build_job(options)
    job.start_empty()
    job.merge(
        load_raw(job.database.spark, options.input, RAW_REPORT_SCHEMA, options.format)
    )
    _print_summary(job)


def _retract(options: Options) -> None:
    """withdraw the quoted reports from the published table"""
    job = _build_job(options)
    job.retract(
        load_raw(job.database.spark, options.input, RAW_REPORT_SCHEMA, options.format)
    )
    _print_summary(job)


def _refresh(options: Options) -> None:
    """apply deliveries, retractions and corrected figures to the published table in one step"""
    job = _build_job(options)
    read_feed = partial(load_raw, job.database.spark, file_format=options.format)
    job.refresh(
        read_feed(options.deliveries, RAW_REPORT_SCHEMA),
        read_feed(options.retractions, RAW_REPORT_SCHEMA),
        read_feed(options.corrections, CORRECTION_SCHEMA),
    )
    _print_summary(job)


def _repair_dates(options: Options) -> None:
    """publish the quarantined reports whose date can mean only one day"""
    job = _build_job(options)
    job.repair_dates()
    _print_summary(job)


def _repair_lines(options: Options) -> None:
    """add the lines that were rejected only for how a number is written to the raw table"""
    tables = LoadTables(options.raw_table, options.rejected_table, options.report_table)
    repaired_df = repair_numbers(_get_database(options), tables).filter("repaired")
    print(f"{repaired_df.count()} lines repaired")


def _watch(options: Options) -> None:
    """keep the published table up to date with the Parquet files that land in a folder"""
    job = _build_job(options)
    writer = maintain_published_table(
        read_parquet_stream(job.database.spark, options.input, RAW_REPORT_SCHEMA), job
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    _print_summary(job)


def _validate(options: Options) -> None:
    """count a stored table's defects, and fail if it is unfit to be published"""
    reports_df = _get_database(options).read(options.table)
    validate(reports_df, all_checks(reports_df)).show(truncate=False)
    require_valid(reports_df, publication_checks(reports_df), options.table)


def _query(options: Options) -> None:
    """run a ready-made query over a folder of input tables"""
    result_df = all_queries()[options.name].run(get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=40)


def _list(options: Options) -> None:
    """list the ready-made queries"""
    for name, query in all_queries().items():
        print(f"{name}: {query.purpose}")


def _build_parser() -> argparse.ArgumentParser:
    database_args = argparse.ArgumentParser(add_help=False)
    database_args.add_argument(
        "--database", required=True, help="the database of the tables"
    )
    database_args.add_argument(
        "--location", help="its folder (default: in Spark's warehouse folder)"
    )

    job_args = argparse.ArgumentParser(add_help=False, parents=[database_args])
    for role, name in vars(Tables()).items():
        job_args.add_argument(f"--{role}-table", default=name, help=f"default: {name}")
    job_args.add_argument("--recipe", choices=RECIPES, default="main")
    job_args.add_argument(
        "--collation", help="compare text under this one, such as UNICODE_CI_AI"
    )
    job_args.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders per table, or 0 for just one",
    )
    job_args.add_argument(
        "--strict", action="store_true", help="fail on any unreadable date"
    )

    resume_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    resume_args.add_argument(
        "--run-id", help="give a stopped run's id again to resume it"
    )

    parser = argparse.ArgumentParser(prog="scrubwell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    clean_files_parser = add_command("clean-files", _clean_files, resume_args)
    clean_files_parser.add_argument(
        "--input", required=True, help="the folder of CSV files"
    )
    for load_parser in (
        clean_files_parser,
        add_command("repair-lines", _repair_lines, database_args),
    ):
        for role, name in vars(LoadTables()).items():
            load_parser.add_argument(
                f"--{role}-table", default=name, help=f"default: {name}"
            )

    clean_table_parser = add_command("clean-table", _clean_table, resume_args)
    clean_table_parser.add_argument(
        "--raw-table", required=True, help="any name that the catalog knows"
    )
    clean_table_parser.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="the last step to take"
    )

    feed_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    feed_args.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    for change_parser in (
        add_command("merge", _merge, feed_args),
        add_command("retract", _retract, feed_args),
    ):
        change_parser.add_argument(
            "--input", required=True, help="the file or folder of reports"
        )

    refresh_parser = add_command("refresh", _refresh, feed_args)
    for feed in ("deliveries", "retractions", "corrections"):
        refresh_parser.add_argument(
            f"--{feed}", required=True, help=f"the file or folder of {feed}"
        )

    add_command("repair-dates", _repair_dates, job_args)

    watch_parser = add_command("watch", _watch, job_args)
    watch_parser.add_argument("--input", required=True, help="the folder to watch")
    watch_parser.add_argument(
        "--every", help='such as "5 minutes" (default: catch up and exit)'
    )

    add_command("validate", _validate, database_args).add_argument(
        "--table", default=Tables.published
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    add_command("list", _list)
    return parser
