"""Tests for the command-line interface."""

import pytest

from scrubwell.cli import main
from scrubwell.schema import REPORT_COLUMNS
from tests.odd_tables import csv_line
from tests.support import Report, collect_column, make_reports_df

ROWS = [Report(country="Peru."), Report(country="PERU."), Report(date="soon")]


@pytest.fixture
def run(database):
    def run_command(command, *args):
        database_args = [
            "--database",
            database.name,
            "--location",
            database.location.uri,
        ]
        return main([command, *database_args, *map(str, args)])

    return run_command


@pytest.fixture
def export(tmp_path):
    lines = [",".join(REPORT_COLUMNS), *map(csv_line, ROWS), "3 rows"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    return tmp_path


def test_clean_files_publishes_with_custom_table_names(run, database, export, capsys):
    table_args = ["--raw-table", "loaded", "--published-table", "ready"]
    for _ in range(2):
        assert run("clean-files", "--input", export, *table_args) == 0
        assert f"{database.name}.ready: 1 rows" in capsys.readouterr().out
    assert collect_column(database.read("ready"), "country") == ["PERU"]
    assert collect_column(database.read("layoffs_rejected_lines"), "line") == ["3 rows"]
    assert run("validate", "--table", "ready") == 0
    assert run("validate", "--table", "loaded") == 1


def test_failed_run_exits_nonzero_and_resumes_with_same_run_id(
    run, database, export, capsys
):
    assert run("clean-files", "--input", export, "--run-id", "monday", "--strict") == 1
    assert "unreadable_date: 1" in capsys.readouterr().err
    assert not database.exists("layoffs_clean")
    files = [
        database.read(table).inputFiles() for table in ("layoffs", "layoffs_distinct")
    ]
    assert run("clean-files", "--input", export, "--run-id", "monday") == 0
    assert files == [
        database.read(table).inputFiles() for table in ("layoffs", "layoffs_distinct")
    ]


def test_missing_or_empty_input_dir_publishes_nothing(run, database, tmp_path):
    assert run("clean-files", "--input", tmp_path) == 1
    assert run("clean-files", "--input", tmp_path / "missing") == 1
    assert not database.exists("layoffs_clean")


@pytest.mark.parametrize("command", ["merge", "watch"])
def test_merges_new_reports_into_cleaned_table(spark, run, database, tmp_path, command):
    database.replace("raw", make_reports_df(spark, [Report(industry=None)]))
    make_reports_df(spark, [Report()]).write.parquet(str(tmp_path / "new"))
    assert run("clean-table", "--raw-table", f"{database.name}.raw") == 0
    assert run(command, "--input", tmp_path / "new") == 0
    assert collect_column(database.read("layoffs_clean"), "industry") == [
        "Retail",
        "Retail",
    ]


def test_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "null_profile: Count the nulls" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "null_profile",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9
