"""Tests that disk I/O in the cleaning job and its audits stays proportional to table size."""

import re
from functools import partial
from unittest import mock

import pytest
from pyspark.sql.functions import col, format_string, input_file_name

from scrubwell.functions.text import fold
from scrubwell.operators import duplicates, fill
from scrubwell.operators.lookup import Touched
from scrubwell.queries import audits
from scrubwell.session import get_shuffle_partitions
from tests.support import Report, collect_column, get_query_plan, make_reports_df

REPORTS_WITH_INDUSTRY = [Report(f"Firm {n}") for n in range(200)]
REPORTS_MISSING_INDUSTRY = [
    row._replace(industry=None) for row in REPORTS_WITH_INDUSTRY
]


@pytest.fixture
def usual_tasks(spark, monkeypatch, many_tasks, no_broadcast):
    """Treat a few hundred rows as a large table and yield the session's shuffle partition count."""
    monkeypatch.setattr("scrubwell.session._ROWS_PER_TASK", 20)
    num_partitions = get_shuffle_partitions(spark)
    yield num_partitions
    assert get_shuffle_partitions(spark) == num_partitions


def test_dense_bitmap_keeps_false_positive_rate_low(spark):
    key_filter = Touched(spark.range(4_000), col("id"), buckets=2**16)
    assert key_filter.outside(spark.range(4_000)).isEmpty()
    assert key_filter.inside(spark.range(4_000, 104_000)).count() < 1_000


def test_unique_rows_skip_shuffle_despite_many_duplicates(spark, monkeypatch):
    # Use ten duplicates per bitmap entry to simulate a table with hundreds of millions of rows.
    monkeypatch.setattr(duplicates, "Touched", partial(Touched, buckets=2**16))
    unique_df = spark.range(110_000).select(
        format_string("Firm %d", "id").alias("name")
    )
    duplicates_df = spark.range(10_000).select(
        format_string("fírm %d", "id").alias("name")
    )
    df = unique_df.union(duplicates_df)
    _, candidates_df = duplicates._split_duplicate_candidates(df, df.columns, fold)
    assert 20_000 <= candidates_df.count() < 20_500
    deduplicated_df = duplicates.remove_duplicates(df)
    assert deduplicated_df.count() == 110_000
    assert deduplicated_df.exceptAll(unique_df).isEmpty()


def test_deduplication_normalizes_each_row_once_per_scan(spark):
    plan = get_query_plan(
        duplicates.remove_duplicates(make_reports_df(spark, REPORTS_WITH_INDUSTRY * 2))
    )
    assert plan.count("concat_ws(") == plan.count(") Scan ExistingRDD") == 2


def max_shuffle_partitions(df):
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", get_query_plan(df)))
    )


def test_duplicate_audit_scales_shuffle_partitions_with_table_size(
    spark, tmp_path, usual_tasks
):
    make_reports_df(
        spark, REPORTS_WITH_INDUSTRY + REPORTS_MISSING_INDUSTRY
    ).write.parquet(str(tmp_path / "layoffs.parquet"))
    duplicates_df = audits.duplicates_after_standardizing(spark, str(tmp_path))
    assert max_shuffle_partitions(duplicates_df) > usual_tasks
    assert collect_column(duplicates_df, "copies") == [2] * len(REPORTS_WITH_INDUSTRY)


def test_count_fillable_groups_only_companies_with_missing_values(spark):
    incomplete_rows = [
        Report(name, industry="") for name in ("FÍRM 1", "Firm 1", "Birch", None)
    ]
    df = make_reports_df(
        spark, [*REPORTS_WITH_INDUSTRY, *incomplete_rows, Report(None)]
    )
    with mock.patch.object(fill, "_with_key", wraps=fill._with_key) as with_key_spy:
        assert collect_column(
            fill.count_fillable(df, "industry", "company"), "fillable"
        ) == [2]
    companies = set(collect_column(with_key_spy.call_args.args[0], "company"))
    assert companies == {row.company for row in incomplete_rows}


def count_fill_tasks(job):
    """Count the tasks that wrote the Lima reports, which are the rows that had missing values."""
    filled_df = job.published().filter("location = 'Lima'")
    return filled_df.select(input_file_name()).distinct().count()
