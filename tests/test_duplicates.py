"""Tests for row numbering, deduplication, sorting and ranking."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from scrubwell.functions.compare import collated, exact
from scrubwell.operators import duplicates, ordering
from scrubwell.queries import inspection, profiles
from scrubwell.sources.scratch import materialize
from tests.support import (
    to_multiset,
    collect_column,
    configured,
    reference_deduplicate,
    folded,
    nulls_first,
    get_query_plan,
    make_text_df,
)

words = st.sampled_from([None, "", "a", "A", "á", "a ", "b"])
small_tables = st.lists(
    st.tuples(words, st.sampled_from([None, -1, 2]), words), max_size=40
)
SCHEMA = "a string, n int, b string"


@given(small_tables, st.integers(1, 5))
def test_deduplicated_and_duplicate_rows_add_up_to_input(spark, rows, num_partitions):
    df = spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)
    deduped_df = duplicates.remove_duplicates(df)
    duplicate_rows = to_multiset(duplicates.find_row_duplicates(df).drop("row_num"))
    assert (
        to_multiset(deduped_df)
        == to_multiset(reference_deduplicate(rows))
        == to_multiset(duplicates.remove_duplicates(deduped_df))
    )
    assert to_multiset(reference_deduplicate(rows)) + duplicate_rows == to_multiset(
        rows
    )


@given(small_tables)
def test_row_numbers_on_partial_key_are_consecutive_across_partitions(
    spark, many_tasks, rows
):
    def group_key(row):
        return nulls_first([folded(row[0])])

    sorted_rows = sorted(
        rows, key=lambda row: (group_key(row), nulls_first([row[2], *row]))
    )
    expected = [
        (*row, row_num)
        for _, group_rows in groupby(sorted_rows, group_key)
        for row_num, row in enumerate(group_rows, start=1)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert to_multiset(duplicates.number_rows(df, ["a"], [col("b")])) == to_multiset(
        expected
    )


@pytest.mark.parametrize("skip", [0, 1])
def test_hot_and_regular_keys_are_numbered_consistently(spark, skip):
    values = ["HOT"] * 3 + ["hot"] * 25_000 + ["hót"] * 2
    expected = [(value, row_num) for row_num, value in enumerate(values, start=1)]
    for n in range(2_000):
        expected += [(f"Row {n}", 1), (f"row {n}", 2), (f"row {n}", 3)]
    numbered_df = duplicates.number_rows(
        make_text_df(spark, [value for value, _ in expected]), skip=skip
    )
    assert "Union" in get_query_plan(numbered_df)
    assert to_multiset(numbered_df) == to_multiset(
        row for row in expected if row[1] > skip
    )


@pytest.mark.parametrize("limit_in_map_tasks", ["1000", "1"])
def test_keeps_top_n_rows_per_key(spark, limit_in_map_tasks):
    df = spark.range(10).withColumn("key", col("id") % 2)
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_in_map_tasks}
    ):
        top_rows_df = duplicates.remove_duplicates(df, ["key"], [desc("id")], keep=2)
        assert sorted(collect_column(top_rows_df, "id")) == [6, 7, 8, 9]


@pytest.mark.parametrize(
    "operator", [duplicates.remove_duplicates, duplicates.count_copies]
)
def test_unique_rows_are_not_shuffled(spark, many_tasks, operator):
    df = spark.range(0, 1010, 1, 1).select((col("id") % 1000).alias("value"))
    rows = operator(df).select("value", spark_partition_id().alias("task")).collect()
    assert sorted(row.value for row in rows) == list(range(1000))
    assert len({row.task for row in rows if row.value >= 10}) == 1


def test_compare_function_determines_duplicates(spark):
    df = make_text_df(spark, ["Maß", "maß", "mass"])
    assert duplicates.remove_duplicates(df, compare=exact).count() == 3
    assert duplicates.remove_duplicates(df).count() == 2
    deduped_df = duplicates.remove_duplicates(df, compare=collated("UNICODE_CI_AI"))
    assert (collect_column(deduped_df, "value"), deduped_df.schema) == (
        ["Maß"],
        df.schema,
    )


def test_unique_rows_are_not_shuffled_with_collation(spark, many_tasks, either_join):
    unique_rows = [(f"Firm {n}", "Łódź") for n in range(200)]
    duplicate_rows = [
        ("Straße", "Łódź"),
        ("STRASSE", "lodz"),
        ("strasse", "Łódź"),
        (None, ""),
        (None, ""),
    ]
    df = materialize(
        spark.createDataFrame(
            unique_rows + duplicate_rows, "name string, town string"
        ).coalesce(1)
    )
    deduped_df = duplicates.remove_duplicates(df, compare=collated("UNICODE_CI_AI"))
    rows = deduped_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [*unique_rows, ("STRASSE", "lodz"), (None, "")]
    )
    [partition_id] = {row.task for row in rows if row[:2] in unique_rows}
    assert sum(row.task == partition_id for row in rows) == len(unique_rows)


def test_deduplication_preserves_columns_of_any_type(spark):
    rows = [("a", 1.5, {"x": 1}, [1]), ("A", 1.5, {"y": 2}, [2])]
    df = spark.createDataFrame(
        rows, "k string, d double, m map<string, int>, l array<int>"
    )
    assert duplicates.remove_duplicates(df, ["k", "d"]).collect() == rows[1:]


def test_expand_range_chunks_long_ranges_without_gaps(spark):
    ranges = [(1, 0), (5, 5), (1, 4), (1, 5), (3, 18)]
    df = spark.createDataFrame(ranges, "first long, last long")
    expanded_df = ordering.expand_range(df, col("first"), col("last"), "n", chunk=4)
    assert to_multiset(expanded_df) == to_multiset(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )


COLLATION_ORDER = [
    None,
    "",
    "\ta",
    " b",
    "-a",
    ".",
    "1",
    "a",
    "a b",
    "a-b",
    "Áb",
    "B",
    "я",
]


def test_sorting_uses_collation_order(spark, many_tasks):
    df = make_text_df(spark, reversed(COLLATION_ORDER)).select(
        lit(0).alias("other"), "value"
    )
    assert collect_column(ordering.sort_by(df, "value"), "value") == COLLATION_ORDER
    assert collect_column(ordering.sort_by_position(df, 2), "value") == COLLATION_ORDER
    positions_df = ordering.add_position(df, "value").orderBy("sort_position")
    assert collect_column(positions_df, "value") == COLLATION_ORDER
    assert collect_column(positions_df, "sort_position") == list(
        range(1, len(COLLATION_ORDER) + 1)
    )
    with pytest.raises(ValueError, match="positions"):
        ordering.sort_by_position(df, 0)


def test_rank_ignores_case_and_accents(spark, many_tasks, either_join):
    expected = [
        (None, 1),
        (None, 1),
        ("a", 3),
        ("A", 3),
        ("á", 3),
        ("a", 3),
        ("a ", 7),
        ("B", 8),
    ]
    df = make_text_df(spark, [value for value, _ in expected])
    assert to_multiset(ordering.add_rank(df, "value", "rank")) == to_multiset(expected)


def test_finds_previous_row_across_partitions(spark, many_tasks):
    lagged_df = ordering.with_previous(
        spark.range(200), "previous", ["id"], col("id") % 3
    )
    expected = [(n, n - 3 if n >= 3 else None) for n in range(200)]
    assert to_multiset(lagged_df.select("id", "previous.id")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (inspection.sort_by_company, ["company_rank"]),
        (inspection.rows_missing_industry, ["industry"]),
        (profiles.distinct_labels, ["column_name", "sort_position"]),
        (profiles.preview_country_fix, ["sort_position"]),
    ],
)
def test_sorted_queries_return_rows_in_order(
    spark, odd_dir, many_tasks, query, columns
):
    sort_keys = [
        [row[name] for name in columns] for row in query(spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, key=nulls_first)
