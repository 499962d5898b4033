"""Tests for lookups, fills, multi-column matching and upserts with broadcast and salted joins."""

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from scrubwell.functions.compare import collated
from scrubwell.operators import fill, matching
from scrubwell.operators.lookup import KEY, Lookup, Touched
from scrubwell.session import get_broadcast_threshold
from tests.support import (
    to_multiset,
    collect_column,
    configured,
    get_query_plan,
    make_text_df,
)


def create_name_label_df(spark, rows):
    return spark.createDataFrame(rows, "name string, label string")


@pytest.mark.parametrize("selective", [False, True])
def test_lookup_matches_native_joins(spark, either_join, selective):
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).when(id_col % 5 != 0, id_col % 40)
    df = spark.range(600).withColumn("key", join_key)
    lookup_df = spark.range(0, 60, 2).select(
        (id_col % 30).alias(KEY), id_col.alias("entry")
    )
    predicate = when(id_col % 7 != 0, id_col % 11 != 0)
    lookup = Lookup(lookup_df, selective)
    join_condition = (col("key") == col(KEY)) & predicate
    results = {
        "left": lookup.attach(df, col("key"), only=predicate),
        "inner": lookup.attach(df, col("key"), "inner", predicate),
        "left_semi": lookup.matching(df, col("key"), predicate),
        "left_anti": lookup.not_matching(df, col("key"), predicate),
    }
    for how, result_df in results.items():
        assert to_multiset(result_df) == to_multiset(
            df.join(lookup_df, join_condition, how).drop(KEY)
        ), how


def test_broadcast_decision_uses_in_memory_size_not_compressed_size(spark):
    lookup_df = spark.range(100).select(
        col("id").alias(KEY), repeat(lit("x"), 5000).alias("x")
    )
    assert Lookup(lookup_df).is_small
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert get_broadcast_threshold(spark) == 102_400
        lookup = Lookup(lookup_df)
        assert not lookup.is_small
        assert "SortMergeJoin" in get_query_plan(
            lookup.attach(spark.range(10), col("id"))
        )


def test_fills_missing_values_with_group_minimum(spark, either_join):
    expected = {
        ("a", "Sales"): "Sales",
        ("Á", "Health"): "Health",
        ("A", None): "Health",
        ("a", ""): "Health",
        (" a", ""): None,
        (None, "Legal"): "Legal",
        (None, None): None,
        ("", " "): " ",
        ("", None): " ",
    }
    filled_df = fill.fill_from_group(
        create_name_label_df(spark, list(expected) * 2), "label", "name", flag="filled"
    )
    expected_rows = [
        (name, new, not old and new is not None)
        for (name, old), new in expected.items()
    ]
    assert to_multiset(filled_df) == to_multiset(expected_rows * 2)
    assert to_multiset(fill.fill_from_group(filled_df, "label", "name")) == to_multiset(
        filled_df
    )


def test_fill_from_group_respects_collation(spark, either_join):
    df = create_name_label_df(
        spark, [("Maß", "Beer"), *[("MASS", None), ("máss", "")] * 50]
    )
    filled_df = fill.fill_from_group(
        df, "label", "name", compare=collated("UNICODE_CI_AI")
    )
    assert collect_column(filled_df, "label") == ["Beer"] * 101


def test_fill_with_mode_is_noop_when_all_values_are_missing(spark):
    assert collect_column(
        fill.fill_with_mode(make_text_df(spark, [None, ""]), "value"), "value"
    ) == [None, ""]
    assert collect_column(
        fill.fill_with_mode(make_text_df(spark, ["", *"bab"]), "value"), "value"
    ) == list("bbab")


def test_linked_group_fill_follows_links_through_names_without_rows(spark, either_join):
    df = create_name_label_df(
        spark,
        [("a", None), ("c", "Tea"), ("c", ""), ("d", "Oil"), ("e", ""), (None, "")],
    )
    links_df = create_name_label_df(
        spark,
        [("A", "b"), ("c", "B"), ("c", "d"), ("d", "a"), ("e", None), (None, "d")],
    )
    assert to_multiset(
        fill.fill_from_linked_groups(df, "label", "name", links_df)
    ) == to_multiset(
        [
            ("a", "Oil", "family"),
            ("c", "Tea", "stated"),
            ("c", "Tea", "name"),
            ("d", "Oil", "stated"),
            ("e", None, "none"),
            (None, None, "none"),
        ]
    )


@pytest.mark.parametrize(("null_safe", "matches"), [(False, 3), (True, 4)])
def test_semi_join_and_delete_matching_are_complementary(
    spark, either_join, null_safe, matches
):
    rows = [("a", "x"), ("A", "x"), ("b", ""), ("a", None), ("b", None), ("a", "")]
    df = create_name_label_df(spark, rows)
    other_df = create_name_label_df(spark, [("á", "X"), ("b", ""), ("a", None)] * 2)
    assert to_multiset(
        matching.semi_join(df, other_df, df.columns, null_safe)
    ) == to_multiset(rows[:matches])
    assert to_multiset(
        matching.delete_matching(df, other_df, df.columns, null_safe)
    ) == to_multiset(rows[matches:])


def test_bitmap_filter_has_no_false_negatives_and_never_splits_a_key(
    spark, no_broadcast
):
    key = col("id") % 100
    df = spark.range(1000)
    key_filter = Touched(spark.range(3), key, buckets=8)
    inside_ids = collect_column(key_filter.inside(df), "id")
    outside_ids = collect_column(key_filter.outside(df), "id")
    assert sorted(inside_ids + outside_ids) == list(range(1000)) and outside_ids
    assert (
        {0, 1, 2}
        < {n % 100 for n in inside_ids}
        == set(range(100)) - {n % 100 for n in outside_ids}
    )
    assert "SortMergeJoin" not in get_query_plan(key_filter.outside(df))


def test_bitmap_filter_has_few_false_positives(spark):
    key_filter = Touched(spark.range(0, 1_000_000, 10), col("id"))
    assert 100_000 <= key_filter.inside(spark.range(1_000_000)).count() < 103_000


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, either_join):
    df = create_name_label_df(
        spark, [("a", "old"), ("A", "old"), ("b", "old"), (None, "old")]
    )
    updates_df = create_name_label_df(spark, [("á", None), ("c", "new"), (None, "new")])
    merged_df = matching.upsert(
        df.withColumn("n", lit(1)), updates_df, ["name"], "status"
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            ("a", None, 1, "updated"),
            ("A", None, 1, "updated"),
            ("b", "old", 1, "kept"),
            (None, "old", 1, "kept"),
            ("c", "new", None, "inserted"),
        ]
    )
    rerun_df = matching.upsert(merged_df, updates_df, ["name"], "status")
    assert to_multiset(rerun_df.drop("status")) == to_multiset(merged_df.drop("status"))
