"""Tests that per-company aggregates on large tables use one shuffle and match small-table results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from scrubwell.learning import industries
from scrubwell.learning.head_counts import estimate_totals
from scrubwell.operators.groups import (
    repartition_excluding_hot_keys,
    with_group_aggregates,
)
from tests.support import (
    Report,
    to_multiset,
    collect_column,
    get_query_plan,
    make_reports_df,
)


def test_group_aggregates_use_one_shuffle_and_no_join(spark, no_broadcast):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 4), (None, 8)], "name string, n int"
    )
    totals_df = with_group_aggregates(df, col("name"), total=F.sum("n"))
    assert get_query_plan(totals_df).count(
        ") Exchange"
    ) == 1 and "Join" not in get_query_plan(totals_df)
    assert to_multiset(totals_df) == to_multiset(
        [("a", 1, 3), ("a", 2, 3), ("b", 4, 4), (None, 8, None)]
    )


def test_hot_key_is_aggregated_without_repartitioning(spark, no_broadcast):
    df = spark.range(40_000).select(least("id", lit(10_000)).alias("name"))
    repartitioned_df, _ = repartition_excluding_hot_keys(df, col("name"), 40_000)
    assert repartitioned_df.filter("name = 10000").isEmpty()
    sizes_df = (
        with_group_aggregates(df, col("name"), size=count("*")).groupBy("size").count()
    )
    assert to_multiset(sizes_df) == to_multiset([(1, 10_000), (30_000, 30_000)])


def test_label_counts_are_consistent_for_rare_and_frequent_features(spark):
    features_df = spark.range(30_006).selectExpr(
        "array('b', 'b', 'c', 'c', 'a', NULL)[int(id % 6)] AS known_label",
        "if(id < 6, 'rare', 'common') AS clue",
    )
    top_labels_df = (
        industries._with_top_labels(features_df)
        .groupBy("clue", "first", "second", "total")
        .count()
    )
    repetitions = {"rare": 1, "common": 5000}
    expected = [
        (feature, ("b", 2 * n), ("c", 2 * n), 5 * n, 6 * n)
        for feature, n in repetitions.items()
    ]
    assert to_multiset(top_labels_df) == to_multiset(expected)


def test_column_pruning_does_not_change_estimates(spark, request):
    rows = [
        Report(
            f"Firm {n % 3}",
            total_laid_off=n,
            date=str(n),
            funds_raised_millions=n % 4 or None,
        )
        for n in range(30)
    ]
    df = make_reports_df(spark, [*rows, Report(None, funds_raised_millions=None)])
    expected = sorted(collect_column(estimate_totals(df).rows, "estimated_total"))
    request.getfixturevalue("no_broadcast")
    pruned_df = estimate_totals(df, keep=()).rows
    assert pruned_df.columns == ["estimated_total"]
    assert sorted(collect_column(pruned_df, "estimated_total")) == pytest.approx(
        expected
    )
