"""Scalability tests for the operators: query plan shape and partition balance under skew."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from scrubwell.functions.compare import dictionary_order
from scrubwell.operators.duplicates import number_rows, remove_duplicates
from scrubwell.operators.fill import fill_from_group
from scrubwell.operators.matching import delete_matching, semi_join
from scrubwell.operators.ordering import sort_by
from scrubwell.plans.recipes import clean
from scrubwell.queries import (
    analysis,
    audits,
    fills,
    inspection,
    profiles,
    standardizing,
)
from scrubwell.sources.datasets import read_dataset
from tests.support import max_partition_fraction, get_query_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_deduplication_applies_window_group_limit_before_single_shuffle(
    spark, small_dir
):
    operators = get_plan_operators(
        remove_duplicates(read_dataset(spark, small_dir, "layoffs"))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_numbering_full_rows_shuffles_once_without_normalized_key(spark, small_dir):
    numbered_df = number_rows(read_dataset(spark, small_dir, "layoffs"))
    operators = get_plan_operators(numbered_df)
    assert [operators.count(name) for name in ("Scan", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]
    assert (
        "_match"
        not in re.search(r"\) Exchange\n(Input.*)", get_query_plan(numbered_df))[1]
    )


def test_final_validation_plan_has_one_scan_per_cross_row_rule(spark, small_dir):
    assert (
        get_plan_operators(audits.validate_layoffs(spark, small_dir)).count("Scan") == 3
    )


def test_cleaning_avoids_python_udfs_and_cartesian_products(
    spark, small_dir, either_join
):
    plan = get_query_plan(clean(read_dataset(spark, small_dir, "layoffs")))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [standardizing.apply_label_rules, fills.fill_industry_from_peers]
)
def test_small_lookups_avoid_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_plan_operators(query(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (inspection.companies_with_leading_space, "StringStartsWith(company, )"),
        (inspection.rows_missing_measures, "IsNull(total_laid_off)"),
        (inspection.rows_missing_industry, "Or(IsNull(industry),EqualTo(industry,))"),
        (analysis.monthly_layoff_totals, "IsNotNull(percentage_laid_off)"),
        (
            profiles.value_shape_profile,
            "struct<percentage_laid_off:string,date:string>",
        ),
        (fills.conflicting_industries, "struct<company:string,industry:string>"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, query, pushed):
    assert pushed in get_query_plan(query(spark, small_dir))


@pytest.fixture(params=["copies of one row", "different rows of one key"])
def skewed(request, spark, no_broadcast, many_tasks):
    """Return a skewed DataFrame in which half of the rows share the same name."""
    id_col = col("id")
    is_hot_key = id_col % 2 == 0
    return spark.range(0, 320_000, 1, 32).select(
        when(is_hot_key, "hot").otherwise(id_col.cast("string")).alias("name"),
        lit(None).cast("string").alias("label"),
        (lit(0) if request.param.startswith("copies") else id_col).alias("figure"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: fill_from_group(df, "label", "name"), id="fill"),
        pytest.param(lambda df: semi_join(df, df, ["name"]), id="semi join"),
        pytest.param(
            lambda df: delete_matching(df, df.where("name = '1'"), ["name"]),
            id="delete",
        ),
        pytest.param(
            lambda df: semi_join(df, df, ["name"], True, dictionary_order),
            id="collated",
        ),
        pytest.param(number_rows, id="number whole rows"),
        pytest.param(lambda df: number_rows(df, ["name"]), id="number by key"),
        pytest.param(lambda df: sort_by(df, "name"), id="sort"),
    ],
)
def test_hot_key_is_spread_across_partitions(skewed, operator):
    assert max_partition_fraction(operator(skewed)) < 0.3
