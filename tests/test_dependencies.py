"""Tests for functional dependency profiling against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from scrubwell.operators import dependencies
from tests.support import to_multiset, folded, get_query_plan


def reference_dependency_metrics(rows, key_index, value_index):
    groups = defaultdict(list)
    for row in {tuple(map(folded, row)) for row in rows if row[key_index] is not None}:
        groups[row[key_index]].append(row[value_index])
    metrics = []
    for values in groups.values():
        if value_counts := Counter(
            value for value in values if value not in (None, "")
        ):
            has_conflict = len(value_counts) > 1
            missing_count = len(values) - value_counts.total()
            violation_count = value_counts.total() - max(value_counts.values())
            fillable_and_ambiguous = (
                (0, missing_count) if has_conflict else (missing_count, 0)
            )
            metrics.append(
                (
                    1,
                    has_conflict,
                    value_counts.total(),
                    violation_count,
                    *fillable_and_ambiguous,
                )
            )
    return map(sum, zip(*metrics))


@pytest.mark.parametrize("many_values", [1, 20, 1000])
def test_metrics_match_reference_for_any_cardinality_threshold(
    spark, monkeypatch, many_values
):
    monkeypatch.setattr(dependencies, "_MANY_VALUES", many_values)
    rng = random.Random(0)
    choices = (
        [None, "", "a", "Á", "b"],
        [None, "", *["hot"] * 100, *map(str, range(200))],
        [None, *range(12)],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(600)]
    df = spark.createDataFrame(rows, "label string, name string, figure int")
    assert to_multiset(dependencies.profile_dependencies(df)) == to_multiset(
        (
            df.columns[key_index],
            df.columns[value_index],
            *reference_dependency_metrics(rows, key_index, value_index),
        )
        for key_index, value_index in permutations(range(3), 2)
    )


def test_pairs_with_high_cardinality_column_are_not_shuffled(spark):
    df = spark.range(80_000).selectExpr("id", "id % 7 AS label")
    plan = get_query_plan(dependencies.profile_dependencies(df))
    assert not re.search(r"hashpartitioning\(.*\bvalue#", plan)
