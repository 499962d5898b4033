"""Tests for fuzzy name matching against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
from scrubwell.operators.trigram_match import find_candidates
from scrubwell.queries.companies import approx_match_new_companies
from scrubwell.sources.datasets import read_dataset
from tests.support import to_multiset, collect_column, folded


def compute_expected_matches(incoming_names, existing_names):
    def build_trigram_sets(values):
        names = {folded(value).strip(" ") for value in values if value}
        return {
            n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names if len(n) > 2
        }

    trigrams_by_known_name = build_trigram_sets(existing_names)
    return to_multiset(
        (
            new_name,
            known_name,
            len(new_trigrams & known_trigrams) / len(new_trigrams | known_trigrams),
        )
        for new_name, new_trigrams in build_trigram_sets(incoming_names).items()
        if new_name not in trigrams_by_known_name
        for known_name, known_trigrams in trigrams_by_known_name.items()
        if 17 * len(new_trigrams & known_trigrams)
        >= 7 * (len(new_trigrams) + len(known_trigrams))
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_matches_have_perfect_precision_and_high_recall(
    request, spark, either_join, tables
):
    data_dir = request.getfixturevalue(tables)
    incoming_names, existing_names = (
        collect_column(
            read_dataset(spark, data_dir, table).select("company").distinct(), "company"
        )
        for table in ("layoff_deliveries", "layoffs")
    )
    expected = compute_expected_matches(incoming_names, existing_names)
    actual = to_multiset(approx_match_new_companies(spark, data_dir))
    assert expected and actual <= expected
    assert len(actual) >= 0.9 * len(expected)
