"""Tests that label rule evidence is collected without shuffling rows that cannot yield a rule."""

from scrubwell.learning import rule_suggestions
from tests.support import Report, to_multiset, get_query_plan, make_reports_df


def test_finds_most_frequent_cooccurring_label_per_company_without_join(spark):
    labels_by_company = {
        "Acme": ["Food", "Food", "Meals", None, None, None],
        "Birch": ["Tea"],
    }
    rows = [
        Report(name, industry=label)
        for name, labels in labels_by_company.items()
        for label in labels
    ]
    rows += [
        Report(" ACME", industry="Tea"),
        Report(None, industry="Tea"),
        Report(None),
    ]
    cooccurrences_df = rule_suggestions._find_cooccurring_labels(
        make_reports_df(spark, rows), ["industry"]
    )
    assert "Join" not in get_query_plan(cooccurrences_df)
    expected_pairs = [("food", "meals"), ("meals", "food"), ("tea", "food")]
    assert to_multiset(cooccurrences_df) == to_multiset(
        (f"industry {a}", f"industry {b}", 1, 1) for a, b in expected_pairs
    )
