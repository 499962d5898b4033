"""Tests for which companies are included in the lookup used to fill missing industries."""

from unittest import mock

from scrubwell.operators.fill import FillLookup
from scrubwell.plans.recipes import ALT, MAIN
from tests.support import Report, to_multiset, collect_column, make_reports_df


def get_donors_and_industries(spark, recipe, rows):
    with mock.patch.object(
        FillLookup, "fill", autospec=True, side_effect=FillLookup.fill
    ) as fill_spy:
        filled_df = recipe.standardize(make_reports_df(spark, rows))
    return to_multiset(fill_spy.call_args.args[0].lookup.entries), sorted(
        collect_column(filled_df, "industry")
    )


def test_lookup_only_includes_companies_with_missing_industry(spark):
    rows = [
        Report("Acme"),
        Report("ÁCME", industry=""),
        Report("Birch", industry="Food"),
    ]
    expected = to_multiset([("acme", "Retail")]), ["Food", "Retail", "Retail"]
    assert get_donors_and_industries(spark, MAIN, rows) == expected


def test_missing_industries_are_matched_on_trimmed_company_name(spark):
    rows = [
        Report("Acme "),
        Report(" Acme", industry=None),
        Report("Birch", industry="Food"),
    ]
    expected = to_multiset([("acme", "Retail")]), ["Food", "Retail", "Retail"]
    assert get_donors_and_industries(spark, ALT, rows) == expected
