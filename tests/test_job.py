"""Tests for the cleaning job's output, input rejection, restarts and merges."""

from dataclasses import replace
from datetime import date

import pytest
from scrubwell.plans import revisions
from scrubwell.plans.recipes import ALT, clean
from scrubwell.schema import DELIVERY_SCHEMA
from scrubwell.sources.datasets import read_dataset
from tests.support import Report, to_multiset, make_reports_df

NULL_MEASURES = {"total_laid_off": None, "percentage_laid_off": None}

# Pairs of (raw row, changes expected from the main recipe). None means the row is dropped.
GOLDEN_CASES = [
    (Report(), {}),
    (Report(), None),
    (Report(company="ÁCME"), None),
    (Report(company=" Acme", industry=None), {}),
    (Report(company="Birch", country="Norway"), {}),
    (Report(company="Birch", country="Sweden"), {}),
    (Report(company="Cedar", total_laid_off=None, date=None), {"date": None}),
    (Report(company="Cedar", total_laid_off=None, date=None), None),
    (
        Report(company="Dune", industry="Travel", date=" 05/05/2020"),
        {"date": date(2020, 5, 5)},
    ),
    (
        Report(company="Dune", industry="", country="Peru.."),
        {"industry": "Travel", "country": "Peru"},
    ),
    (
        Report(company="Elm", industry="", country="U.K."),
        {"industry": None, "country": "U.K"},
    ),
    (Report(company="Fir", industry="Crypto Currency"), {"industry": "Crypto"}),
    (Report(company="Fir", industry="cryptocurrency"), {"industry": "Crypto"}),
    (Report(company="Gale", industry="Health", **NULL_MEASURES), None),
    (Report(company="Gale", industry=None), {"industry": "Health"}),
    (Report(company="Gale", industry="Sales"), {}),
    (Report(company=None, industry="Legal"), {}),
    (Report(company=None, industry=None), {}),
    (Report(company="Holm", industry="Cryptography"), {}),
    (Report(company="Ivy", date="2023-03-06"), None),
    (Report(company="IVY", date="2023-03-06"), None),
]
RAW_ROWS = [row for row, _ in GOLDEN_CASES]
EXPECTED_PUBLISHED = [
    row._replace(**{"date": date(2023, 3, 6)} | changes)
    for row, changes in GOLDEN_CASES
    if changes is not None
]
EXPECTED_QUARANTINED = [Report(company="IVY", date="2023-03-06")]


def write_raw_table(database, rows):
    database.replace("raw", make_reports_df(database.spark, rows))
    return database.qualified("raw")


def read_outputs(job):
    return to_multiset(job.published()), to_multiset(
        job.database.read(job.tables.quarantine)
    )


def test_alt_recipe_differs_from_main_recipe_as_expected(spark):
    def select_company_and_industry(rows):
        return to_multiset(
            (company, industry) for company, _, industry, *_ in rows.elements()
        )

    published = to_multiset(clean(make_reports_df(spark, RAW_ROWS), ALT))
    assert select_company_and_industry(
        published - to_multiset(EXPECTED_PUBLISHED)
    ) == to_multiset(
        [("Acme", "Retail"), ("IVY", "Retail"), ("Holm", "crypto")]
        + [("Fir", "crypto")] * 2
    )
    assert published.total() == len(EXPECTED_PUBLISHED) + 1


def test_apply_corrections_is_idempotent(spark, database, odd_dir):
    corrections_df = read_dataset(spark, odd_dir, "layoff_corrections")
    database.replace("stored", read_dataset(spark, odd_dir, "layoffs"))
    revisions.apply_corrections(database, "stored", corrections_df, "set_aside")
    first_run_rows = to_multiset(database.read("stored").drop("change_kind"))
    revisions.apply_corrections(database, "stored", corrections_df, "set_aside")
    assert to_multiset(database.read("stored").drop("change_kind")) == first_run_rows
    null_key_df = corrections_df.filter(
        "company IS NULL OR location IS NULL OR date IS NULL"
    )
    assert (
        to_multiset(database.read("set_aside"))
        == to_multiset(null_key_df.distinct())
        != to_multiset([])
    )


def test_delivery_append_is_atomic_and_idempotent(spark, database):
    delivery_dates = [(1, "3/6/2023"), (1, None), (2, "3/6/2023"), (2, "")]
    deliveries_df = spark.createDataFrame(
        [(n, None, *Report(date=d)) for n, d in delivery_dates], DELIVERY_SCHEMA
    )
    for _ in range(2):
        validation_df = revisions.append_valid_deliveries(
            database, "typed", deliveries_df
        )
        assert to_multiset(validation_df) == to_multiset(
            [(1, 2, 0, True, 2, None), (2, 2, 1, False, 0, "")]
        )
    stored_df = database.read("typed").select("delivery_id", "date")
    assert to_multiset(stored_df) == to_multiset([(1, date(2023, 3, 6)), (1, None)])
