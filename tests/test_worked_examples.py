"""Tests for queries on a small synthetic dataset with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from scrubwell.queries.catalog import all_queries
from scrubwell.queries.profiles import towns_in_unusual_countries
from scrubwell.schema import DELIVERY_SCHEMA, RAW_REPORT_SCHEMA
from tests.support import Report, to_multiset, make_reports_df

MARCH_6 = date(2023, 3, 6)
MARCH_9 = date(2023, 3, 9)
NOON = datetime(2024, 1, 1, 12)

BASE_REPORT = Report()
UPPERCASE_COMPANY_REPORT = Report("ACME")
NULL_INDUSTRY_TRAILING_DOT_REPORT = Report(industry=None, country="Peru.")
TOYS_INDUSTRY_REPORT = Report(industry="Toys", total_laid_off=None, date="3/9/2023")
NULL_METRICS_REPORT = Report(
    industry="", total_laid_off=None, percentage_laid_off=None, date="3/13/2023"
)
LEADING_SPACE_REPORT = Report(
    " Acme", industry=None, total_laid_off=200, date="4/1/2023"
)
ISO_DATE_REPORT = Report("Birch", industry="", date="2023-03-06")
NULL_COMPANY_REPORT = Report(
    None, industry="CryptoCurrency", percentage_laid_off="", date=None
)

INPUT_TABLES = {
    "layoffs": (
        RAW_REPORT_SCHEMA,
        [
            BASE_REPORT,
            BASE_REPORT,
            UPPERCASE_COMPANY_REPORT,
            NULL_INDUSTRY_TRAILING_DOT_REPORT,
            TOYS_INDUSTRY_REPORT,
            NULL_METRICS_REPORT,
            LEADING_SPACE_REPORT,
            ISO_DATE_REPORT,
            NULL_COMPANY_REPORT,
        ],
    ),
    "layoff_retractions": (
        RAW_REPORT_SCHEMA,
        [
            BASE_REPORT,
            BASE_REPORT,
            UPPERCASE_COMPANY_REPORT,
            TOYS_INDUSTRY_REPORT,
            NULL_COMPANY_REPORT,
            NULL_COMPANY_REPORT,
        ],
    ),
    "layoff_deliveries": (
        DELIVERY_SCHEMA,
        [
            (1, NOON, *UPPERCASE_COMPANY_REPORT),
            (2, None, *UPPERCASE_COMPANY_REPORT),
            (2, NOON, *BASE_REPORT),
            (2, NOON, *NULL_INDUSTRY_TRAILING_DOT_REPORT),
        ]
        + [
            (1, None, *NULL_COMPANY_REPORT),
            (3, None, *NULL_COMPANY_REPORT),
            (1, None, *NULL_COMPANY_REPORT._replace(company="")),
        ],
    ),
    "company_aliases": (
        "former_name string, new_name string, noted_on date",
        [("acme", "Old", MARCH_6), ("Acme", "Zeta", MARCH_9), ("acme", "Mid", MARCH_9)]
        + [("acme", "Any", None), ("MID", "End", None), ("End", "END", MARCH_9)]
        + [("End", None, None), ("x", "y", None), ("y", "x", None)],
    ),
}

EXPECTED_VIOLATIONS = {
    "duplicate_row": (2, 1),
    "empty_industry": (2, 0),
    "null_industry": (2, 1),
    "fillable_industry": (2, 0),
    "crypto_variant": (1, 0),
    "country_period": (1, 0),
    "unreadable_date": (1, 0),
    "no_measure": (1, 0),
}

EXPECTED_RESULTS = {
    "validate_layoffs": [
        (dataset, rule, count)
        for rule, counts in EXPECTED_VIOLATIONS.items()
        for dataset, count in zip(("raw", "clean"), counts)
    ],
    "raw_row_outcomes": [
        (*row, "kept")
        for row in (
            UPPERCASE_COMPANY_REPORT,
            NULL_INDUSTRY_TRAILING_DOT_REPORT,
            TOYS_INDUSTRY_REPORT,
            LEADING_SPACE_REPORT,
            NULL_COMPANY_REPORT,
        )
    ]
    + [(*BASE_REPORT, "duplicate")] * 2
    + [(*NULL_METRICS_REPORT, "no_measure"), (*ISO_DATE_REPORT, "unreadable_date")],
    "value_change_log": [
        ("industry", None, "Retail", 1),
        ("industry", "CryptoCurrency", "Crypto", 1),
        ("country", "Peru.", "Peru", 1),
    ],
    "compare_job_variants": [
        (*LEADING_SPACE_REPORT._replace(date=date(2023, 4, 1)), 1, 0),
        (*Report(total_laid_off=200, date=date(2023, 4, 1)), 0, 1),
        (*Report("Birch", industry=None, date=MARCH_6), 0, 1),
        (*NULL_COMPANY_REPORT._replace(industry="Crypto"), 1, 0),
        (*NULL_COMPANY_REPORT._replace(industry="crypto"), 0, 1),
    ],
    "duplicates_after_standardizing": [
        (*UPPERCASE_COMPANY_REPORT._replace(date=MARCH_6), 2)
    ],
    "suspect_duplicate_review": [("ACME", "Retail", 100, "3/6/2023", 3, 1, "")],
    "candidate_key_profile": [
        ("company", 4, 1, 5, 6, 3),
        ("company_date", 6, 1, 3, 4, 1),
        ("site_date", 6, 1, 3, 4, 1),
        ("partial", 7, 1, 2, 3, 0),
        ("whole_row", 7, 1, 2, 3, 0),
    ],
    "keep_latest_per_key": [
        (2, NOON, *NULL_INDUSTRY_TRAILING_DOT_REPORT),
        (3, None, *NULL_COMPANY_REPORT),
        (1, None, *NULL_COMPANY_REPORT._replace(company="")),
    ],
    "group_repeated_reports": [("ACME", "Austin", MARCH_6, MARCH_9, 5, 100, 100)],
    "fill_candidates": [
        ("ACME", missing_kind, peer_industry, pair_count)
        for missing_kind in ("null", "empty")
        for peer_industry, pair_count in (("Retail", 3), ("Toys", 1), ("", 1))
    ]
    + [("Birch", "empty", "", 1)],
    "unfilled_companies": [(" Acme", 1, True), ("Birch", 1, False)],
    "conflicting_industries": [("ACME", 2, "Retail", "Retail", 2)],
    "spelling_variants": [
        ("company", "Acme", 5, "Acme"),
        ("company", "ACME", 1, "Acme"),
        ("company", " Acme", 1, "Acme"),
        ("country", "Peru", 8, "Peru"),
        ("country", "Peru.", 1, "Peru"),
    ],
    "value_shape_profile": [
        ("date", "9/9/9999", 6),
        ("date", "9/99/9999", 1),
        ("date", "9999-99-99", 1),
        ("date", None, 1),
        ("percentage_laid_off", "9.9", 7),
        ("percentage_laid_off", "", 1),
        ("percentage_laid_off", None, 1),
    ],
    "monthly_layoff_totals": [
        (date(2023, 3, 1), 3, 1, 200, 200),
        (date(2023, 4, 1), 1, 0, 200, 400),
    ],
    "top_companies_by_year": [(2023, "ACME", 200, 1), (2023, " Acme", 200, 1)],
    "layoff_totals_by_label": [
        ("industry", "Retail", 2, 200),
        ("industry", "Toys", 1, None),
        ("industry", None, 1, 200),
        ("industry", "Crypto", 1, 100),
        ("country", "Peru", 5, 500),
        ("stage", "Seed", 5, 500),
    ],
    "resolve_company_aliases": [
        ("Acme", "End", 2, 6),
        ("MID", "End", 1, 0),
        ("x", None, None, 0),
        ("y", None, None, 0),
    ],
    "repeated_retractions": [(*UPPERCASE_COMPANY_REPORT, 3), (*NULL_COMPANY_REPORT, 2)],
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in INPUT_TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    def run_query(name):
        return to_multiset(
            all_queries()[name].run(spark, str(data_dir)).drop("example")
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == to_multiset(EXPECTED_RESULTS[name])


def test_unusual_country_check_ignores_spelling_variants(spark, tmp_path):
    spellings = ["United Veldmark. ", "U. Veldmark", "UV", "ÚNITED-VELDMARK", "Veld"]
    spellings += ["..", "", None]
    rows = [
        Report(country=name)
        for name in ["United Veldmark"] * 13 + spellings + ["Peru"] * 2
    ]
    rows += [
        Report(location="Remote", country=name) for name in ("Peru", "Peru", "Chile")
    ]
    make_reports_df(spark, rows).write.parquet(f"{tmp_path}/layoffs.parquet")
    spark.createDataFrame(
        [(1, "country", "equals", "veld", "United Veldmark")],
        "rule_id long, column_name string, match_kind string, spelling string, new_label string",
    ).write.parquet(f"{tmp_path}/label_rules.parquet")
    flagged_df = towns_in_unusual_countries(spark, str(tmp_path))
    assert to_multiset(flagged_df) == to_multiset(
        [(*Report(country="Peru"), "United Veldmark", 0.9)] * 2
    )
