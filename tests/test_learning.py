"""Tests for the models: held-out performance, target leakage and edge-case input."""

import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql.functions import lit
from scrubwell.learning.anomalies import find_placeholders, score_reports
from scrubwell.learning.head_counts import estimate_totals
from scrubwell.learning.industries import predict_industries
from scrubwell.learning.rule_suggestions import suggest_rules
from scrubwell.operators.labels import apply_label_rules
from scrubwell.schema import LABEL_COLUMNS
from scrubwell.sources.datasets import read_dataset
from tests.support import Report, to_multiset, collect_column, folded, make_reports_df


def get_reported_scores(predictions):
    return predictions.scorecard.model, predictions.scorecard.baseline


def majority_baseline_error(labels):
    return 1 - max(Counter(labels).values()) / len(labels)


def test_industry_predictions_beat_majority_class_baseline(spark, small_dir):
    result = predict_industries(read_dataset(spark, small_dir, "layoffs"))
    labeled_rows = [row for row in result.rows.collect() if row.known_label]
    model_error = fmean(row.predicted_label != row.known_label for row in labeled_rows)
    baseline_error = majority_baseline_error([row.known_label for row in labeled_rows])
    assert model_error < 0.5 * baseline_error
    assert get_reported_scores(result) == pytest.approx(
        (1 - model_error, 1 - baseline_error)
    )


def test_every_edge_case_company_gets_known_label_and_prediction(
    spark, odd_dir, either_join
):
    df = read_dataset(spark, odd_dir, "layoffs")
    rows_by_company = defaultdict(list)
    for row in df.filter("company IS NOT NULL").collect():
        rows_by_company[folded(row.company)].append(row)
    expected = {}
    for rows in rows_by_company.values():
        label_counts = Counter(
            filter(None, (folded(row.industry or "").strip(" ") for row in rows))
        )
        mode_label = min(
            label_counts, key=lambda label: (-label_counts[label], label), default=None
        )
        expected[min(row.company for row in rows)] = mode_label
    predictions = predict_industries(df).rows.collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected.items())
    assert {row.predicted_label for row in predictions} <= set(expected.values()) - {
        None
    }
    assert all(0 < row.confidence < 1 for row in predictions)


@pytest.mark.parametrize(
    ("stated", "predicted"),
    [
        (["Tea", "Oil"], ["oil", "tea"]),
        (["Tea", None], [None, "tea"]),
        ([" ", ""], [None, None]),
    ],
)
def test_industry_prediction_has_no_target_leakage(spark, stated, predicted):
    rows = [
        Report(company=name, industry=label) for name, label in zip("ab", stated)
    ] * 3
    predictions_df = predict_industries(make_reports_df(spark, rows)).rows
    assert (
        collect_column(predictions_df.orderBy("company"), "predicted_label")
        == predicted
    )


def test_all_attribute_values_of_a_company_are_used_as_features(spark):
    rows = [
        Report(company=f"t{n}", industry="Tea", location="Zenith") for n in range(9)
    ]
    rows += [
        Report(company=f"o{n}", industry="Oil", location=f"Well {n}") for n in range(12)
    ]
    rows += [
        Report(company="x", industry=None, location=location)
        for location in ("", "Alma", "Zenith")
    ]
    predictions_df = predict_industries(make_reports_df(spark, rows)).rows
    assert collect_column(
        predictions_df.filter("company = 'x'"), "predicted_label"
    ) == ["tea"]


def test_estimated_totals_beat_median_baseline(spark, small_dir):
    result = estimate_totals(read_dataset(spark, small_dir, "layoffs"))
    labeled_rows = result.rows.filter("total_laid_off > 0").collect()
    median_total = median(row.total_laid_off for row in labeled_rows)
    model_error = fmean(
        abs(math.log(row.estimated_total / row.total_laid_off)) for row in labeled_rows
    )
    baseline_error = fmean(
        abs(math.log(median_total / row.total_laid_off)) for row in labeled_rows
    )
    assert model_error < 0.4 * baseline_error
    assert get_reported_scores(result) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_total_does_not_leak_into_estimates_for_its_row_or_duplicates(spark, odd_dir):
    def get_estimates(total):
        duplicates_df = make_reports_df(
            spark, [Report(location="Marked", total_laid_off=total)] * 50
        )
        df = read_dataset(spark, odd_dir, "layoffs").union(duplicates_df)
        rows = estimate_totals(df).rows.collect()
        assert to_multiset(row[:9] for row in rows) == to_multiset(df) and len(
            to_multiset(rows)
        ) == len(to_multiset(df))
        assert all(0 < row.estimated_total < math.inf for row in rows)
        return [row.estimated_total for row in rows if row.location == "Marked"]

    assert get_estimates(3) == pytest.approx(get_estimates(90_000))


def test_distinguishes_placeholders_from_frequent_and_rare_real_values(spark):
    real_totals = [
        *range(1, 130),
        *[111, 100, 10] * 3,
        *range(1100, 1120),
        *[1500] * 5,
        40_000,
        None,
        -5,
    ]
    totals = (
        real_totals
        + [99_999, 88_888] * 6
        + [-1] * 50
        + [999, 5_000_000] * 3
        + [9_999_999]
    )
    rows = [
        Report(company=f"firm {n}", total_laid_off=total)
        for n, total in enumerate(totals)
    ]
    df = make_reports_df(spark, rows + [Report(total_laid_off=8888)] * 10)
    placeholders = [
        (-1, 50, "impossible"),
        (999, 3, "pattern"),
        (88_888, 6, "pattern"),
        (99_999, 6, "pattern"),
        (5_000_000, 3, "isolated"),
        (9_999_999, 1, "pattern"),
    ]
    assert to_multiset(find_placeholders(df).drop("column_name")) == to_multiset(
        placeholders
    )
    flagged_df = score_reports(df).filter("reason = 'placeholder_total'")
    assert to_multiset(flagged_df.groupBy("total_laid_off").count()) == to_multiset(
        row[:2] for row in placeholders
    )


def test_injected_data_entry_errors_rank_as_top_anomalies(spark, small_dir):
    base_report = Report(company="Steady", total_laid_off=40)
    injected_by_reason = {
        "total_at_odds": [base_report._replace(total_laid_off=4000)],
        "funds_at_odds": [
            base_report._replace(total_laid_off=None, funds_raised_millions=50_000_000)
        ],
        "impossible_total": [base_report._replace(total_laid_off=-5)],
        "impossible_share": [base_report._replace(percentage_laid_off="10")],
        "placeholder_total": [
            Report(company=name, total_laid_off=777_777) for name in "abc"
        ],
        "ordinary": [
            base_report._replace(total_laid_off=total) for total in range(36, 45)
        ],
    }
    tagged_rows = [
        row._replace(location=reason)
        for reason, rows in injected_by_reason.items()
        for row in rows
    ]
    df = read_dataset(spark, small_dir, "layoffs").union(
        make_reports_df(spark, tagged_rows)
    )
    scored_rows = score_reports(df).collect()
    assert to_multiset(row[:9] for row in scored_rows) == to_multiset(df)
    assert fmean(row.reason == "ordinary" for row in scored_rows) > 0.95
    for row in (row for row in scored_rows if row.location in injected_by_reason):
        assert row.reason == row.location
        assert row.anomaly_rank == 1 + sum(
            r.anomaly_score > row.anomaly_score for r in scored_rows
        )
        assert (row.anomaly_rank < 0.03 * len(scored_rows)) == (
            row.reason != "ordinary"
        )


def test_suggestions_recover_held_out_rules(spark, medium_dir):
    df, rules_df = (
        read_dataset(spark, medium_dir, name) for name in ("layoffs", "label_rules")
    )
    suggestions = suggest_rules(df, rules_df.filter(lit(False))).collect()
    label_by_spelling = {folded(rule.spelling): rule.new_label for rule in suggestions}
    held_out = {
        "crypto currency": "Crypto",
        "cryptocurrency": "Crypto",
        "banks": "Banking",
        "med.": "Medicine",
        "sofware": "Software",
        "u. veldmark": "United Veldmark",
        "round-a": "Round A",
    }
    assert held_out.items() <= label_by_spelling.items()
    assert not {"cryptography", "shipping", "sports", "round a", "round e"} & set(
        label_by_spelling
    )


def test_suggestions_use_existing_rules_and_can_be_appended(spark, odd_dir):
    countries = [
        "U.T.R.",
        "Peru",
        "Peru",
        "Peru.",
        "Old Name",
        "Old Name",
        "Old-Name",
        "Chile",
    ]
    df = make_reports_df(
        spark, [Report(company=str(n), country=c) for n, c in enumerate(countries)]
    )
    existing_rules = [
        (5, "country", "equals", "Tarn", "Upper Tarn Republic"),
        (9, "country", "prefix", "old n", "New Name"),
    ]
    rules_df = spark.createDataFrame(
        existing_rules, read_dataset(spark, odd_dir, "label_rules").schema
    )
    suggestions_df = suggest_rules(df, rules_df)
    assert to_multiset(
        suggestions_df.select("rule_id", "spelling", "new_label", "evidence")
    ) == to_multiset(
        [
            (10, "Old-Name", "New Name", "same_letters"),
            (11, "Peru.", "Peru", "same_letters"),
            (12, "U.T.R.", "Upper Tarn Republic", "abbreviation"),
        ]
    )
    extended_rules_df = rules_df.unionByName(suggestions_df.select(*rules_df.columns))
    relabeled_df = apply_label_rules(df, extended_rules_df, LABEL_COLUMNS)
    assert set(collect_column(relabeled_df, "country")) == {
        "Upper Tarn Republic",
        "Peru",
        "New Name",
        "Chile",
    }
    assert suggest_rules(df, extended_rules_df).isEmpty()


def test_suggestions_compare_full_labels_and_include_company_names(spark, odd_dir):
    rows = [Report(company="Northwind Traders", industry="Transportation")] * 40
    rows += [Report(company="Northwynd Traders", industry="Transport.")]
    rows += [Report(company="Northwind-Traders", industry=None)]
    for name in ("Alpha", "Birch", "Cedar", "Delta"):
        rows += [
            Report(name, industry=label)
            for label in ["Wind Energy"] * 2 + ["Energy (wind)"]
        ]
    rules_df = read_dataset(spark, odd_dir, "label_rules").limit(0)
    suggestions_df = suggest_rules(make_reports_df(spark, rows), rules_df)
    assert to_multiset(
        suggestions_df.select("spelling", "new_label", "evidence")
    ) == to_multiset(
        [
            ("Northwynd Traders", "Northwind Traders", "typing_slip"),
            ("Northwind-Traders", "Northwind Traders", "same_letters"),
            ("Transport.", "Transportation", "abbreviation"),
            ("Energy (wind)", "Wind Energy", "spelling_and_companies"),
        ]
    )
