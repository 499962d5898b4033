"""Tests for anomaly scoring when the per-company aggregates are too large to broadcast."""

from unittest import mock

from scrubwell.learning.anomalies import score_reports
from scrubwell.operators import lookup
from tests.support import Report, configured, make_reports_df


def test_scores_reports_without_salted_join(spark):
    rows = [Report(f"Firm {n % 1000}", date=str(n)) for n in range(5000)]
    rows.append(Report("Firm 7", total_laid_off=99999))
    with (
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}),
        mock.patch.object(lookup, "salted_join", side_effect=AssertionError),
    ):
        scored = score_reports(make_reports_df(spark, rows)).collect()
    anomalies = [
        (row.company, row.reason, row.anomaly_rank)
        for row in scored
        if row.reason != "ordinary"
    ]
    assert len(scored) == len(rows) and anomalies == [
        ("Firm 7", "placeholder_total", 1)
    ]
    assert {row.expected_total for row in scored} == {100.0}
