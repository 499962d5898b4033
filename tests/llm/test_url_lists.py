"""Tests for URL list validity intervals and the as-of join. All hosts and lists are fictitious."""

from datetime import UTC, date, datetime

from scrubwell.llm.url_lists import evaluate_captures, build_validity_intervals
from tests.support import to_multiset

URL_ENTRY_SCHEMA = "target string, action string, listed_on date, expires_on date"
CAPTURE_SCHEMA = "url string, fetched_at timestamp, expected boolean"


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_timestamp(day_of_month, hour=12):
    return datetime(2024, 1, day_of_month, hour, tzinfo=UTC)


URL_LIST_HISTORY = [
    ("bad.test", "block", day(5), None),
    ("bad.test", "block", day(5), None),
    ("BAD.test.", "remove", day(10), None),
    ("bad.test", "block", day(20), day(25)),
    ("good.bad.test", "allow", day(7), day(9)),
    ("https://www.mixed.test/ads/", "block", day(1), None),
    ("mixed.test/ads/fine", "allow", day(3), None),
    ("tie.test", "allow", day(2), None),
    ("tie.test", "block", day(2), day(3)),
    ("tie.test", "block", day(2), day(4)),
    ("stale.test", "block", day(9), day(9)),
    (None, "block", day(1), None),
    ("", "block", day(1), None),
    ("undated.test", "block", None, None),
    ("unknown.test", None, day(1), None),
    ("unknown.test", "ban", day(1), None),
]


def test_entry_is_valid_until_expired_or_superseded(spark):
    assert to_multiset(
        build_validity_intervals(
            spark.createDataFrame(URL_LIST_HISTORY, URL_ENTRY_SCHEMA)
        )
    ) == to_multiset(
        [
            ("bad.test", "block", day(5), day(10)),
            ("bad.test", "block", day(20), day(25)),
            ("good.bad.test", "allow", day(7), day(9)),
            ("mixed.test/ads", "block", day(1), None),
            ("mixed.test/ads/fine", "allow", day(3), None),
            ("tie.test", "block", day(2), day(4)),
        ]
    )


def test_captures_match_most_specific_entry_as_of_fetch_time(spark, either_join):
    captures = [
        ("http://bad.test/", make_timestamp(4, 23), True),
        ("http://bad.test/", make_timestamp(5, 0), False),
        ("http://bad.test/", make_timestamp(5, 0), False),
        ("http://bad.test/", make_timestamp(10, 0), True),
        ("HTTPS://me@WWW.Bad.Test:8080/x?y#z", make_timestamp(24), False),
        ("bad.test", make_timestamp(25), True),
        ("http://notbad.test/bad.test", make_timestamp(6), True),
        ("http://good.bad.test", make_timestamp(6), False),
        ("http://a.good.bad.test", make_timestamp(8), True),
        ("http://good.bad.test", make_timestamp(9), False),
        (
            "http://" + "a." * 5000 + "bad.test" + "/b" * 50_000,
            make_timestamp(6),
            False,
        ),
        ("http://mixed.test/ads/fine/1", make_timestamp(2), False),
        ("http://mixed.test/ads/fine/1", make_timestamp(3), True),
        ("http://mixed.test/ads?x=1", make_timestamp(3), False),
        ("http://mixed.test/adsorb", make_timestamp(3), True),
        ("http://[::1]:80/", make_timestamp(6), True),
        ("http://bad.test/", None, True),
        (None, make_timestamp(6), True),
        ("", make_timestamp(6), True),
    ]
    captures = spark.createDataFrame(captures, CAPTURE_SCHEMA)
    result_df = evaluate_captures(
        captures, spark.createDataFrame(URL_LIST_HISTORY, URL_ENTRY_SCHEMA)
    )
    assert to_multiset(result_df.select("url", "fetched_at", "kept")) == to_multiset(
        captures
    )


def test_handles_empty_inputs_and_column_name_conflicts(spark):
    entries = spark.createDataFrame(URL_LIST_HISTORY, URL_ENTRY_SCHEMA).selectExpr(
        "*", "1 AS entry", "2 AS _key"
    )
    captures = spark.createDataFrame(
        [("bad.test", make_timestamp(6), False)], CAPTURE_SCHEMA
    )
    captures = captures.selectExpr(
        "*", "'mine' AS row", "'too' AS visit", "'old' AS action"
    )
    result = evaluate_captures(captures, entries).first()
    assert (result.row, result.visit, result.action) == ("mine", "too", "block")
    assert evaluate_captures(captures, entries.limit(0)).first().kept
    assert evaluate_captures(captures.limit(0), entries).isEmpty()
