"""Edge-case tests for column functions."""

from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scrubwell.functions import dates, text
from scrubwell.functions.compare import collated, exact, row_key, stable_hash
from tests.support import (
    collect_column,
    configured,
    reference_parse_date,
    evaluate_expression,
    folded,
    is_one_edit_apart,
)


def assert_expression_results(spark, column_fn, expected):
    assert evaluate_expression(spark, column_fn, expected) == expected


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    assert_expression_results(
        spark,
        text.fold,
        {
            "CAFÉ": "cafe",
            "Café": "cafe",
            " A\tB. ": " a\tb. ",
            "Việt": "viet",
            "İzmir": "izmir",
            "ДОМ": "дом",
            "ΟΔΌΣ": "οδοσ",
            "οδός": "οδοσ",
            "": "",
            None: None,
        },
    )


def test_fold_preserves_distinguishing_vowel_signs(spark):
    assert_expression_results(
        spark, text.fold, {word: word for word in ["कल", "कुल", "काल", "東京"]}
    )


@given(st.lists(st.text("aAzZ .éÉöÜñÅçдДёΏ̣̈🙂"), min_size=30))
def test_fold_matches_unicode_decomposition(spark, values):
    assert_expression_results(
        spark, text.fold, {value: folded(value) for value in values}
    )


def test_normalization_tokenization_and_pattern_masks(spark):
    assert_expression_results(
        spark, text.plain_name, {" Éa  b ": "ea  b", "\ta": "\ta", "  ": None}
    )
    assert_expression_results(
        spark, text.core, {"Web-Shöps 24.": "webshops24", "...": ""}
    )
    assert_expression_results(spark, text.words, {"U.T.R. & Có": ["u", "t", "r", "co"]})
    assert_expression_results(
        spark, text.shape, {" 3/17/2022": " 9/99/9999", "n/a é": "a/a é", None: None}
    )


def test_trigrams_count_code_points(spark):
    expected = {"ab": [], "aaaa": ["aaa"], "a🙂\nb🙂": ["a🙂\n", "🙂\nb", "\nb🙂"]}
    assert_expression_results(spark, text.trigrams, expected)


def test_within_one_edit_matches_reference_on_short_and_long_strings(spark):
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("ab🙂", repeat=length)
    ]
    long_strings = [
        "abé" * 50_000 + middle + "abé" * 20_000 for middle in ("", "x", "y", "xy")
    ]
    pairs = [*product(short_strings, repeat=2), *product(long_strings, repeat=2)]
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = collect_column(
        df.select(text.within_one_edit(df.a, df.b).alias("near")), "near"
    )
    assert actual == [a == b or is_one_edit_apart(a, b) for a, b in pairs]


def test_without_trailing_strips_all_repeats_of_single_character(spark):
    expected = {"a.b..": "a.b", "a. ": "a. ", "...": "", None: None}
    assert_expression_results(
        spark, lambda value: text.without_trailing(value, "."), expected
    )
    with pytest.raises(ValueError, match="one character"):
        text.without_trailing(lit("a"), ". ")


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
    ],
)
def test_month_first_parsing_matches_reference_regardless_of_session_config(
    spark, settings
):
    values = [
        f"{month}/{day}/{year}"
        for month in ("0", "2", "02", "4", "12", "13", "002")
        for day in ("0", "1", "01", "29", "30", "31", "32")
        for year in ("0000", "0001", "1500", "1900", "2000", "2023", "23", "20233")
    ]
    values += [
        " 3/6/2023 ",
        "3/6/2023\n",
        "\t3/6/2023",
        "3/6/2023 x",
        "٣/6/2023",
        "",
        "NULL",
        None,
    ]
    with configured(spark, settings):
        assert_expression_results(
            spark,
            dates.read_date,
            {value: reference_parse_date(value) for value in values},
        )


def test_two_digit_years_resolve_between_1970_and_2069(spark):
    expected = {
        "3/6/69": date(2069, 6, 3),
        " 3/6/70": date(1970, 6, 3),
        "29/2/00": date(2000, 2, 29),
        "29/2/71": None,
        "3/6/2023": None,
    }
    assert_expression_results(
        spark,
        lambda value: dates.read_date(value, dates.DAY_FIRST_SHORT_YEAR),
        expected,
    )


def test_uses_first_matching_date_format(spark):
    expected = {
        "1/2/2020": date(2020, 1, 2),
        "13/2/2020": date(2020, 2, 13),
        "2020-1-2": None,
    }
    date_formats = (dates.MONTH_FIRST, "d/M/yyyy", dates.YEAR_FIRST)
    assert_expression_results(
        spark, lambda value: dates.read_date(value, *date_formats), expected
    )


@pytest.mark.parametrize("layout", ["M/d", "M/M/yyyy", "MMM/d/yyyy", "M/d-yyyy"])
def test_rejects_unsupported_date_formats(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        dates.read_date(lit("1/1/2020"), layout)


@pytest.mark.parametrize("value", ["2/30/2023", "3/6/23", "", "NULL"])
def test_require_date_raises_on_unparseable_value(spark, value):
    with pytest.raises(Exception, match=f"unreadable date: '{value}'"):
        evaluate_expression(spark, dates.require_date, ["3/6/2023", None, value])


@pytest.mark.parametrize("compare", [text.fold, exact, collated("UNICODE_CI_AI")])
def test_row_keys_distinguish_column_boundaries_and_nulls(spark, compare):
    pairs = [
        ("aXb", "c"),
        ("a", "bXc"),
        (None, "a"),
        ("a", None),
        ("N", "a"),
        ("", "a"),
        ("a", ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(row_key(df, df.columns, compare)).distinct().count() == len(pairs)
    assert df.select(stable_hash([df.a, df.b])).distinct().count() == len(pairs)
