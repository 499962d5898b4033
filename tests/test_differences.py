"""Tests for row-level diffs between two tables."""

from unittest import mock

from scrubwell.operators.lookup import Touched
from scrubwell.operators.matching import count_differences
from tests.support import to_multiset


def test_only_rows_with_mismatched_counts_are_fully_compared(spark):
    common_rows = [(str(n), "same") for n in range(100)] + [(None, None), ("a", "b")]
    left_df, right_df = (
        spark.createDataFrame(common_rows + extra_rows, "x string, y string")
        for extra_rows in (
            [("a", None), ("a", "b"), ("a", "b")],
            [(None, "a"), ("A", "b")],
        )
    )
    with mock.patch.object(
        Touched, "inside", autospec=True, side_effect=Touched.inside
    ) as inside_spy:
        diff_df = count_differences(left_df, right_df, "left", "right")
    expected = [
        ("a", None, 1, 0),
        (None, "a", 0, 1),
        ("a", "b", 3, 1),
        ("A", "b", 0, 1),
    ]
    assert to_multiset(diff_df) == to_multiset(expected)
    assert Touched.inside(*inside_spy.call_args.args).count() == 7
