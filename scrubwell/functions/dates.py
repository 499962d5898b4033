"""Reading dates from text, with the same result under any ANSI or time-parser setting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    concat,
    concat_ws,
    format_string,
    raise_error,
    substring_index,
    transform,
    trim,
    when,
)

MONTH_FIRST = "M/d/yyyy"
YEAR_FIRST = "yyyy-MM-dd"
DAY_FIRST_SHORT_YEAR = "d/M/yy"
COMMON_LAYOUTS = (MONTH_FIRST, "M/d/yy", "d/M/yyyy", DAY_FIRST_SHORT_YEAR, YEAR_FIRST)

# Two-digit years from this one on lie in the 1900s, earlier ones in the 2000s.
_TWO_DIGIT_YEAR_PIVOT = "70"

# The fields a layout may use, and the digits each accepts. There is no year 0000.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def read_date(text: Column, *layouts: str) -> Column:
    """The day that ``text`` names in the first layout that fits, otherwise null.

    Surrounding spaces are ignored. Anything else beside the date, and any day that the
    calendar lacks, gives null. The default layout is month/day/year.
    """
    return coalesce(
        *[_parse_with_layout(text, layout) for layout in layouts or (MONTH_FIRST,)]
    )


def parse_unambiguous_date(text: Column) -> Column:
    """The day that ``text`` names if all the ``COMMON_LAYOUTS`` that fit agree, otherwise null."""
    readings = array(*[_parse_with_layout(text, layout) for layout in COMMON_LAYOUTS])
    # As a transform, the readings are worked out once and stay out of the generated code.
    return transform(array(readings), _unique_value_or_null)[0]


def _unique_value_or_null(values: Column) -> Column:
    return when(array_min(values) == array_max(values), array_min(values))


def is_unparseable_date(text: Column, *layouts: str) -> Column:
    """True for text that is not a date in any of the layouts. Null is not unreadable."""
    return text.isNotNull() & read_date(text, *layouts).isNull()


def require_date(text: Column, *layouts: str) -> Column:
    """Like ``read_date``, but unreadable text fails the job that evaluates it."""
    complaint = raise_error(format_string("unreadable date: '%s'", text))
    return when(text.isNotNull(), coalesce(read_date(text, *layouts), complaint))


def _parse_with_layout(text: Column, layout: str) -> Column:
    separator, fields = _split_layout(layout)
    pattern = rf"\A *{re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)} *\z"
    trimmed = trim(text)
    first_two = substring_index(trimmed, separator, 2)
    pieces = [
        substring_index(trimmed, separator, 1),
        substring_index(first_two, separator, -1),
        substring_index(trimmed, separator, -1),
    ]
    year, month, day = (
        pieces[[field[0] for field in fields].index(kind)] for kind in "yMd"
    )
    if "yy" in fields:
        year = concat(when(year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20"), year)
    return when(text.rlike(pattern), concat_ws("-", year, month, day).try_cast("date"))


def _split_layout(layout: str) -> tuple[str, list[str]]:
    for separator in "/-.":
        fields = layout.split(separator)
        if set(fields) <= set(_FIELD_PATTERNS) and sorted(
            field[0] for field in fields
        ) == ["M", "d", "y"]:
            return separator, fields
    raise ValueError(
        f"layout {layout!r} must join three of {list(_FIELD_PATTERNS)} by one of / - ."
    )
