"""Cleaning rules for layoff reports, as DataFrame transformations that publish no tables.

The order of the steps affects the result:

* deduplication runs first, so rows that only become equal in later steps are all kept;
* missing industries are filled before filtering, so a dropped row can still supply a fill value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from scrubwell.functions.compare import Comparison, collated, is_empty
from scrubwell.functions.dates import (
    MONTH_FIRST,
    YEAR_FIRST,
    read_date,
    parse_unambiguous_date,
)
from scrubwell.functions.text import fold
from scrubwell.operators.duplicates import remove_duplicates
from scrubwell.operators.fill import FillLookup, filter_groups_with_missing
from scrubwell.operators.rows import drop_all_null_rows
from scrubwell.operators.standardize import (
    canonicalize_prefix,
    canonicalize_values,
    strip_trailing,
    trim_spaces,
)
from scrubwell.schema import MEASURE_COLUMNS, REPORT_COLUMNS
from scrubwell.sources.scratch import materialize

# Canonical industry labels and the variant spellings that the main recipe maps to them.
INDUSTRY_VARIANTS = {"Crypto": ("Crypto Currency", "CryptoCurrency")}

Step = Callable[[DataFrame, Comparison], DataFrame]


@dataclass(frozen=True)
class Recipe:
    """The row-level steps to run before and after the industry fill, and the accepted date formats.

    Strings are compared using the Spark ``collation`` if set, and otherwise using ``fold``.
    """

    name: str
    before_fill: tuple[Step, ...]
    after_fill: tuple[Step, ...]
    date_layouts: tuple[str, ...]
    collation: str | None = None
    rescues_dates: bool = False

    @property
    def compare(self) -> Comparison:
        return fold if self.collation is None else collated(self.collation)

    def collated(self, collation: str | None) -> Recipe:
        """Return a copy of this recipe that compares strings using ``collation``."""
        return replace(self, collation=collation)

    def rescuing_dates(self) -> Recipe:
        """Return a copy of this recipe that also accepts unambiguous dates in other formats."""
        return replace(self, name=f"{self.name}_with_rescued_dates", rescues_dates=True)

    def day(self) -> Column:
        parsed_date = read_date(col("date"), *self.date_layouts)
        return (
            coalesce(parsed_date, parse_unambiguous_date(col("date")))
            if self.rescues_dates
            else parsed_date
        )

    def has_unreadable_date(self) -> Column:
        return isnotnull("date") & self.day().isNull()

    def quarantined(self, reports: DataFrame) -> DataFrame:
        """Return the unmodified reports that ``standardize`` rejects for an unparseable date."""
        return reports.filter(self.has_unreadable_date())

    def usable(self, reports: DataFrame) -> DataFrame:
        """Keep reports with at least one measure and a null or valid date, and parse the date."""
        valid_df = drop_all_null_rows(reports, MEASURE_COLUMNS).filter(
            ~self.has_unreadable_date()
        )
        return valid_df.withColumn("date", self.day())

    def prepare(self, reports: DataFrame) -> DataFrame:
        """Apply the preprocessing steps that run before the industry fill."""
        for step in self.before_fill:
            reports = step(reports, self.compare)
        if self.collation is None:
            return reports
        industry = col("industry")
        return reports.withColumn(
            "industry", when(~is_empty(industry, self.compare), industry)
        )

    def donors(self, reports: DataFrame, incomplete_df: DataFrame) -> FillLookup:
        """Build a lookup from ``reports`` to fill the missing industries in ``incomplete_df``.

        Most companies with nothing to fill are skipped.
        """
        prepared_dfs = self.prepare(reports), self.prepare(incomplete_df)
        candidates_df = filter_groups_with_missing(
            *prepared_dfs, "industry", "company", self.compare
        )
        return build_industry_lookup(candidates_df, self.compare)

    def standardize(
        self, reports: DataFrame, industry_lookup: FillLookup | None = None
    ) -> DataFrame:
        """Apply every step that follows deduplication. Extra columns pass through.

        If ``industry_lookup`` is omitted, it is built from ``reports``, which is then scanned
        several times.
        """
        industry_lookup = industry_lookup or self.donors(reports, reports)
        reports = industry_lookup.fill(self.usable(self.prepare(reports)))
        for step in self.after_fill:
            reports = step(reports, self.compare)
        return reports


def build_industry_lookup(reports: DataFrame, compare: Comparison = fold) -> FillLookup:
    """Build the company-to-industry lookup used to fill missing industries."""
    return FillLookup(reports, "industry", "company", compare)


def _trim_company(reports: DataFrame, compare: Comparison) -> DataFrame:
    return trim_spaces(reports, "company")


def _merge_listed_industries(reports: DataFrame, compare: Comparison) -> DataFrame:
    return canonicalize_values(reports, "industry", INDUSTRY_VARIANTS, compare)


def _merge_industries_by_prefix(reports: DataFrame, compare: Comparison) -> DataFrame:
    return canonicalize_prefix(reports, "industry", "crypto", "crypto", compare)


def _strip_country_periods(reports: DataFrame, compare: Comparison) -> DataFrame:
    return strip_trailing(reports, "country", ".")


MAIN = Recipe(
    name="main",
    before_fill=(),
    after_fill=(_merge_listed_industries, _strip_country_periods),
    date_layouts=(MONTH_FIRST,),
)
ALT = Recipe(
    name="alt",
    before_fill=(_trim_company, _merge_industries_by_prefix, _strip_country_periods),
    after_fill=(),
    date_layouts=(MONTH_FIRST, YEAR_FIRST),
)
RECIPES = {recipe.name: recipe for recipe in (MAIN, ALT)}


def deduplicate_reports(reports: DataFrame, compare: Comparison = fold) -> DataFrame:
    """Deduplicate reports on all nine columns, keeping the row that sorts first in binary order."""
    return remove_duplicates(reports, REPORT_COLUMNS, compare=compare)


def clean(reports: DataFrame, recipe: Recipe = MAIN) -> DataFrame:
    """Return the rows that the cleaning job would publish for ``reports``."""
    return recipe.standardize(materialize(deduplicate_reports(reports, recipe.compare)))
