"""Shared SQL fragments for the DuckDB reference queries that define the expected results."""

from scrubwell.schema import REPORT_COLUMNS

REPORT_COLUMN_LIST = ", ".join(REPORT_COLUMNS)
IS_MISSING_MEASURES = "(total_laid_off IS NULL AND percentage_laid_off IS NULL)"
IS_MISSING_INDUSTRY = "(coalesce(industry, '') = '')"


def normalize_columns(*columns: str) -> str:
    """Build comma-separated expressions that cast columns to lowercase, unaccented strings."""
    return ", ".join(f"lower(strip_accents({column}::VARCHAR))" for column in columns)


def match_condition(
    left: str, right: str, columns: tuple[str, ...], operator: str = "="
) -> str:
    """Build a case- and accent-insensitive join condition on ``columns``."""
    return " AND ".join(
        f"{normalize_columns(f'{left}.{name}')} {operator} {normalize_columns(f'{right}.{name}')}"
        for name in columns
    )


def union_over_columns(columns: tuple[str, ...], template: str) -> str:
    """Build a UNION ALL of ``template``, substituting each of ``columns`` for ``$column``."""
    return "\nUNION ALL\n".join(
        f"({template.replace('$column', name)})" for name in columns
    )


def _parse_date(pattern: str, date_format: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim(date, ' '), '{pattern}') AND date NOT LIKE '%0000%'
        THEN try_strptime(trim(date, ' '), '{date_format}')::DATE END"""


NORMALIZED_ROW_KEY = normalize_columns(*REPORT_COLUMNS)
NORMALIZED_COMPANY = normalize_columns("company")
TRIMMED_COMPANY_KEY = f"nullif(trim({NORMALIZED_COMPANY}, ' '), '')"
MONTH_FIRST_DATE = _parse_date("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")
YEAR_FIRST_DATE = _parse_date("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
_DATE_PARTS = "string_split(trim(date, ' '), '/')"
_FOUR_DIGIT_YEAR = f"if(length({_DATE_PARTS}[3]) = 4, '', if({_DATE_PARTS}[3] >= '70', '19', '20')) || {_DATE_PARTS}[3]"
_CANDIDATE_DATES = f"""list_distinct([{YEAR_FIRST_DATE}] || if(
    regexp_full_match(trim(date, ' '), '([0-9]{{1,2}}/){{2}}([0-9]{{2}}){{1,2}}')
        AND date NOT LIKE '%0000%',
    [try_cast(concat_ws('-', {_FOUR_DIGIT_YEAR}, {_DATE_PARTS}[1], {_DATE_PARTS}[2]) AS DATE),
     try_cast(concat_ws('-', {_FOUR_DIGIT_YEAR}, {_DATE_PARTS}[2], {_DATE_PARTS}[1]) AS DATE)], []))"""
LENIENT_DATE = f"coalesce({MONTH_FIRST_DATE}, if(len({_CANDIDATE_DATES}) = 1, {_CANDIDATE_DATES}[1], NULL))"
IS_UNPARSEABLE_DATE = f"(date IS NOT NULL AND {MONTH_FIRST_DATE} IS NULL)"
IS_CRYPTO_VARIANT = (
    f"{normalize_columns('industry')} IN ('crypto currency', 'cryptocurrency')"
)


def with_row_num(source: str) -> str:
    """Build a subquery that adds ``row_num`` within each duplicate group of ``source``."""
    return f"""(
    SELECT {REPORT_COLUMN_LIST}, (row_number() OVER (PARTITION BY {NORMALIZED_ROW_KEY} ORDER BY {REPORT_COLUMN_LIST}))::INT AS row_num
    FROM {source})"""


def distinct(source: str) -> str:
    """Build a subquery that deduplicates the reports in ``source``."""
    return (
        f"(SELECT {REPORT_COLUMN_LIST} FROM {with_row_num(source)} WHERE row_num = 1)"
    )


def with_filled_industry(source: str, donors: str | None = None) -> str:
    """Build a subquery that fills missing industries in ``source`` by company.

    Fill values come from ``donors``, which defaults to ``source``.
    """
    return f"""(
    SELECT r.* REPLACE (coalesce(nullif(r.industry, ''), d.donor) AS industry)
    FROM {source} r LEFT JOIN (
        SELECT {NORMALIZED_COMPANY} AS name, min(nullif(industry, '')) AS donor
        FROM {donors or source} GROUP BY ALL
    ) d ON {NORMALIZED_COMPANY} = d.name)"""


def standardize_reports(
    source: str, donors: str | None = None, date_expr: str = MONTH_FIRST_DATE
) -> str:
    """Build a subquery that applies every main recipe step except deduplication to ``source``."""
    return f"""(
    SELECT * REPLACE (
        if({IS_CRYPTO_VARIANT}, 'Crypto', industry) AS industry,
        rtrim(country, '.') AS country,
        {date_expr} AS date)
    FROM {with_filled_industry(source, donors)}
    WHERE (date IS NULL OR {date_expr} IS NOT NULL) AND NOT {IS_MISSING_MEASURES})"""


def clean_reports(source: str) -> str:
    """Build a subquery that returns the rows the main recipe publishes for ``source``."""
    return standardize_reports(distinct(source))
