"""Queries that impute missing industries and stages, and review fill coverage and conflicts."""

from pyspark.sql import DataFrame, SparkSession

from scrubwell.operators import fill
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import read_layoffs
from scrubwell.sources.datasets import read_dataset


def fill_industry_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing industries from other reports of the same company."""
    return fill.fill_from_group(
        read_layoffs(spark, data_dir), "industry", "company", flag="was_filled"
    )


_WITH_MISSING_FLAG = (
    f"(SELECT *, {sql.IS_MISSING_INDUSTRY} AS was_missing FROM layoffs)"
)
FILL_INDUSTRY_FROM_PEERS_SQL = f"""
SELECT {sql.REPORT_COLUMN_LIST}, was_missing AND industry IS NOT NULL AS was_filled FROM {sql.with_filled_industry(_WITH_MISSING_FLAG)}"""


def fill_stage_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing funding stages from other reports of the same company."""
    return fill.fill_from_group(read_layoffs(spark, data_dir), "stage", by="company")


FILL_STAGE_FROM_PEERS_SQL = f"""
SELECT * REPLACE (coalesce(nullif(stage, ''), min(nullif(stage, '')) FILTER (
    company IS NOT NULL) OVER (PARTITION BY {sql.NORMALIZED_COMPANY})) AS stage)
FROM layoffs"""


def fill_industry_from_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``filled_industry``, imputing missing values with the global mode as a last resort."""
    return fill.fill_with_mode(
        read_layoffs(spark, data_dir), "industry", "filled_industry"
    )


def _most_common_industry_sql(source: str) -> str:
    return f"""(
    SELECT industry FROM {source} WHERE industry <> ''
    GROUP BY industry ORDER BY count(*) DESC, industry LIMIT 1)"""


FILL_INDUSTRY_FROM_ANY_SQL = f"""
SELECT *, coalesce(nullif(industry, ''), {_most_common_industry_sql("layoffs")}, industry)
    AS filled_industry
FROM layoffs"""


def fill_industry_in_two_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing industries from the same company, falling back to the global mode."""
    filled_by_company = fill.fill_from_group(
        read_layoffs(spark, data_dir), "industry", "company"
    )
    return fill.fill_with_mode(filled_by_company, "industry")


FILL_INDUSTRY_IN_TWO_STEPS_SQL = f"""
WITH from_peers AS {sql.with_filled_industry("layoffs")}
SELECT * REPLACE (coalesce(industry, {_most_common_industry_sql("from_peers")}) AS industry)
FROM from_peers"""


def fill_industry_across_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing industries from the same company, falling back to reports under its aliases."""
    aliases = read_dataset(spark, data_dir, "company_aliases").select(
        "former_name", "new_name"
    )
    return fill.fill_from_linked_groups(
        read_layoffs(spark, data_dir), "industry", "company", aliases
    )


FILL_INDUSTRY_ACROSS_ALIASES_SQL = f"""
WITH RECURSIVE links(a, b) AS (
    SELECT {sql.normalize_columns("former_name", "new_name")} FROM company_aliases
    UNION SELECT {sql.normalize_columns("new_name", "former_name")} FROM company_aliases),
own(name, donor) AS (SELECT {sql.NORMALIZED_COMPANY}, min(nullif(industry, '')) FROM layoffs GROUP BY ALL),
reached(name, donor) AS (
    SELECT * FROM own UNION SELECT b, donor FROM reached JOIN links ON name = a),
family AS (SELECT name, min(donor) AS donor FROM reached GROUP BY name)
SELECT l.* REPLACE (coalesce(nullif(industry, ''), own.donor, family.donor) AS industry),
    CASE WHEN NOT {sql.IS_MISSING_INDUSTRY} THEN 'stated' WHEN own.donor IS NOT NULL THEN 'company'
        WHEN family.donor IS NOT NULL THEN 'family' ELSE 'none' END AS fill_source
FROM layoffs l LEFT JOIN own ON own.name = {sql.NORMALIZED_COMPANY}
LEFT JOIN family ON family.name = {sql.NORMALIZED_COMPANY}"""


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candidate fill values for each company's missing industries."""
    return fill.fill_candidates(read_layoffs(spark, data_dir), "industry", "company")


_INDUSTRIES_PER_COMPANY = f"""(
    SELECT {sql.NORMALIZED_COMPANY} AS name, min(company) AS spelling, min(industry) AS label, count(*) AS n
    FROM layoffs WHERE company IS NOT NULL GROUP BY name, {sql.normalize_columns("industry")})"""

FILL_CANDIDATES_SQL = f"""
WITH industries AS (
    SELECT *, min(spelling) OVER (PARTITION BY name) AS company FROM {_INDUSTRIES_PER_COMPANY})
SELECT gap.company, if(gap.label IS NULL, 'null', 'empty') AS gap_kind,
    peer.label AS peer_industry, gap.n * peer.n AS pair_count
FROM industries gap JOIN industries peer USING (name)
WHERE coalesce(gap.label, '') = '' AND peer.label IS NOT NULL"""


def unfilled_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose industry is missing in every report."""
    return fill.find_unfillable_groups(
        read_layoffs(spark, data_dir), "industry", "company"
    )


UNFILLED_COMPANIES_SQL = f"""
SELECT *, trim({sql.NORMALIZED_COMPANY}, ' ') IN (
    SELECT trim({sql.NORMALIZED_COMPANY}, ' ') FROM layoffs WHERE company IS NOT NULL AND industry <> ''
) AS fixed_by_trimming
FROM (
    SELECT min(company) AS company, count(*) AS row_count FROM layoffs WHERE company IS NOT NULL
    GROUP BY {sql.NORMALIZED_COMPANY} HAVING bool_and({sql.IS_MISSING_INDUSTRY}))"""


def conflicting_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with conflicting industries, where the imputed value may be wrong."""
    return fill.find_conflicting_fill_values(
        read_layoffs(spark, data_dir), "industry", "company"
    )


CONFLICTING_INDUSTRIES_SQL = f"""
SELECT min(spelling) AS company, count(nullif(label, '')) AS industry_count,
    min(nullif(label, '')) AS least_industry,
    first(label ORDER BY n DESC, label) FILTER (label <> '') AS commonest_industry,
    sum(if(label <> '', 0, n))::BIGINT AS missing_rows
FROM {_INDUSTRIES_PER_COMPANY} GROUP BY name HAVING industry_count > 1"""
