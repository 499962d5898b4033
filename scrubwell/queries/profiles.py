"""Exact and approximate profiling queries that identify data quality issues in the raw table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trim

from scrubwell.functions.text import without_trailing
from scrubwell.operators import dependencies, profile, sketches
from scrubwell.operators.labels import apply_label_rules
from scrubwell.operators.ordering import add_position
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import read_layoffs
from scrubwell.schema import LABEL_COLUMNS, REPORT_COLUMNS
from scrubwell.sources.datasets import read_dataset


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct industries and countries, sorted alphabetically so variants are adjacent."""
    values = profile.distinct_values(
        read_layoffs(spark, data_dir), ["industry", "country"]
    )
    ranked = add_position(values, "label", within="column_name")
    return ranked.orderBy("column_name", "sort_position")


DISTINCT_LABELS_SQL = sql.union_over_columns(
    ("industry", "country"),
    f"""
    SELECT '$column' AS column_name, min($column) AS label, count(*) AS row_count,
        row_number() OVER (ORDER BY key COLLATE en NULLS FIRST) AS sort_position
    FROM (SELECT *, {sql.normalize_columns("$column")} AS key FROM layoffs) GROUP BY key""",
)


def distinct_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct funding stages with their row counts."""
    return profile.distinct_values(read_layoffs(spark, data_dir), ["stage"]).drop(
        "column_name"
    )


DISTINCT_STAGES_SQL = f"""
SELECT min(stage) AS label, count(*) AS row_count FROM layoffs GROUP BY {sql.normalize_columns("stage")}"""


def preview_country_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each country before and after stripping trailing periods, sorted by country."""
    strip_periods = partial(without_trailing, character=".")
    preview = profile.preview_change(
        read_layoffs(spark, data_dir), "country", strip_periods, "fixed_country"
    )
    return add_position(preview, "country").orderBy("sort_position")


PREVIEW_COUNTRY_FIX_SQL = f"""
SELECT label AS country, rtrim(label, '.') AS fixed_country, sort_position
FROM ({DISTINCT_LABELS_SQL}) WHERE column_name = 'country'"""


def preview_company_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the company names that trimming would change, alongside their trimmed values."""
    preview = profile.preview_change(
        read_layoffs(spark, data_dir), "company", trim, "trimmed"
    )
    return preview.filter(col("company") != col("trimmed"))


PREVIEW_COMPANY_TRIM_SQL = f"""
SELECT min(company) AS company, trim(min(company), ' ') AS trimmed
FROM layoffs GROUP BY {sql.NORMALIZED_COMPANY} HAVING min(layoffs.company) <> trimmed"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per column, to decide which to fill, keep or drop."""
    return profile.null_profile(read_layoffs(spark, data_dir))


NULL_PROFILE_SQL = sql.union_over_columns(
    REPORT_COLUMNS,
    """
    SELECT '$column' AS column_name, count(*) AS row_count, count(*) - count($column) AS null_count,
        count(*) FILTER ($column::VARCHAR = '') AS empty_count,
        count(*) FILTER (regexp_full_match($column::VARCHAR, ' +')) AS spaces_count
    FROM layoffs""",
)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of the date and percentage strings."""
    return profile.shape_profile(
        read_layoffs(spark, data_dir), ["date", "percentage_laid_off"]
    )


VALUE_SHAPE_PROFILE_SQL = sql.union_over_columns(
    ("date", "percentage_laid_off"),
    """
    SELECT '$column' AS column_name,
        regexp_replace(translate($column, '012345678', '999999999'), '[A-Za-z]+', 'a', 'g')
            AS shape,
        count(*) AS row_count, min($column) AS example
    FROM layoffs GROUP BY shape""",
)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case, accents, spacing or punctuation.

    The most frequent spelling in each group is suggested as the canonical value.
    """
    return profile.spelling_variants(read_layoffs(spark, data_dir), LABEL_COLUMNS)


SPELLING_VARIANTS_SQL = sql.union_over_columns(
    LABEL_COLUMNS,
    rf"""
    SELECT '$column' AS column_name, spelling, row_count,
        first(spelling) OVER (PARTITION BY core ORDER BY row_count DESC, spelling) AS suggested
    FROM (
        SELECT $column AS spelling, count(*) AS row_count,
            regexp_replace({sql.normalize_columns("$column")}, '[^\pL\p{{Nd}}]', '', 'g') AS core
        FROM layoffs GROUP BY $column)
    WHERE core <> '' QUALIFY count(*) OVER (PARTITION BY core) > 1""",
)


def towns_in_unusual_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose country differs from that of nearly all reports for the same location."""
    reports = read_layoffs(spark, data_dir).select(
        "location", "country", struct("*").alias("report")
    )
    rules = read_dataset(spark, data_dir, "label_rules")
    standardized = apply_label_rules(reports, rules, ["location", "country"])
    violations = dependencies.find_dependency_violations(
        standardized, "location", "country"
    )
    return violations.select(
        "report.*", col("usual").alias("usual_country"), "usual_share"
    )


def column_dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile functional dependencies to decide which columns can be imputed by group."""
    return dependencies.profile_dependencies(read_layoffs(spark, data_dir))


COLUMN_DEPENDENCY_PROFILE_SQL = f"""
WITH names AS (SELECT unnest({list(REPORT_COLUMNS)}) AS name, unnest(range(1, 10)) AS place),
pairs AS (
    SELECT k.name AS key_column, v.name AS value_column, k.place AS key_at, v.place AS value_at
    FROM names k JOIN names v ON k.place <> v.place),
counts AS (
    SELECT key_at, value_at, cells[key_at] AS key, nullif(cells[value_at], '') AS value,
        count(*) AS n
    FROM (SELECT DISTINCT [{sql.NORMALIZED_ROW_KEY}] AS cells FROM layoffs), pairs
    WHERE cells[key_at] IS NOT NULL GROUP BY ALL),
keys AS (
    SELECT key_at, value_at, count(value) AS kinds, sum(n) FILTER (value IS NULL) AS missing,
        sum(n) FILTER (value IS NOT NULL) AS stated, max(n) FILTER (value IS NOT NULL) AS agreeing
    FROM counts GROUP BY key_at, value_at, key)
SELECT key_column, value_column, count(*) FILTER (kinds > 0) AS stated_keys,
    count(*) FILTER (kinds > 1) AS conflicting_keys, ifnull(sum(stated), 0)::BIGINT AS stated_rows,
    ifnull(sum(stated - agreeing), 0)::BIGINT AS dissenting_rows,
    ifnull(sum(missing) FILTER (kinds = 1), 0)::BIGINT AS fillable_rows,
    ifnull(sum(missing) FILTER (kinds > 1), 0)::BIGINT AS doubtful_rows
FROM pairs LEFT JOIN keys USING (key_at, value_at) GROUP BY ALL"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.approx_distinct_profile(read_layoffs(spark, data_dir))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with at least 1% of the rows, where a wrong imputation has the most impact."""
    return sketches.approx_frequent_values(
        read_layoffs(spark, data_dir), "company", share=0.01
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of total laid off and funds raised for each funding stage."""
    measures = ["total_laid_off", "funds_raised_millions"]
    percentiles = [1, 25, 50, 75, 99]
    return sketches.approx_quantiles(
        read_layoffs(spark, data_dir), "stage", measures, percentiles
    )
