"""Company entity resolution: alias resolution and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession

from scrubwell.operators import similarity
from scrubwell.operators.trigram_match import match_new_names
from scrubwell.plans.aliases import resolve_aliases
from scrubwell.plans.companies import build_company_records
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import deliveries, read_layoffs
from scrubwell.sources.database import Database
from scrubwell.sources.datasets import read_dataset
from scrubwell.sources.scratch import scratch_scope

_COMPANY_NAME_COUNTS = f"(SELECT {sql.TRIMMED_COMPANY_KEY} AS name, count(*) AS n FROM layoffs GROUP BY name HAVING name <> '')"


def resolve_company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former company name to its current name through renames and acquisitions."""
    aliases = read_dataset(spark, data_dir, "company_aliases")
    return resolve_aliases(aliases, read_layoffs(spark, data_dir))


RESOLVE_COMPANY_ALIASES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT {sql.normalize_columns("former_name")} AS name, min(former_name) AS spelling,
        first(new_name ORDER BY noted_on DESC NULLS LAST, new_name) AS successor
    FROM company_aliases WHERE name <> {sql.normalize_columns("new_name")} GROUP BY name),
ended AS (
    SELECT name, successor AS current_name, 1 AS hops FROM links
    WHERE {sql.normalize_columns("successor")} NOT IN (SELECT name FROM links)
    UNION ALL
    SELECT links.name, current_name, hops + 1
    FROM links JOIN ended ON {sql.normalize_columns("successor")} = ended.name)
SELECT spelling AS former_name, current_name, hops, coalesce(n, 0) AS reports
FROM links LEFT JOIN ended USING (name)
LEFT JOIN (SELECT {sql.NORMALIZED_COMPANY} AS name, count(*) AS n FROM layoffs GROUP BY name) USING (name)"""


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names with an edit distance of one."""
    return similarity.one_edit_pairs(
        similarity.name_counts(read_layoffs(spark, data_dir), "company")
    )


# Names one edit apart share a (head, tail) join key, built by splitting each name at every
# position and dropping zero or one character there.
SIMILAR_COMPANY_NAMES_SQL = f"""
WITH holes AS (
    SELECT name, n, name[:i] AS head, unnest([name[i + 1:], name[i + 2:]]) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS i FROM {_COMPANY_NAME_COUNTS}))
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
FROM holes a JOIN holes b USING (head, tail) WHERE a.name < b.name"""


def cluster_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names connected by single edits and map each to its cluster's most frequent name."""
    name_counts = similarity.name_counts(read_layoffs(spark, data_dir), "company")
    return similarity.cluster_names(name_counts).withColumnRenamed(
        "name", "company_name"
    )


CLUSTER_COMPANY_NAMES_SQL = f"""
WITH RECURSIVE pairs AS ({SIMILAR_COMPANY_NAMES_SQL}),
links(a, b) AS (SELECT name_a, name_b FROM pairs UNION ALL SELECT name_b, name_a FROM pairs),
reached(name, member, n) AS (
    SELECT name, name, n FROM {_COMPANY_NAME_COUNTS}
    UNION SELECT b, member, n FROM reached JOIN links ON name = a)
SELECT name AS company_name, max(n) FILTER (member = name) AS row_count,
    first(member ORDER BY n DESC, member) AS canonical_name, count(*) AS cluster_size
FROM reached GROUP BY name"""


def build_company_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per company, merging misspellings and former names."""
    database = Database.temporary(spark)
    aliases = read_dataset(spark, data_dir, "company_aliases")
    with scratch_scope(spark):
        database.replace(
            "companies", build_company_records(read_layoffs(spark, data_dir), aliases)
        )
    return database.read("companies")


BUILD_COMPANY_TABLE_SQL = f"""
SELECT coalesce(nullif(trim({sql.normalize_columns("current_name")}, ' '), ''), canonical_name)
        AS company_name,
    count(DISTINCT c.company_name) AS name_count, count(*) AS reports,
    sum(total_laid_off)::BIGINT AS laid_off, min(date) AS first_date, max(date) AS last_date,
    first(industry ORDER BY date DESC NULLS LAST, industry)
        FILTER (industry IS NOT NULL) AS latest_industry
FROM {sql.clean_reports("layoffs")} JOIN ({CLUSTER_COMPANY_NAMES_SQL}) c ON c.company_name = {sql.TRIMMED_COMPANY_KEY}
LEFT JOIN ({RESOLVE_COMPANY_ALIASES_SQL}) ON {sql.normalize_columns("former_name")} = canonical_name
GROUP BY 1"""


def approx_match_new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match delivered company names that are not in the raw table against known names."""
    return match_new_names(
        deliveries(spark, data_dir), read_layoffs(spark, data_dir), "company"
    )
