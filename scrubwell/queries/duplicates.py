"""Queries that detect, review and remove duplicate reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from scrubwell.functions.dates import read_date
from scrubwell.operators import duplicates
from scrubwell.operators.episodes import group_episodes
from scrubwell.operators.matching import delete_matching, semi_join
from scrubwell.plans.revisions import get_latest_deliveries
from scrubwell.plans.staging import write_numbered_reports, write_deduplicated
from scrubwell.queries import sql_parts as sql
from scrubwell.queries.workspace import deliveries, read_layoffs
from scrubwell.schema import EVENT_KEY, REPORT_COLUMNS, PARTIAL_DUPLICATE_KEY
from scrubwell.sources.database import Database
from scrubwell.sources.datasets import read_dataset

CANDIDATE_KEYS = {
    "company": ("company",),
    "company_date": ("company", "date"),
    "site_date": EVENT_KEY,
    "partial": PARTIAL_DUPLICATE_KEY,
}


def _cast_row_num_to_int(df: DataFrame) -> DataFrame:
    return df.withColumn("row_num", col("row_num").cast("int"))


def build_numbered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report with its row number within its duplicate group."""
    database = Database.temporary(spark)
    write_numbered_reports(database, read_layoffs(spark, data_dir), "layoffs_numbered")
    return database.read("layoffs_numbered")


BUILD_NUMBERED_TABLE_SQL = f"SELECT * FROM {sql.with_row_num('layoffs')}"


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports on all columns and write the result."""
    database = Database.temporary(spark)
    write_deduplicated(database, read_layoffs(spark, data_dir), "layoffs_distinct")
    return database.read("layoffs_distinct")


REMOVE_DUPLICATES_SQL = f"SELECT * FROM {sql.distinct('layoffs')}"


def find_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates on all nine columns, excluding the first row of each group."""
    return _cast_row_num_to_int(
        duplicates.find_row_duplicates(read_layoffs(spark, data_dir))
    )


FIND_ROW_DUPLICATES_SQL = f"{BUILD_NUMBERED_TABLE_SQL} WHERE row_num > 1"


def find_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates on company, industry, total and date, excluding each group's first row."""
    return _cast_row_num_to_int(
        duplicates.find_key_duplicates(
            read_layoffs(spark, data_dir), PARTIAL_DUPLICATE_KEY
        )
    )


FIND_KEY_DUPLICATES_SQL = f"""
SELECT {", ".join(PARTIAL_DUPLICATE_KEY)}, (row_number() OVER (
    PARTITION BY {sql.normalize_columns(*PARTIAL_DUPLICATE_KEY)} ORDER BY company, industry, date))::INT AS row_num
FROM layoffs QUALIFY row_num > 1"""


def suspect_duplicate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partial-key duplicate group: row counts and the columns that differ."""
    return duplicates.summarize_duplicate_groups(
        read_layoffs(spark, data_dir), PARTIAL_DUPLICATE_KEY
    )


_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{sql.normalize_columns(name)}]) > 1, '{name}', NULL)"
    for name in REPORT_COLUMNS
    if name not in PARTIAL_DUPLICATE_KEY
)
SUSPECT_DUPLICATE_REVIEW_SQL = f"""
SELECT min(company) AS company, min(industry) AS industry, min(total_laid_off) AS total_laid_off,
    min(date) AS date, count(*) AS row_count, count(DISTINCT ({sql.NORMALIZED_ROW_KEY})) AS distinct_rows,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM layoffs GROUP BY {sql.normalize_columns(*PARTIAL_DUPLICATE_KEY)} HAVING count(*) > 1"""


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate deduplication keys by rows removed and distinct reports lost."""
    return duplicates.profile_keys(read_layoffs(spark, data_dir), CANDIDATE_KEYS)


_KEY_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_name, count(*) AS group_count,
        count(*) FILTER (n > 1) AS repeated_groups, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
        coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM layoffs GROUP BY {sql.normalize_columns(*columns)})"""
    for name, columns in (CANDIDATE_KEYS | {"whole_row": REPORT_COLUMNS}).items()
)
CANDIDATE_KEY_PROFILE_SQL = f"""
SELECT *, max(group_count) OVER () - group_count AS lost_reports FROM ({_KEY_SUMMARIES})"""


def keep_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivered report for each company, location and date."""
    return get_latest_deliveries(deliveries(spark, data_dir))


KEEP_LATEST_PER_KEY_SQL = f"""
SELECT * FROM layoff_deliveries
QUALIFY 1 = row_number() OVER (PARTITION BY {sql.normalize_columns(*EVENT_KEY)}
    ORDER BY delivery_id DESC, reported_at DESC NULLS LAST,
        {", ".join(f"{name} NULLS FIRST" for name in REPORT_COLUMNS)})"""


def group_repeated_reports(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Sessionize reports by company and location, returning episodes with multiple reports.

    A gap of more than ``max_gap_days`` starts a new episode.
    """
    reports = read_layoffs(spark, data_dir).withColumn("date", read_date(col("date")))
    key_columns = ["company", "location"]
    episodes = group_episodes(
        reports, key_columns, "date", "total_laid_off", max_gap_days
    )
    return episodes.filter(col("row_count") > 1).withColumnsRenamed(
        {"row_count": "reports", "least": "min_total", "greatest": "max_total"}
    )


GROUP_REPEATED_REPORTS_SQL = f"""
WITH dated AS (
    SELECT *, ({sql.normalize_columns("company", "location")}) AS site, {sql.MONTH_FIRST_DATE} AS day
    FROM layoffs WHERE company IS NOT NULL AND location IS NOT NULL AND day IS NOT NULL),
paused AS (SELECT *, day - lag(day) OVER (PARTITION BY site ORDER BY day) AS pause FROM dated),
episodes AS (
    SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY site ORDER BY day) AS episode
    FROM paused)
SELECT min(company) AS company, min(location) AS location, min(day) AS first_date,
    max(day) AS last_date, count(*) AS reports, min(total_laid_off) AS min_total,
    max(total_laid_off) AS max_total
FROM episodes GROUP BY site, episode HAVING count(*) > 1"""


def number_company_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each company's delivered reports in arrival order."""
    return duplicates.number_rows(
        deliveries(spark, data_dir), ["company"], [col("delivery_id")]
    )


_ARRIVAL_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ("delivery_id", "reported_at", *REPORT_COLUMNS)
)
NUMBER_COMPANY_DELIVERIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {sql.NORMALIZED_COMPANY} ORDER BY {_ARRIVAL_ORDER}) AS row_num
FROM layoff_deliveries"""


def superseded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections superseded by a later one, by filtering a subquery on row number."""
    corrections = read_dataset(spark, data_dir, "layoff_corrections").dropna(
        subset=EVENT_KEY
    )
    newest_first = [desc("issued_at"), desc("correction_id")]
    numbered = duplicates.number_rows(corrections.distinct(), EVENT_KEY, newest_first)
    return numbered.alias("numbered").filter(col("numbered.row_num") > 1)


SUPERSEDED_CORRECTIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {sql.normalize_columns(*EVENT_KEY)}
    ORDER BY issued_at DESC, correction_id DESC) AS row_num
FROM (SELECT DISTINCT * FROM layoff_corrections)
WHERE company IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL QUALIFY row_num > 1"""


def repeated_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report that was retracted more than once, with its retraction count."""
    retraction_counts = duplicates.count_copies(
        read_dataset(spark, data_dir, "layoff_retractions")
    )
    return spark.sql(
        """
        WITH repeats AS (SELECT * FROM {counted} WHERE copies > 1)
        SELECT * EXCEPT (copies), copies AS times_withdrawn FROM repeats
        """,
        counted=retraction_counts,
    )


REPEATED_RETRACTIONS_SQL = f"""
SELECT {sql.REPORT_COLUMN_LIST}, count(*) OVER (PARTITION BY {sql.NORMALIZED_ROW_KEY}) AS times_withdrawn
FROM {sql.with_row_num("layoff_retractions")} QUALIFY row_num = 1 AND times_withdrawn > 1"""


def find_retracted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that match a retraction on all report columns."""
    retractions = read_dataset(spark, data_dir, "layoff_retractions")
    return semi_join(read_layoffs(spark, data_dir), retractions, REPORT_COLUMNS)


FIND_RETRACTED_ROWS_SQL = f"""
SELECT * FROM layoffs l SEMI JOIN layoff_retractions r ON {sql.match_condition("l", "r", REPORT_COLUMNS)}"""


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered reports whose company, location and date already exist in the raw table."""
    return semi_join(
        deliveries(spark, data_dir), read_layoffs(spark, data_dir), EVENT_KEY
    )


RESENT_DELIVERIES_SQL = f"""
SELECT * FROM layoff_deliveries d SEMI JOIN layoffs l ON {sql.match_condition("d", "l", EVENT_KEY)}"""


def unseen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered reports that are not in the raw table, using a null-safe anti join."""
    incoming = deliveries(spark, data_dir)
    existing = read_layoffs(spark, data_dir)
    return delete_matching(incoming, existing, REPORT_COLUMNS, null_safe=True)


UNSEEN_DELIVERIES_SQL = f"""
SELECT * FROM layoff_deliveries d ANTI JOIN layoffs l
ON {sql.match_condition("d", "l", REPORT_COLUMNS, "IS NOT DISTINCT FROM")}"""
