"""Entity resolution for companies: one record per company across all of its name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    unix_date,
    when,
)

from scrubwell.functions.text import fold, plain_name
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.operators.similarity import cluster_names, name_counts
from scrubwell.plans.aliases import current_names
from scrubwell.plans.recipes import clean
from scrubwell.session import run_concurrently


def build_company_records(raw_df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate the cleaned reports by company, resolving misspellings and then renames.

    Reports are pre-aggregated to one row per name, so large companies cannot skew the joins.
    """
    successor = plain_name(col("current_name")).alias("successor")
    reports, clusters, rename_lookup = run_concurrently(
        raw_df.sparkSession,
        lambda: clean(raw_df),
        lambda: cluster_names(name_counts(raw_df, "company")),
        lambda: Lookup(
            current_names(aliases).select(
                fold(col("former_name")).alias(KEY), successor
            )
        ),
    )
    recency_sort_key = struct(isnull("date"), -unix_date("date"), "industry")
    totals_by_name = reports.groupBy(plain_name(col("company")).alias("name")).agg(
        count("*").alias("reports"),
        F.sum("total_laid_off").alias("laid_off"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(when(isnotnull("industry"), recency_sort_key)).alias("latest"),
    )
    return (
        rename_lookup.attach(
            totals_by_name.join(clusters, "name"), col("canonical_name")
        )
        .groupBy(coalesce("successor", "canonical_name").alias("company_name"))
        .agg(
            count("*").alias("name_count"),
            F.sum("reports").alias("reports"),
            F.sum("laid_off").alias("laid_off"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("latest")["industry"].alias("latest_industry"),
        )
    )
