"""Anomaly detection: rank reports by how likely their metrics are to be data entry errors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from scrubwell.functions.numbers import share_status
from scrubwell.functions.text import plain_name
from scrubwell.learning.head_counts import build_features, with_estimates
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.operators.ordering import add_rank
from scrubwell.operators.profile import stack_columns
from scrubwell.schema import REPORT_COLUMNS
from scrubwell.sources.scratch import materialize, store

_METRIC_COLUMNS = ("total_laid_off", "funds_raised_millions")
# Scores are measured in standard deviations. Pass/fail checks are assigned a fixed score.
_INVALID_VALUE_SCORE = 20.0
_INCONSISTENCY_SCORE = 8.0
_BAD_FORMAT_SCORE = 5.0
_OUTLIER_THRESHOLD = 3.5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE = 0.6745
# Lower bound on the log scale, so that near-constant totals do not inflate scores.
_MIN_TOTAL_STDDEV = 0.1
# A company's funding is mostly constant, with occasional jumps of about this size (log scale).
_FUNDS_STDDEV = 1.0
# How many times more frequent a pattern must be than other values in its magnitude bucket.
_SPIKE_RATIO = 10
# A bucket is sparse if it has at most _FEW distinct values and at most 1/_SPARSE of its range occurs.
_FEW, _SPARSE = 3, 200


def find_placeholders(reports_df: DataFrame, min_companies: int = 3) -> DataFrame:
    """Return each sentinel ``value`` of a metric, with its ``companies`` count and ``evidence``.

    Each value is compared with the non-pattern values in the same power-of-two bucket. A value
    reported by at least ``min_companies`` companies is a placeholder for "unknown" if it is

    * "impossible": negative;
    * a "pattern" such as 88888 or 2147483647, and far more frequent than others in its bucket;
    * "isolated": one of very few distinct values in a wide bucket.

    Five or more nines count as a pattern even if only one company reports the value.
    """
    metrics_df = reports_df.select(
        plain_name(col("company")).alias("name"), *_METRIC_COLUMNS
    )
    value = col("value")
    company_count = col("companies")
    digits = value.cast("string")
    exponent = floor(log2(greatest(value, lit(1))))
    bucket = struct("column_name", exponent.alias("power"))
    is_type_max = value.isin([2**bits - 1 for bits in (15, 16, 24, 31)])
    is_pattern = digits.rlike(r"^([0-9])\1{2,}$|^12345(67?|6789?)?$") | is_type_max
    counts_df = materialize(
        stack_columns(metrics_df, _METRIC_COLUMNS, keep=["name"])
        .dropna(subset="value")
        .distinct()
        .groupBy("column_name", "value")
        .agg(count("*").alias("companies"))
    )
    is_common = company_count >= min_companies
    # There are at most 31 buckets per metric, so this is safe to broadcast.
    bucket_stats_df = counts_df.groupBy(bucket.alias("size")).agg(
        F.sum(when(is_pattern, 0).otherwise(company_count)).alias("ordinary"),
        count("*").alias("values"),
    )
    bucket_width = F.pow(lit(2), exponent)
    is_spike = company_count >= min_companies + floor(
        _SPIKE_RATIO * col("ordinary") / bucket_width
    )
    is_isolated = col("values") <= least(
        company_count / min_companies, bucket_width / _SPARSE, lit(_FEW)
    )
    evidence = (
        when(is_common & (value < 0), "impossible")
        .when((is_pattern & is_spike) | digits.rlike("^9{5,}$"), "pattern")
        .when(is_isolated, "isolated")
    )
    joined_df = counts_df.withColumn("size", bucket).join(
        broadcast(bucket_stats_df), "size"
    )
    return joined_df.select(*counts_df.columns, evidence.alias("evidence")).dropna()


def score_reports(reports_df: DataFrame) -> DataFrame:
    """Add ``expected_total``, ``anomaly_score``, ``reason`` and ``anomaly_rank`` to each report.

    The score and reason come from the report's most severe finding. The reason is "ordinary" if
    the score is below the outlier threshold. Rank 1 is the most anomalous.
    """
    features_df = build_features(
        reports_df, REPORT_COLUMNS, reports_df.columns, usual_funds=_approx_median
    ).rows
    placeholders_df = materialize(find_placeholders(features_df))
    for name in _METRIC_COLUMNS:
        metric_placeholders_df = placeholders_df.filter(col("column_name") == name)
        lookup = Lookup(
            metric_placeholders_df.select(
                col("value").alias(KEY), lit(True).alias(f"_no_{name}")
            )
        )
        features_df = lookup.attach(features_df, col(name))
        if not lookup.is_small:
            features_df = materialize(features_df)
    is_placeholder = {name: isnotnull(f"_no_{name}") for name in _METRIC_COLUMNS}
    valid_target = when(~is_placeholder["total_laid_off"], col("target"))
    deviations_df = _with_deviations(features_df.withColumn("target", valid_target))
    score = col("_worst.score")
    scored_df = deviations_df.withColumn(
        "_worst", _most_severe_finding(is_placeholder)
    ).select(
        *reports_df.columns,
        bround("estimated_total", 1).alias("expected_total"),
        bround(score, 2).alias("anomaly_score"),
        when(score >= _OUTLIER_THRESHOLD, col("_worst.reason"))
        .otherwise("ordinary")
        .alias("reason"),
    )
    keyed_df = scored_df.withColumn("_descending", 0 - col("anomaly_score"))
    return add_rank(keyed_df, "_descending", "anomaly_rank").drop("_descending")


def _with_deviations(features_df: DataFrame) -> DataFrame:
    """Add absolute z-scores for the total vs. its estimate and funds vs. the company median."""
    error = F.abs(col("target") - log("estimated_total"))
    has_share = isnotnull("log_share")
    estimates = store(
        with_estimates(features_df).drop("name", "stage_name", "name_funds", "fold"),
        with_share=_robust_stddev(when(has_share, error)),
        without_share=_robust_stddev(when(~has_share, error)),
    )
    stddev_with_share, stddev_without_share = estimates.figures.values()
    return estimates.rows.withColumns(
        {
            "total_deviation": error
            / when(has_share, stddev_with_share).otherwise(stddev_without_share),
            "funds_deviation": F.abs(col("log_funds") - col("usual_funds"))
            / _FUNDS_STDDEV,
        }
    )


def _most_severe_finding(is_placeholder: Mapping[str, Column]) -> Column:
    """Return a struct with the ``score`` and ``reason`` of a report's highest-scoring finding."""
    total, funds = (col(name) for name in _METRIC_COLUMNS)
    is_numeric_share = share_status(col("percentage_laid_off")).isin("ok", "too_large")
    scores_by_reason = {
        "placeholder_total": when(
            is_placeholder["total_laid_off"], _INVALID_VALUE_SCORE
        ),
        "placeholder_funds": when(
            is_placeholder["funds_raised_millions"], _INVALID_VALUE_SCORE
        ),
        "impossible_total": when(total < 0, _INVALID_VALUE_SCORE).when(
            total == 0, _INCONSISTENCY_SCORE
        ),
        "impossible_funds": when(
            funds.isNotNull() & isnull("log_funds"), _INVALID_VALUE_SCORE
        ),
        "impossible_share": when(
            is_numeric_share & isnull("log_share"), _BAD_FORMAT_SCORE
        ),
        "total_at_odds": col("total_deviation"),
        "funds_at_odds": col("funds_deviation"),
    }
    return greatest(
        *[
            struct(zeroifnull(score).alias("score"), lit(reason).alias("reason"))
            for reason, score in scores_by_reason.items()
        ]
    )


def _approx_median(values: Column) -> Column:
    return percentile_approx(values, 0.5, 100)


def _robust_stddev(error: Column) -> Column:
    """Aggregate absolute errors into an outlier-robust standard deviation, using their median."""
    stddev = percentile_approx(error, 0.5, 1000) / _MAD_SCALE
    return greatest(stddev, lit(_MIN_TOTAL_STDDEV))
