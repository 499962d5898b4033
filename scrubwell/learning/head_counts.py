"""Estimate a report's layoff headcount from its other columns.

On a log scale, headcount is roughly the share laid off plus the company size. Funding and
stage are proxies for that size, and the company's other reports refine the estimate.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from scrubwell.functions.numbers import read_share
from scrubwell.functions.text import fold, plain_name
from scrubwell.learning.regression import predict_out_of_fold
from scrubwell.learning.scorecard import Predictions, Scorecard, fold_of, reported
from scrubwell.operators.groups import with_group_aggregates
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.schema import REPORT_COLUMNS
from scrubwell.sources.scratch import MaterializedResult, materialize, store

Aggregate = Callable[[Column], Column]

_INT_MAX = 2**31 - 1
# Down-weight reports with no layoff share, as they are much less informative about company size.
_WEIGHT_WITHOUT_SHARE = 0.15


def _log_funds() -> Column:
    """Return log-scaled funds, or null if the value is negative or saturated at ``_INT_MAX``."""
    funds = col("funds_raised_millions")
    return when(funds.between(0, _INT_MAX - 1), log1p(funds))


def build_features(
    reports_df: DataFrame,
    fold_columns: Sequence[str],
    keep: Sequence[str],
    **funds_aggs: Aggregate,
) -> MaterializedResult:
    """Materialize the ``keep`` columns and model features, recording the ``median`` of ``target``.

    ``target`` is the log of the total, if positive. Reports that match on ``fold_columns`` share a
    cross-validation fold, which prevents leakage from a report or its duplicates. ``name_funds`` is
    the company's mean ``log_funds``, and ``funds_aggs`` adds further per-company aggregates of it.
    """
    company_key = plain_name(col("company"))
    fold_id = fold_of(
        fold(concat_ws("", *[col(c).cast("string") for c in fold_columns]))
    )
    agg_exprs = {
        name: agg_fn(_log_funds())
        for name, agg_fn in {"name_funds": avg, **funds_aggs}.items()
    }
    features_df = with_group_aggregates(
        reports_df.withColumn("fold", fold_id), company_key, **agg_exprs
    ).select(
        *keep,
        *agg_exprs,
        "fold",
        company_key.alias("name"),
        plain_name(col("stage")).alias("stage_name"),
        log("total_laid_off").alias("target"),
        log(read_share(col("percentage_laid_off"))).alias("log_share"),
        _log_funds().alias("log_funds"),
    )
    return store(features_df, median=percentile_approx("target", 0.5, 1000))


def with_estimates(features_df: DataFrame) -> DataFrame:
    """Add ``estimated_total`` to the rows produced by ``build_features``.

    Missing funds are imputed with the company mean, falling back to the mean for the stage.
    """
    stage = col("stage_name")
    stage_means = Lookup(
        features_df.groupBy(stage.alias(KEY)).agg(avg("log_funds").alias("stage_funds"))
    )
    samples_df = stage_means.attach(
        features_df, stage, only=isnull("log_funds") & isnull("name_funds")
    )
    if not stage_means.is_small:
        samples_df = materialize(samples_df)
    imputed_funds = "coalesce(log_funds, name_funds, stage_funds)"
    features = [
        "coalesce(log_share, 0D)",
        "int(log_share IS NOT NULL)",
        f"coalesce({imputed_funds}, 0D)",
        f"coalesce(sqrt({imputed_funds}), 0D)",
        f"int({imputed_funds} IS NOT NULL)",
    ]
    weight = when(isnotnull("log_share"), 1.0).otherwise(_WEIGHT_WITHOUT_SHARE)
    predictions_df = predict_out_of_fold(
        samples_df.withColumn("weight", weight), features, group="name"
    )
    clipped = least(greatest("prediction", lit(0.0)), lit(math.log(_INT_MAX)))
    return predictions_df.select(
        *features_df.columns, exp(clipped).alias("estimated_total")
    )


def estimate_totals(
    reports_df: DataFrame, keep: Sequence[str] | None = None
) -> Predictions:
    """Add an always-positive ``estimated_total`` to each report, leaving other values unchanged.

    ``keep`` lists the input columns to return (default: all) and has no effect on the model.
    """
    keep = reports_df.columns if keep is None else keep
    fold_columns = [name for name in REPORT_COLUMNS if name != "total_laid_off"]
    features = build_features(reports_df, fold_columns, keep)
    actual = col("target")
    estimates = store(
        with_estimates(features.rows).select(*keep, "estimated_total", "target"),
        cases=count(actual),
        error=avg(F.abs(actual - log("estimated_total"))),
        baseline=avg(F.abs(actual - (features.figures["median"] or 0.0))),
    )
    labeled_count, model_error, baseline_error = estimates.figures.values()
    scorecard = Scorecard(
        "mean absolute log error", labeled_count, model_error, "median", baseline_error
    )
    return reported("head counts", estimates.rows.drop("target"), scorecard)
