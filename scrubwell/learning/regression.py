"""A linear model with group effects, fitted for all cross-validation folds at once.

Fitting each fold separately would scan the table once per fold and step. Instead, each row holds
one prediction per fold, and each aggregation computes the sums for all folds in a single pass.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    least,
    signum,
    when,
    zeroifnull,
)

from scrubwell.learning.scorecard import FOLDS
from scrubwell.operators.groups import with_group_aggregates

_RIDGE_PENALTY = 1e-3


def predict_out_of_fold(
    df: DataFrame,
    features: Sequence[str],
    group: str,
    shrinkage: float = 0.4,
    small_group_cap: float = 1.2,
) -> DataFrame:
    """Add a ``prediction`` of ``target`` from a model fitted with the row's ``fold`` held out.

    ``df`` must also contain ``weight``, the non-null numeric ``features`` and the ``group`` key.
    Rows with a null target are scored but excluded from training. Each group's mean residual is
    added to the linear prediction, shrunk toward zero as if the group had ``shrinkage`` extra
    weight on zero-residual rows. To keep an outlier from distorting its group's predictions, the
    highest and lowest residuals are trimmed from that mean. For groups too small to trim, the
    mean is clipped to plus or minus ``small_group_cap``.

    A feature may also be a SQL function call on the columns, which avoids shuffling its values.
    """
    terms = ["1", *features]
    linear_exprs = [
        " + ".join(f"{coef!r}D * {term}" for coef, term in zip(coefs, terms))
        for coefs in _fit_linear(df, terms)
    ]

    def build_residual_aggs(holdout: int) -> dict[str, Column]:
        weight = when((col("fold") != holdout) & isnotnull("target"), col("weight"))
        residual = weight * F.expr(f"target - ({linear_exprs[holdout]})")
        return {
            f"_rows_{holdout}": count(weight),
            f"_weight_{holdout}": F.sum(weight),
            f"_error_{holdout}": F.sum(residual),
            f"_highest_{holdout}": F.max(residual),
            f"_lowest_{holdout}": F.min(residual),
        }

    def compute_group_effect(holdout: int) -> Column:
        row_count, weight_sum, residual_sum, max_residual, min_residual = map(
            col, aggs_by_fold[holdout]
        )
        trimmed = (
            (residual_sum - max_residual - min_residual) * row_count / (row_count - 2)
        )
        clipped = signum(residual_sum) * least(
            F.abs(residual_sum), weight_sum * small_group_cap
        )
        return when(row_count > 2, trimmed).otherwise(clipped) / (
            weight_sum + shrinkage
        )

    aggs_by_fold = [build_residual_aggs(holdout) for holdout in range(FOLDS)]
    agg_exprs = {
        name: expr for fold_aggs in aggs_by_fold for name, expr in fold_aggs.items()
    }
    fold_preds = [
        F.expr(linear_exprs[holdout]) + zeroifnull(compute_group_effect(holdout))
        for holdout in range(FOLDS)
    ]
    prediction = array(*fold_preds)[col("fold")].alias("prediction")
    return with_group_aggregates(df, col(group), **agg_exprs).select(
        *df.columns, prediction
    )


def _fit_linear(df: DataFrame, terms: Sequence[str]) -> list[list[float]]:
    """Fit ridge coefficients of ``terms`` for each held-out fold, using per-fold Gram matrices."""
    variables = [*terms, "target"]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sum_exprs = [
        F.expr(f"sum(weight * {variables[i]} * {variables[j]})") for i, j in index_pairs
    ]
    moments = np.zeros((FOLDS, len(variables), len(variables)))
    for fold, *values in (
        df.dropna(subset="target").groupBy("fold").agg(*sum_exprs).collect()
    ):
        for (i, j), value in zip(index_pairs, values):
            moments[fold, i, j] = moments[fold, j, i] = value
    coefs_by_fold = []
    for holdout in range(FOLDS):
        train_moments = np.delete(moments, holdout, axis=0).sum(axis=0)
        regularized_gram = train_moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms))
        coefs_by_fold.append(
            np.linalg.lstsq(regularized_gram, train_moments[:-1, -1], rcond=None)[
                0
            ].tolist()
        )
    return coefs_by_fold
