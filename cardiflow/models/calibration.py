"""Platt scaling, which converts a classifier's margins into probabilities.

See Lin, Lin and Weng, "A note on Platt's probabilistic outputs for support vector machines"
(2007). All groups are fitted together with one aggregation per Newton step, so neither a group's
margins nor the list of groups has to fit in memory.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import finite_or_null
from cardiflow.operators.joins import broadcast_if_small
from cardiflow.session import materialize, materialize_and_count

logger = logging.getLogger(__name__)

_MAX_STEPS = 100
_GROUP_STAT_COLUMNS = ("n_positive", "n_negative", "center", "spread")


def fit_sigmoids(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit `p = 1 / (1 + exp(sigmoid_a * margin + sigmoid_b))` to `label` for each group.

    Labels are smoothed using the class counts n_positive and n_negative, so the optimum is finite
    even if the classes are separable. `loss` is the mean cross-entropy at the optimum. Groups with
    fewer than two distinct finite margins are omitted.
    """
    valid_df = df.filter(
        F.col("label").isin(0, 1) & finite_or_null("margin").isNotNull()
    )
    margins = materialize(valid_df.select(*group_cols, "label", "margin"))
    pending, n_groups = materialize_and_count(_initialize_params(margins, group_cols))
    finished = []
    for _ in range(_MAX_STEPS):
        margins_with_params = margins.join(
            broadcast_if_small(pending, n_groups), list(group_cols)
        )
        state = materialize(_newton_step(margins_with_params, group_cols))
        finished.append(state.filter("converged"))
        pending = state.filter("NOT converged")
        if pending.isEmpty():
            break
    else:
        logger.warning(
            "%d sigmoids did not converge in %d steps", pending.count(), _MAX_STEPS
        )
        finished.append(pending)
    return reduce(DataFrame.unionByName, finished).selectExpr(
        *group_cols,
        "n_positive",
        "n_negative",
        "a / spread AS sigmoid_a",
        "b - a * center / spread AS sigmoid_b",
        "best_loss AS loss",
    )


def _soft_target(prevalence: Column) -> Column:
    """Return the mean Platt-smoothed label for rows with the given disease prevalence."""
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    return prevalence * (n_positive + 1) / (n_positive + 2) + (1 - prevalence) / (
        n_negative + 2
    )


def _initialize_params(margins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Initialize the parameters using linear discriminant analysis.

    The best intercept-only sigmoid is the initial backtracking target. The candidate parameters
    (a, b) and the best parameters so far both apply to standardized margins.
    """
    margin = F.col("margin")
    is_positive = F.col("label") == 1
    group_stats = margins.groupBy(*group_cols).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
        F.avg(margin).alias("center"),
        F.when(F.min(margin) < F.max(margin), F.stddev_pop(margin)).alias("spread"),
        F.avg("label").alias("ill"),
        (
            F.avg(F.when(is_positive, margin)) - F.avg(F.when(~is_positive, margin))
        ).alias("apart"),
    )
    return (
        group_stats.filter("spread > 0")
        .withColumn("prior", _soft_target(F.col("ill")))
        .selectExpr("*", "coalesce(apart / spread, 0) AS gap")
        .selectExpr("*", "gap / (1.01D - ill * (1 - ill) * gap * gap) AS slope")
        .selectExpr(
            *group_cols,
            *_GROUP_STAT_COLUMNS,
            "-slope AS a",
            "ln(1 / prior - 1) + slope * gap * (0.5D - ill) AS b",
            "0D AS best_a",
            "ln(1 / prior - 1) AS best_b",
            "-prior * ln(prior) - (1 - prior) * ln(1 - prior) AS best_loss",
        )
    )


def _evaluate_loss(
    margins_with_params: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's state with the loss, gradient and Hessian at the candidate parameters."""
    terms = (
        margins_with_params.withColumn("target", _soft_target(F.col("label")))
        .selectExpr("*", "(margin - center) / spread AS x")
        .selectExpr("*", "a * x + b AS score")
        .selectExpr("*", "1 / (1 + exp(score)) AS p")
    )
    mean_exprs = {
        "loss": "log1p(exp(-abs(score))) + greatest(score, 0) - (1 - target) * score",
        "slope_a": "(target - p) * x",
        "slope_b": "target - p",
        "curve_aa": "p * (1 - p) * x * x + 1e-14",
        "curve_ab": "p * (1 - p) * x",
        "curve_bb": "p * (1 - p) + 1e-14",
    }
    state_cols = (*_GROUP_STAT_COLUMNS, "a", "b", "best_a", "best_b", "best_loss")
    return terms.groupBy(*group_cols).agg(
        *(F.first(name).alias(name) for name in state_cols),
        *(F.avg(F.expr(expr)).alias(name) for name, expr in mean_exprs.items()),
    )


def _newton_step(
    margins_with_params: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Take a Newton step if the loss improved; otherwise backtrack halfway to the best point."""
    return (
        _evaluate_loss(margins_with_params, group_cols)
        .selectExpr("*", "curve_aa * curve_bb - curve_ab * curve_ab AS determinant")
        .selectExpr(
            "*",
            "loss <= best_loss + 1e-12 AS improved",
            "(curve_bb * slope_a - curve_ab * slope_b) / determinant AS step_a",
            "(curve_aa * slope_b - curve_ab * slope_a) / determinant AS step_b",
        )
        .selectExpr(
            *group_cols,
            *_GROUP_STAT_COLUMNS,
            "if(improved, a - step_a, (a + best_a) / 2) AS a",
            "if(improved, b - step_b, (b + best_b) / 2) AS b",
            "if(improved, a, best_a) AS best_a",
            "if(improved, b, best_b) AS best_b",
            "if(improved, loss, best_loss) AS best_loss",
            "improved AND slope_a * step_a + slope_b * step_b < 1e-12 AS converged",
        )
    )
