"""The eight candidate regressors, in leaderboard order, and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .boosting import GradientBoosting, PenalisedBoosting
from .forest import RandomForest
from .linear import ElasticNet, Lasso, LinearRegression
from .mlp import MLPRegressor
from .svr import LinearSVR


def candidates() -> list:
    """Fresh estimators with their default settings, in leaderboard order."""
    return [
        LinearRegression(),
        Lasso(alpha=0.1),
        ElasticNet(alpha=0.1, l1_ratio=0.5),
        RandomForest(trees=100, seed=42),
        GradientBoosting(trees=100, depth=3, rate=0.1),
        LinearSVR(C=1.0, epsilon=0.1),
        PenalisedBoosting(trees=100, depth=6, rate=0.3, penalty=1.0),
        MLPRegressor(hidden=(100, 50), alpha=1e-4, max_iter=1000, seed=42),
    ]


MODEL_NAMES = tuple(c.name for c in candidates())


def position_of(name: str) -> int:
    return MODEL_NAMES.index(name) + 1


def by_name(name: str):
    for est in candidates():
        if est.name == name:
            return est
    raise KeyError(f"unknown model {name!r}; choose one of {', '.join(MODEL_NAMES)}")


def r2_expr(n: Column, mse: Column, var: Column) -> Column:
    """1 - SSE/SST about the evaluated rows' own mean; a constant label gives
    1 for a perfect fit and 0 otherwise; fewer than two rows give NULL."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - mse / var)
    )


def evaluate(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows``, ``mse`` and ``r2`` of ``prediction`` against ``label``."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
        F.var_pop(label).alias("_var"),
    )
    return agg.select("rows", "mse", r2_expr(F.col("rows"), F.col("mse"), F.col("_var")).alias("r2"))


def choose_best(leaderboard: DataFrame) -> DataFrame:
    """The row with the largest defined R2 (NULL and NaN ignored); the
    smallest position wins a tie."""
    defined = leaderboard.where(F.col("r2").isNotNull() & ~F.isnan("r2"))
    return defined.orderBy(F.desc("r2"), F.asc("position")).limit(1)
