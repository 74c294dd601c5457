"""Choosing the penalty of the linear models by how well they predict unseen seasons."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..functions.columns import ratio
from ..learning import data as D
from ..learning.linear import coordinate_descent
from ..learning.partials import batch_sums
from .modeling import ModelingRun

ALPHAS = (0.1, 0.01, 0.001, 0.0001)
L1_RATIOS = (1.0, 0.5)


@dataclass
class Moments:
    """Sums of products of the columns (1, features, label) over some rows."""

    table: np.ndarray

    def fit(self, alpha: float, l1_ratio: float) -> np.ndarray:
        """Weights of (1, features) that minimise the penalised error on features
        scaled by these rows' own means and deviations."""
        mean = self.table[0] / self.table[0, 0]
        spread = self.table / self.table[0, 0] - np.outer(mean, mean)
        deviation = np.sqrt(np.maximum(np.diag(spread)[1:-1], 0))
        varies = deviation > 1e-7  # the columns come with deviations near 1
        scale = np.where(varies, deviation, 1.0)
        weights = np.zeros(len(scale))
        part = np.flatnonzero(varies)
        inner = spread[1:-1, 1:-1][np.ix_(part, part)] / np.outer(scale[part], scale[part])
        weights[part] = coordinate_descent(inner, spread[1:-1, -1][part] / scale[part], alpha * l1_ratio, 0.5 * alpha * (1 - l1_ratio), tol=1e-10)
        weights /= scale
        return np.concatenate([[mean[-1] - mean[1:-1] @ weights], weights])

    def squared_error(self, weights: np.ndarray) -> float:
        residual = np.append(-weights, 1.0)
        return float(residual @ self.table @ residual)


def season_moments(rows: DataFrame, width: int, seasons: list[int]) -> np.ndarray:
    """One table of :class:`Moments` for each season, in one pass over scaled rows."""
    side = width + 2
    numbered = rows.select(F.concat(F.array(F.col("year").cast("double")), D.SCALED).alias(D.SCALED), D.LABEL)

    def sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = np.zeros((len(seasons), side, side))
        for i, season in enumerate(seasons):
            own = x[:, 0] == season
            full = np.column_stack([np.ones(own.sum()), x[own, 1:], y[own]])
            out[i] = full.T @ full
        return out.ravel()

    return batch_sums(numbered, width + 1, len(seasons) * side * side, sums).reshape(-1, side, side)


def tune_linear_penalty(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Find the penalty with which the linear models best predict seasons they have not seen.

    Each history season is predicted by a fit on all others; the holdout season only
    checks the result. Every fit needs no more than the seasons' sums of products, so
    the rows are read once and the fits run as separate tasks.
    """
    run = ModelingRun(spark, root, as_of_year)
    rows = D.model_rows(run.table, run.names).where(F.col("year") < as_of_year)
    seasons = sorted(r.year for r in rows.select("year").distinct().collect())
    past = [i for i, season in enumerate(seasons) if season < as_of_year - 1]
    schema = "alpha double, l1_ratio double, cv_mse double, holdout_mse double, best boolean"
    if len(past) < 2:
        return spark.createDataFrame([], schema)
    scaler = D.fit_scaler(D.history(rows, as_of_year), run.names)
    tables = season_moments(scaler.apply(rows), run.width, seasons)
    history, held = tables[past].sum(axis=0), tables[len(past):].sum(axis=0)

    def errors(batches):
        for batch in batches:
            found = []
            for alpha, l1_ratio, left_out in zip(*(column.to_pylist() for column in batch.columns)):
                fitted_on, judged_on = (history, held) if left_out < 0 else (history - tables[left_out], tables[left_out])
                found.append(Moments(judged_on).squared_error(Moments(fitted_on).fit(alpha, l1_ratio)))
            yield batch.append_column("error", pa.array(found, pa.float64()))

    fits = [(alpha, l1_ratio, i) for alpha in ALPHAS for l1_ratio in L1_RATIOS for i in [-1, *past]]
    plan = spark.createDataFrame(fits, "alpha double, l1_ratio double, left_out int").repartition(len(fits) // 4)
    judged = plan.mapInArrow(errors, "alpha double, l1_ratio double, left_out int, error double")
    mean = lambda where, rows: ratio(F.sum(F.when(where, F.col("error"))), F.lit(float(rows)))
    scores = judged.groupBy("alpha", "l1_ratio").agg(mean(F.col("left_out") >= 0, history[0, 0]).alias("cv_mse"),
                                                    mean(F.col("left_out") < 0, held[0, 0]).alias("holdout_mse")).collect()
    best = min(scores, key=lambda r: (r.cv_mse, -r.alpha, -r.l1_ratio))
    return spark.createDataFrame([(*r, r is best) for r in scores], schema)
