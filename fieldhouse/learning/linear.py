"""Linear models fitted from distributed sufficient statistics.

One pass over the training rows gives ``X'X``, ``X'y`` and the column sums
(a p-by-p matrix, p = 44 here). Least squares, the lasso and the elastic net
are then solved exactly on that small matrix: the minimum-norm least-squares
solution by eigen-decomposition, the penalised fits by cyclic coordinate
descent in covariance form. Scoring is a JVM-side dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .data import SCALED
from .partials import gram

PREDICTION = "prediction"


@dataclass
class LinearModel:
    coef: np.ndarray
    intercept: float

    def predict(self, rows: DataFrame, out: str = PREDICTION, x_col: str = SCALED) -> DataFrame:
        w = F.array(*[F.lit(float(c)) for c in self.coef])
        dot = F.aggregate(F.zip_with(x_col, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return rows.withColumn(out, dot + F.lit(float(self.intercept)))

    def params(self) -> dict:
        return {"coef": self.coef.tolist(), "intercept": float(self.intercept)}

    @classmethod
    def from_params(cls, params: dict) -> "LinearModel":
        return cls(np.asarray(params["coef"], dtype=float), float(params["intercept"]))


def centred_moments(stats: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Covariance matrix ``G``, cross-covariance ``c``, feature means and label
    mean (population normalisation, divided by n)."""
    n = stats["n"]
    mu = stats["sx"] / n
    ybar = stats["sy"] / n
    g = stats["xtx"] / n - np.outer(mu, mu)
    c = stats["xty"] / n - mu * ybar
    return g, c, mu, ybar


def least_squares(g: np.ndarray, c: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of ``G w = c``; directions with eigenvalues below
    ``rcond`` times the largest are left out, so collinear features give the
    same predictions as any other least-squares solution."""
    vals, vecs = np.linalg.eigh((g + g.T) / 2)
    keep = vals > rcond * max(vals.max(), 0.0)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return vecs @ (inv * (vecs.T @ c))


def coordinate_descent(g: np.ndarray, c: np.ndarray, l1: float, l2: float,
                       tol: float = 1e-13, max_sweeps: int = 200_000) -> np.ndarray:
    """Minimise ``0.5 w'Gw - c'w + l1*|w|_1 + l2*|w|^2`` by cyclic coordinate
    descent (``G`` positive semi-definite)."""
    p = len(c)
    w = np.zeros(p)
    r = c.copy()  # r = c - G w
    diag = np.diag(g)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            denom = diag[j] + 2.0 * l2
            if denom <= 0:
                continue
            rho = r[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
            delta = new - w[j]
            if delta != 0.0:
                r -= g[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta))
        if biggest < tol:
            break
    return w


@dataclass
class LinearRegression:
    """Least squares with an intercept."""

    name: str = "Linear Regression"

    def fit(self, train: DataFrame, width: int) -> LinearModel:
        g, c, mu, ybar = centred_moments(gram(train, width))
        w = least_squares(g, c)
        return LinearModel(w, ybar - mu @ w)


@dataclass
class ElasticNet:
    """Minimises ``SSE/(2n) + alpha*l1_ratio*|w|_1 + 0.5*alpha*(1-l1_ratio)*|w|^2``;
    ``l1_ratio = 1`` is the lasso. The intercept is not penalised."""

    alpha: float = 0.1
    l1_ratio: float = 0.5
    name: str = "ElasticNet Regression"

    def fit(self, train: DataFrame, width: int) -> LinearModel:
        g, c, mu, ybar = centred_moments(gram(train, width))
        w = coordinate_descent(g, c, self.alpha * self.l1_ratio, 0.5 * self.alpha * (1 - self.l1_ratio))
        return LinearModel(w, ybar - mu @ w)


def Lasso(alpha: float = 0.1) -> ElasticNet:
    return ElasticNet(alpha=alpha, l1_ratio=1.0, name="Lasso Regression")
