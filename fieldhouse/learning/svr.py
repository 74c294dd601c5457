"""Linear support vector regression, solved exactly with Spark passes.

Minimises ``0.5*|w|^2 + C * sum(max(0, |y - w.x - b| - epsilon))``.

The loss is rounded over a width ``delta`` above the tube edge and minimised
by Newton steps; every step takes one pass for gradient and Hessian and one
for the slope at many step lengths. ``delta`` shrinks until few rows lie near the
tube edge. The optimum is then found exactly for those, while all others keep
their side, which a last pass confirms. Only sums and these few rows reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from .linear import LinearModel
from .partials import Blocks

#: Rows near the tube edge from which the optimum is found.
MOST_ROWS = 2_000
LENGTHS = np.concatenate([[0.0], np.geomspace(1e-6, 1, 31), [1.5, 2, 4, 8]])


def with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def slope(r: np.ndarray, eps: float, delta: float) -> np.ndarray:
    """Derivative of the rounded loss by the residual."""
    return np.sign(r) * np.clip((np.abs(r) - eps) / delta, 0, 1)


def settled(x: np.ndarray, y: np.ndarray, theta: np.ndarray, pull: np.ndarray, c: float, eps: float) -> np.ndarray | None:
    """The optimum for a few rows, where all others pull with a constant force.

    Goes to the optimum for the rows now held on the tube edge. A row that meets
    the edge on the way is held there; one that the edge can't hold is let go.
    """
    r, size = y - x @ theta, len(theta)
    held, side = np.zeros(len(y), bool), np.sign(r)
    force = c * side * (np.abs(r) > eps)
    # A slight hold on the intercept, which moves along, keeps steps finite.
    curve = np.diag(np.append(np.ones(size - 1), 1e-6))
    for _ in range(20 * len(y) + 100):
        on = np.flatnonzero(held)
        rest = pull + x[~held].T @ force[~held]
        rest[-1] += curve[-1, -1] * theta[-1]
        system = np.block([[curve, -x[on].T], [x[on], np.zeros((len(on), len(on)))]])
        solved = np.linalg.lstsq(system, np.append(rest, y[on] - side[on] * eps), rcond=None)[0]
        step = solved[:size] - theta
        gap, along = y - x @ theta - np.array([[eps], [-eps]]), x @ step
        meets = ~held & (np.abs(gap) > 1e-12) & (gap * along > 0)
        length = np.divide(gap, along, out=np.full(gap.shape, np.inf), where=meets)
        if length.min(initial=np.inf) < 1:
            edge, row = np.unravel_index(length.argmin(), length.shape)
            theta = theta + length[edge, row] * step
            held[row], side[row] = True, 1 - 2 * edge
            continue
        theta = theta + step
        push = solved[size:] * side[on]
        over = np.maximum(-push, push - c)
        if over.max(initial=0) > 1e-9:
            row = on[over.argmax()]
            held[row], force[row] = False, c * side[row] * (push[over.argmax()] > c)
        elif np.abs(step).max() < 1e-11:
            return theta
    return None


@dataclass
class LinearSVR:
    C: float = 1.0
    epsilon: float = 0.1
    least_delta: float = 1e-9
    max_steps: int = 60
    name: str = "Support Vector Machine (SVM) Regressor"

    def _newton(self, train: Blocks, theta: np.ndarray, delta: float) -> np.ndarray:
        """Minimum of the rounded objective, from theta on."""
        size, c, eps = len(theta), self.C, self.epsilon
        penalised = np.append(np.ones(size - 1), 0.0)
        for _ in range(self.max_steps):
            def curvature(x, y, theta=theta):
                x = with_one(x)
                r = y - x @ theta
                zone = x[(np.abs(r) > eps) & (np.abs(r) < eps + delta)]
                return np.concatenate([[len(zone)], -c * x.T @ slope(r, eps, delta), (c / delta * zone.T @ zone).ravel()])

            sums = train.sums(1 + size + size * size, curvature)
            grad = sums[1:1 + size] + penalised * theta
            if np.abs(grad).max() < 1e-9:
                break
            hessian = sums[1 + size:].reshape(size, size) + np.diag(penalised)
            # Without rows in the zone nothing curves along the intercept.
            hessian[-1, -1] += c if sums[0] == 0 else 1e-12 * hessian[-1, -1]
            step = -np.linalg.lstsq(hessian, grad, rcond=1e-15)[0]

            def slopes(x, y, theta=theta, step=step):
                x = with_one(x)
                along = x @ step
                return -c * along @ slope((y - x @ theta)[:, None] - along[:, None] * LENGTHS, eps, delta)

            rising = (train.sums(len(LENGTHS), slopes)
                      + (penalised * step) @ theta + LENGTHS * ((penalised * step) @ step))
            # The slope never falls along the step: go to where it crosses zero.
            after = int(np.argmax(rising > 0)) if (rising > 0).any() else 0
            if after:
                low, high = rising[after - 1], rising[after]
                length = LENGTHS[after - 1] + (LENGTHS[after] - LENGTHS[after - 1]) * -low / (high - low)
            else:
                length = LENGTHS[-1] if rising[0] < 0 else 0.0
            theta = theta + length * step
            if np.abs(length * step).max() < 1e-13:
                break
        return theta

    def _settle(self, train: Blocks, theta: np.ndarray, delta: float) -> np.ndarray | None:
        """The exact optimum if only rows near the tube edge are yet to take their side."""
        size, c, eps, width = len(theta), self.C, self.epsilon, 4 * delta

        def close(block):
            x, y = block
            near = np.flatnonzero(np.abs(np.abs(y - with_one(x) @ theta) - eps) < width)[:MOST_ROWS + 1]
            return zip(x[near], y[near])

        rows = train.parts.flatMap(close).take(MOST_ROWS + 1)
        if len(rows) > MOST_ROWS:
            return None  # a narrower zone is needed

        def pull(x, y):
            x = with_one(x)
            r = y - x @ theta
            return c * x.T @ (np.sign(r) * (np.abs(r) - eps >= width))

        x = with_one(np.array([r[0] for r in rows], float).reshape(len(rows), size - 1))
        exact = settled(x, np.array([r[1] for r in rows], float), theta, train.sums(size, pull), c, eps)
        if exact is None:
            return None

        def moved(x, y):
            x = with_one(x)
            r, new = y - x @ theta, y - x @ exact
            outside, inside = np.abs(r) - eps >= width, np.abs(r) - eps <= -width
            wrong = outside & (np.sign(r) * new < eps - 1e-9) | inside & (np.abs(new) > eps + 1e-9)
            return np.array([wrong.sum()], float)

        return exact if train.sums(1, moved)[0] == 0 else None

    def fit(self, train: DataFrame, width: int, label_mean: float = 0.0) -> LinearModel:
        theta, delta = np.append(np.zeros(width), float(label_mean)), 1.0
        blocks = Blocks.of(train, width)
        try:
            while True:
                theta = self._newton(blocks, theta, delta)
                exact = self._settle(blocks, theta, delta) if delta < 1 else None
                if exact is not None or delta <= self.least_delta:
                    theta = theta if exact is None else exact
                    return LinearModel(theta[:-1], float(theta[-1]))
                delta /= 10
        finally:
            blocks.close()
