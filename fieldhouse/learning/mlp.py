"""Two-hidden-layer ReLU regressor trained on the gradient over all rows.

Each step sends the weights to every task, which sums loss and gradient over
its rows; Spark adds up the sums, and the driver takes a limited-memory BFGS
step. The loss is half the mean squared error plus an L2 penalty
``alpha / 2n`` over the weight matrices. Training stops when the loss has not
improved by ``tol`` for ``n_iter_no_change`` steps, or after ``max_iter``
steps. Scoring is a vectorised forward pass inside ``mapInArrow``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from .data import SCALED
from .partials import Blocks, append_scores

PREDICTION = "prediction"


def init_weights(sizes: list[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and biases for each layer."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vec: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    params, i = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        params.append(vec[i:i + fan_in * fan_out].reshape(fan_in, fan_out)); i += fan_in * fan_out
        params.append(vec[i:i + fan_out]); i += fan_out
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    acts = [x]
    n_layers = len(params) // 2
    for k in range(n_layers):
        z = acts[-1] @ params[2 * k] + params[2 * k + 1]
        acts.append(np.maximum(z, 0.0) if k < n_layers - 1 else z)
    return acts


def loss_and_grad(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, alpha: float):
    acts = forward(params, x)
    n = len(y)
    out = acts[-1][:, 0]
    diff = out - y
    weights = params[0::2]
    loss = 0.5 * np.mean(diff ** 2) + 0.5 * alpha * sum((w * w).sum() for w in weights) / n
    grads = [None] * len(params)
    delta = (diff / n)[:, None]
    n_layers = len(params) // 2
    for k in reversed(range(n_layers)):
        grads[2 * k] = acts[k].T @ delta + alpha * params[2 * k] / n
        grads[2 * k + 1] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ params[2 * k].T) * (acts[k] > 0)
    return loss, grads


def descent_direction(grad: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Limited-memory BFGS direction from recent (weight change, gradient change) pairs."""
    if not steps:
        return -grad / max(1.0, float(np.abs(grad).sum()))
    q, shares = grad.copy(), []
    for s, y in reversed(steps):
        shares.append((s @ q) / (s @ y))
        q -= shares[-1] * y
    s, y = steps[-1]
    q *= (s @ y) / (y @ y)
    for (s, y), share in zip(steps, reversed(shares)):
        q += (share - (y @ q) / (s @ y)) * s
    return -q


@dataclass
class MLPModel:
    sizes: list[int]
    weights: np.ndarray
    loss_curve: list[float] = field(default_factory=list)

    def predict(self, rows: DataFrame, out: str = PREDICTION, x_col: str = SCALED) -> DataFrame:
        sizes, weights = self.sizes, self.weights
        return append_scores(rows, x_col, out, lambda x: forward(unflatten(weights, sizes), x)[-1][:, 0])

    def params(self) -> dict:
        return {"sizes": self.sizes, "weights": self.weights.tolist(), "loss_curve": self.loss_curve}

    @classmethod
    def from_params(cls, params: dict) -> "MLPModel":
        return cls(list(params["sizes"]), np.asarray(params["weights"], dtype=float),
                   list(params.get("loss_curve", [])))


@dataclass
class MLPRegressor:
    hidden: tuple[int, ...] = (100, 50)
    alpha: float = 1e-4
    max_iter: int = 1000
    seed: int = 42
    tol: float = 1e-4
    n_iter_no_change: int = 10
    memory: int = 10
    name: str = "Neural Network (MLP) Regressor"

    def fit(self, train: DataFrame, width: int) -> MLPModel:
        sizes = [width, *self.hidden, 1]
        vec = flatten(init_weights(sizes, self.seed))
        penalised = flatten([np.full_like(p, 1.0 - i % 2) for i, p in enumerate(unflatten(vec, sizes))])
        data = Blocks.of(train, width)

        def evaluate(at: np.ndarray) -> tuple[float, np.ndarray]:
            def sums(x, y):
                loss, grads = loss_and_grad(unflatten(at, sizes), x, y, alpha=0.0)
                return len(y) * np.concatenate([[1.0, loss], flatten(grads)])

            total = data.sums(vec.size + 2, sums)
            n = max(total[0], 1.0)
            weights = at * penalised
            return (total[1] + 0.5 * self.alpha * weights @ weights) / n, (total[2:] + self.alpha * weights) / n

        try:
            loss, grad = evaluate(vec)
            curve, steps, best, stall = [float(loss)], [], loss, 0
            while len(curve) <= self.max_iter and stall < self.n_iter_no_change and np.abs(grad).max() > 1e-9:
                direction, length = descent_direction(grad, steps), 1.0
                new_loss, new_grad = evaluate(vec + direction)
                while not new_loss <= loss + 1e-4 * length * (grad @ direction) and length > 1e-6:
                    length /= 4
                    new_loss, new_grad = evaluate(vec + length * direction)
                if not new_loss < loss:
                    if not steps:
                        break
                    steps.clear()  # start again from the plain gradient
                    continue
                change = (length * direction, new_grad - grad)
                if change[0] @ change[1] > 1e-12:
                    steps = [*steps, change][-self.memory:]
                vec, loss, grad = vec + change[0], new_loss, new_grad
                curve.append(float(loss))
                stall = stall + 1 if loss > best - self.tol else 0
                best = min(best, loss)
        finally:
            data.close()
        return MLPModel(sizes, vec, curve)
