"""Boosted regression trees whose leaf values carry an L2 penalty.

Each tree fits what the trees before it leave over. A leaf of ``n`` rows predicts
``sum / (n + penalty)``, and a node is split where that lowers the penalised error
the most. Rows are kept as blocks of binned features. Each level of a tree is one
pass: the tasks sum counts and residuals by node, feature and bin, the executors
merge these tables and choose the splits, and only the splits reach the driver. Where
all rows fit in one partition, its sums are already complete, and its task goes on
from level to level and tree to tree by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F

from .data import LABEL, SCALED
from .partials import append_scores, arrays

PREDICTION = "prediction"
ROWS_PER_PARTITION = 50_000
#: Residuals are worked out anew from all trees after this many, which keeps lineage short.
TREES_PER_RESTART = 10


def bin_edges(train: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """The values that part each feature into at most ``bins`` bins of like size."""
    values = train.select(F.posexplode(SCALED).alias("feature", "value")).groupBy("feature")
    edges = F.percentile_approx("value", [i / bins for i in range(1, bins)], 10_000).alias("edges")
    found = {r.feature: np.unique(r.edges) for r in values.agg(edges).collect()}
    return [found.get(i, np.zeros(0)) for i in range(width)]


def codes_of(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value; an edge belongs to the bin below it."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def node_of(values: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Place of each row in the level below the given nodes, which are listed from
    the root level by level. Rows above a node's cut go right."""
    at, rows = np.zeros(len(values), np.int64), np.arange(len(values))
    for _ in range(len(features).bit_length()):
        at = 2 * at + 1 + (values[rows, features[at]] > cuts[at])
    return at - len(features)


def best_splits(counts: np.ndarray, sums: np.ndarray, penalty: float) -> tuple[np.ndarray, ...]:
    """Feature and bin of each node's best cut, then counts and sums of the two sides.

    Takes tables of nodes by features by bins. A node that no cut improves gets the
    last bin of the first feature, so that all of its rows stay on the left.
    """
    nodes, _, bins = counts.shape
    left, left_sum = counts.cumsum(axis=2), sums.cumsum(axis=2)
    n, total = left[:, :1, -1:], left_sum[:, :1, -1:]
    right, right_sum = n - left, total - left_sum
    score = lambda s, k: s * s / np.maximum(k + penalty, 1e-300)
    gain = np.where((left > 0) & (right > 0), score(left_sum, left) + score(right_sum, right) - score(total, n), 0.0).reshape(nodes, -1)
    every = np.arange(nodes)
    best = gain.argmax(axis=1)
    best = np.where(gain[every, best] > 1e-12, best, bins - 1)
    sides = [np.stack([a.reshape(nodes, -1)[every, best], b.reshape(nodes, -1)[every, best]], axis=1).ravel()
             for a, b in ((left, right), (left_sum, right_sum))]
    return best // bins, best % bins, *sides


@dataclass
class BoostedModel:
    """``features`` and ``cuts`` hold a row of inner nodes for each tree, ``leaves`` a row of values."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: DataFrame, out: str = PREDICTION, x_col: str = SCALED) -> DataFrame:
        base, trees = self.base, list(zip(self.features, self.cuts, self.leaves))
        return append_scores(rows, x_col, out, lambda x: base + sum(leaves[node_of(x, f, c)] for f, c, leaves in trees))

    def params(self) -> dict:
        return {"base": self.base, "features": self.features.tolist(), "cuts": self.cuts.tolist(), "leaves": self.leaves.tolist()}

    @classmethod
    def from_params(cls, params: dict) -> "BoostedModel":
        return cls(params["base"], np.array(params["features"], dtype=np.int64), np.array(params["cuts"], dtype=float),
                   np.array(params["leaves"], dtype=float))


@dataclass
class PenalisedBoosting:
    """Squared-loss boosting that starts from the label's mean; nothing in it is random."""

    trees: int = 100
    depth: int = 6
    rate: float = 0.3
    penalty: float = 1.0
    bins: int = 256
    name: str = "XGBoost Regressor"

    def fit(self, train: DataFrame, width: int) -> BoostedModel:
        count, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
        base = mean or 0.0
        edges = bin_edges(train, width, self.bins)
        model = BoostedModel(base, *(np.zeros((0, size), kind) for size, kind in
                                     ((2 ** self.depth - 1, np.int64), (2 ** self.depth - 1, float), (2 ** self.depth, float))))
        if not count:
            return model

        def binned(batches):
            for batch in batches:
                x, y = arrays(batch, width)
                yield pa.record_batch([pa.array([codes_of(x, edges).tobytes()]), pa.array([(y - base).tobytes()])], ["codes", "rest"])

        blocks = (train.select(SCALED, LABEL).repartition(count // ROWS_PER_PARTITION + 1).mapInArrow(binned, "codes binary, rest binary").rdd
                  .map(lambda b: (np.frombuffer(b.codes, np.uint8).reshape(-1, width), np.frombuffer(b.rest))).persist(StorageLevel.MEMORY_AND_DISK))
        limits = np.full((width, self.bins), np.inf)
        for i, e in enumerate(edges):
            limits[i, :len(e)] = e
        grown, before, rest = [], blocks, blocks
        try:
            if blocks.getNumPartitions() == 1:
                grown = blocks.mapPartitions(lambda own: self._alone(list(own), width)).collect()
                return self._model(base, limits, grown)
            for number in range(1, self.trees + 1):
                grown.append(self._grow(rest, width))
                if before is not blocks:
                    before.unpersist()
                before = rest
                rest = _without(blocks, list(grown)) if number % TREES_PER_RESTART == 0 else _without(rest, grown[-1:])
                rest.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            for stored in (before, rest, blocks):
                stored.unpersist()
        return self._model(base, limits, grown)

    @staticmethod
    def _model(base: float, limits: np.ndarray, grown: list) -> BoostedModel:
        features, cuts, leaves = (np.array(part) for part in zip(*grown))
        return BoostedModel(base, features, limits[features, cuts], leaves)

    def _alone(self, rest: list, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All trees, from blocks that hold all rows."""
        for _ in range(self.trees):
            yield (tree := self._grow(rest, width))
            rest = [_less(block, [tree]) for block in rest]

    def _grow(self, rest: RDD | list, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, cut bins and leaf values of one tree on the residuals."""
        features = cuts = np.zeros(0, np.int64)
        for level in range(self.depth):
            feature, cut, counts, sums = _level_splits(rest, features, cuts, (2 ** level, width, self.bins), self.penalty)
            features, cuts = np.append(features, feature), np.append(cuts, cut)
        return features, cuts, self.rate * sums / np.maximum(counts + self.penalty, 1e-300)


def GradientBoosting(trees: int = 100, depth: int = 3, rate: float = 0.1) -> PenalisedBoosting:
    """Plain boosted trees: a leaf predicts the mean of what is left over there."""
    return PenalisedBoosting(trees, depth, rate, penalty=0.0, bins=32, name="Gradient Boosting Regressor")


def _without(rest: RDD, trees: list) -> RDD:
    """The blocks with the trees' predictions taken off their residuals."""
    return rest.map(lambda block: _less(block, trees))


def _less(block: tuple[np.ndarray, np.ndarray], trees: list) -> tuple[np.ndarray, np.ndarray]:
    codes, residual = block
    return codes, residual - sum(leaves[node_of(codes, f, c)] for f, c, leaves in trees)


def _level_splits(rest: RDD | list, features: np.ndarray, cuts: np.ndarray, shape: tuple[int, int, int], penalty: float) -> list[np.ndarray]:
    """The best splits of the next level's nodes, as ``best_splits`` gives them."""
    nodes, width, bins = shape

    def tables(blocks):
        total = np.zeros((2, nodes, width, bins))
        for codes, residual in blocks:
            first = node_of(codes, features, cuts) * bins
            for feature, column in enumerate(codes.T):  # one at a time: small arrays stay in the processor's cache
                cell = first + column
                for table, weights in zip(total, (None, residual)):
                    table[:, feature] += np.bincount(cell, weights, nodes * bins).reshape(nodes, bins)
        yield from enumerate(total.reshape(2, nodes, 1, width, bins).swapaxes(0, 1))

    if isinstance(rest, list):
        found = {node: best_splits(*table, penalty) for node, table in tables(rest)}
    else:
        found = dict(rest.mapPartitions(tables).reduceByKey(np.add).mapValues(lambda table: best_splits(*table, penalty)).collect())
    return [np.concatenate(part) for part in zip(*(found[node] for node in range(nodes)))]
