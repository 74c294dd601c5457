"""Random forest regression with fully grown trees.

Rows are kept as bins of their features. While a node of a tree holds more than
LOCAL_ROWS rows, all tasks sum counts and labels by feature and bin, and its best
cut is chosen from the sums. The rows of each smaller node then go to one task,
which grows the rest of the tree below it. These subtrees stay in a table, since
together they have about as many nodes as the rows times the trees; rows to score
are sent to the subtrees that they reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from ..session import checkpoint_root
from .boosting import bin_edges, best_splits, codes_of
from .data import LABEL, SCALED
from .partials import arrays

PREDICTION = "prediction"
CODES = "_codes"
#: Rows, with repeats, below which a node is grown by one task.
LOCAL_ROWS = 50_000
#: Rows are drawn by partition and place, so both depend on the rows' values alone.
LEAST_PARTITIONS = 16
ROWS_PER_PARTITION = 50_000
SUBTREE_DDL = "tree int, node int, features binary, cuts binary, children binary, means binary"
#: Chances that a row is drawn at most 0, 1, 2, ... times.
_DRAWN = np.cumsum([np.exp(-1) / factorial(k) for k in range(12)])


def times_drawn(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's bootstrap sample holds each of the numbered rows."""
    x = rows.astype(np.uint64) + np.uint64(((seed << 20) + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN, (x >> np.uint64(11)) / 2.0 ** 53, side="right")


@dataclass
class Nodes:
    """A tree as arrays. A row in a node whose feature is not -1 goes to its child,
    or, if its bin is above the cut, to the node after that."""

    features: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    means: np.ndarray

    KINDS = (np.int16, np.uint8, np.int32, np.float64)

    def leaf_of(self, codes: np.ndarray) -> np.ndarray:
        at = np.zeros(len(codes), np.int32)
        going = np.flatnonzero(self.features[at] >= 0)
        while len(going):
            node = at[going]
            at[going] = self.children[node] + (codes[going, self.features[node]] > self.cuts[node])
            going = going[self.features[at[going]] >= 0]
        return at

    def depth_of(self, node: int) -> int:
        depth = 0
        while node:  # the first of two children has the number that their parent holds
            node = int(np.flatnonzero((self.features >= 0) & ((self.children == node) | (self.children == node - 1)))[0])
            depth += 1
        return depth

    def parts(self) -> list[bytes]:
        return [np.asarray(part, kind).tobytes() for part, kind in
                zip((self.features, self.cuts, self.children, self.means), self.KINDS)]

    @classmethod
    def from_parts(cls, parts: list[bytes]) -> "Nodes":
        return cls(*(np.frombuffer(part, kind) for part, kind in zip(parts, cls.KINDS)))


def grown(codes: np.ndarray, labels: np.ndarray, times: np.ndarray, depth: float = np.inf) -> Nodes:
    """The tree that splits rows until the labels or all bins in a leaf are equal,
    or until it is as deep as it may be.

    Level by level, each feature keeps the rows in order of node and bin, so that
    running sums give the error of every cut. Features come one after the other,
    which keeps the arrays small enough for the processor's cache.
    """
    by_feature = np.ascontiguousarray(codes.T)
    order = [np.argsort(values, kind="stable").astype(np.int32) for values in by_feature]
    centred = (labels - labels.mean()) * times
    squares = (labels - labels.mean()) * centred
    both = times + 1j * centred  # one running sum for the two
    found, starts, first = [], np.zeros(1, np.int64), 1
    while len(starts):
        own, sizes = order[0], np.diff(np.append(starts, len(order[0])))
        node = np.repeat(np.arange(len(starts)), sizes)
        low, high = (f.reduceat(labels[own], starts) for f in (np.minimum, np.maximum))
        n, total = (np.add.reduceat(x[own], starts) for x in (times.astype(float), centred))
        mean = np.clip(np.add.reduceat((labels * times)[own], starts) / n, low, high)
        before, before_sum, within = np.cumsum(n) - n, np.cumsum(total) - total, node[1:] == node[:-1]
        gain, best = np.full((len(order), len(node)), -1.0), np.empty((len(order), len(starts)))
        for feature, (values, own) in enumerate(zip(by_feature, order)):
            bins = values[own]
            cut = np.flatnonzero((bins[1:] != bins[:-1]) & within)
            at = node[cut]
            sums = np.cumsum(both[own])[cut]
            left, left_sum = sums.real - before[at], sums.imag - before_sum[at]
            gain[feature, cut] = left_sum ** 2 / left + (total[at] - left_sum) ** 2 / (n[at] - left)
            best[feature] = np.maximum.reduceat(gain[feature], starts)
        # Of cuts that are equally good but for rounding, the first one counts.
        least = best.max(axis=0) - 1e-9 * np.add.reduceat(squares[order[0]], starts)
        feature = (best >= least).argmax(axis=0)
        splits = (best.max(axis=0) >= 0) & (low < high) & (len(found) < depth)
        hits = np.flatnonzero(gain[feature[node], np.arange(len(node))] >= np.maximum(least, 0)[node])
        hit = np.append(hits, 0)[np.searchsorted(node[hits], np.flatnonzero(splits))]
        cuts, children = np.zeros(len(starts), np.int64), np.where(splits, first + 2 * (np.cumsum(splits) - 1), 0)
        cuts[splits] = [by_feature[f, order[f][i]] for f, i in zip(feature[splits], hit)]
        found.append((np.where(splits, feature, -1), cuts, children, mean))
        # Rows of nodes that split go on, ordered by their new nodes.
        goes_on = splits[node]
        own, node = order[0][goes_on], node[goes_on]
        place = np.zeros(len(labels), np.uint16)
        place[own] = children[node] - first + (by_feature[feature[node], own] > cuts[node])
        order = [own[np.argsort(place[own], kind="stable")] for own in (own[goes_on] for own in order)]
        starts = np.flatnonzero(np.diff(place[order[0]].astype(np.int64), prepend=-1))
        first += 2 * int(splits.sum())
    return Nodes(*(np.concatenate(part) for part in zip(*found)))


@dataclass
class ForestModel:
    """`tops` holds each tree down to the nodes that single tasks grew, `subtrees`
    the rest. A top's leaf with a mean has no subtree."""

    edges: list[np.ndarray]
    tops: list[Nodes]
    subtrees: DataFrame

    def predict(self, rows: DataFrame, out: str = PREDICTION, x_col: str = SCALED) -> DataFrame:
        edges, tops, width = self.edges, self.tops, len(self.edges)

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(batch.schema.get_field_index(x_col)).flatten().to_numpy(zero_copy_only=False)
                yield batch.append_column(CODES, _lines(codes_of(x.reshape(batch.num_rows, width), edges)))

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, width)
                for tree, top in enumerate(tops):
                    leaf = top.leaf_of(codes)
                    nodes = np.unique(leaf)
                    yield pa.record_batch([pa.array([tree] * len(nodes), pa.int32()), pa.array(nodes, pa.int32()),
                                           pa.array([codes[leaf == k].tobytes() for k in nodes], pa.binary())], ["tree", "node", "codes"])

        def scored(asked: pa.Table, held: pa.Table) -> pa.Table:
            parts = asked.column("codes").to_pylist()
            codes = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
            if not len(codes):
                means = np.zeros(0)
            elif held.num_rows:
                tree = Nodes.from_parts([held.column(name)[0].as_py() for name in held.column_names[2:]])
                means = tree.means[tree.leaf_of(codes)]
            else:
                means = np.full(len(codes), tops[asked.column("tree")[0].as_py()].means[asked.column("node")[0].as_py()])
            return pa.table([_lines(codes), pa.array(means)], [CODES, out])

        own = rows.mapInArrow(coded, T.StructType([*rows.schema.fields, T.StructField(CODES, T.BinaryType())]))
        asked = own.select(CODES).distinct().mapInArrow(sent, "tree int, node int, codes binary")
        answers = asked.groupBy("tree", "node").cogroup(self.subtrees.groupBy("tree", "node")).applyInArrow(scored, f"{CODES} binary, {out} double")
        return own.join(answers.groupBy(CODES).agg(F.avg(out).alias(out)), CODES).drop(CODES)

    def save(self, path: str) -> None:
        spark = self.subtrees.sparkSession
        self.subtrees.write.mode("overwrite").parquet(f"{path}/subtrees")
        tops = [(k, 0, *map(bytearray, top.parts())) for k, top in enumerate(self.tops)]
        spark.createDataFrame(tops, SUBTREE_DDL).coalesce(1).write.mode("overwrite").parquet(f"{path}/tops")
        edges = [(i, e.tolist()) for i, e in enumerate(self.edges)]
        spark.createDataFrame(edges, "feature int, edges array<double>").coalesce(1).write.mode("overwrite").parquet(f"{path}/edges")

    @classmethod
    def load(cls, spark, path: str) -> "ForestModel":
        edges = [np.array(r.edges, float) for r in spark.read.parquet(f"{path}/edges").orderBy("feature").collect()]
        tops = [Nodes.from_parts(r[2:]) for r in spark.read.parquet(f"{path}/tops").orderBy("tree").collect()]
        return cls(edges, tops, spark.read.parquet(f"{path}/subtrees"))


def _lines(codes: np.ndarray) -> pa.Array:
    """Each row's bins as one binary value."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(np.ascontiguousarray(codes))]).cast(pa.binary())


@dataclass
class RandomForest:
    """Each tree sees a bootstrap sample of the rows and every feature at each split."""

    trees: int = 100
    seed: int = 42
    bins: int = 32
    max_depth: int | None = None
    name: str = "Random Forest Regressor"
    kind: str = "forest"

    def fit(self, train: DataFrame, width: int) -> ForestModel:
        checkpoint_root(train.sparkSession)  # the subtrees are kept there
        edges, seed, deepest = bin_edges(train, width, self.bins), self.seed, self._deepest()

        def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << 32
            for batch in batches:
                x, y = arrays(batch, width)
                yield pa.record_batch([pa.array([first]), pa.array([codes_of(x, edges).tobytes()]), pa.array([y.tobytes()])], ["first", "codes", "labels"])
                first += len(y)

        partitions = max(LEAST_PARTITIONS, train.count() // ROWS_PER_PARTITION)
        dealt = train.select(SCALED, LABEL).repartition(partitions, SCALED, LABEL).sortWithinPartitions(LABEL, SCALED)
        blocks = dealt.mapInArrow(binned, "first long, codes binary, labels binary").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tops, open_nodes = self._tops(blocks, width)

            def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for first, codes, labels in _unpacked((row for batch in batches for row in batch.to_pylist()), width):
                    for tree, top in enumerate(tops):
                        times = times_drawn(first + np.arange(len(labels)), tree, seed)
                        leaf = np.where(times > 0, top.leaf_of(codes), -1)
                        held = [(k, leaf == k) for k in np.intersect1d(leaf, open_nodes[tree])]
                        yield pa.record_batch([
                            pa.array([tree] * len(held), pa.int32()), pa.array([k for k, _ in held], pa.int32()), pa.array([first] * len(held), pa.int64()),
                            *(pa.array([x[own].tobytes() for _, own in held], pa.binary()) for x in (codes, labels, times.astype(np.uint8)))],
                            ["tree", "node", "first", "codes", "labels", "times"])

            def subtree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
                rows = rows.sort_by("first")
                codes, labels, times = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in
                                        (("codes", np.uint8), ("labels", float), ("times", np.uint8)))
                tree, node = (k.as_py() for k in key)
                parts = grown(codes.reshape(-1, width), labels, times, deepest - tops[tree].depth_of(node)).parts()
                return pa.table([pa.array([k], pa.int32()) for k in (tree, node)] + [pa.array([part], pa.binary()) for part in parts],
                                ["tree", "node", "features", "cuts", "children", "means"])

            rows = blocks.mapInArrow(sent, "tree int, node int, first long, codes binary, labels binary, times binary")
            tasks = max(1, sum(map(len, open_nodes)))
            subtrees = rows.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInArrow(subtree, SUBTREE_DDL).checkpoint()
            return ForestModel(edges, tops, subtrees)
        finally:
            blocks.unpersist()

    def _deepest(self) -> float:
        return np.inf if self.max_depth is None else self.max_depth

    def _tops(self, blocks: DataFrame, width: int) -> tuple[list[Nodes], list[list[int]]]:
        """Each tree down to nodes of at most LOCAL_ROWS rows, and these nodes. A
        larger node that no cut improves is a leaf."""
        bins, seed = self.bins, self.seed
        total = blocks.select(F.sum(F.length("labels") / 8)).first()[0] or 0
        tops = [Nodes(*(np.array([value], kind) for value, kind in zip((-1, 0, 0, 0), Nodes.KINDS))) for _ in range(self.trees)]
        open_nodes = [[0] for _ in tops]
        # A bootstrap sample is hardly ever a tenth larger than the rows.
        large = [[0] if total * 1.1 > LOCAL_ROWS else [] for _ in tops]
        while any(large):
            def tables(rows):
                for first, codes, labels in _unpacked(rows, width):
                    for tree, top in enumerate(tops):
                        if large[tree]:
                            times = times_drawn(first + np.arange(len(labels)), tree, seed)
                            leaf = top.leaf_of(codes)
                            for node in large[tree]:
                                own = np.flatnonzero((leaf == node) & (times > 0))
                                cell = (np.arange(width) * bins + codes[own]).ravel()
                                yield (tree, node), np.stack([np.bincount(cell, np.repeat(x[own], width), width * bins) for x in (times, times * labels)])

            def split(table):
                return [part.tolist() for part in best_splits(*table.reshape(2, 1, width, bins), 0.0)]

            found = blocks.rdd.mapPartitions(tables).reduceByKey(np.add).mapValues(split).collect()
            large = [[] for _ in tops]
            for (tree, node), ((feature,), (cut,), counts, sums) in sorted(found):
                top = tops[tree]
                open_nodes[tree].remove(node)
                if min(counts) == 0 or top.depth_of(node) >= self._deepest():
                    top.means[node] = sum(sums) / max(sum(counts), 1)
                    continue
                child = len(top.features)
                top.features[node], top.cuts[node], top.children[node] = feature, cut, child
                tops[tree] = Nodes(*(np.append(part, np.zeros(2, part.dtype) + fill) for part, fill in
                                     zip((top.features, top.cuts, top.children, top.means), (-1, 0, 0, 0))))
                open_nodes[tree] += [child, child + 1]
                large[tree] += [child + side for side in (0, 1) if counts[side] > LOCAL_ROWS]
        return tops, open_nodes


def _unpacked(rows: Iterable, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row number, bins and labels of each block."""
    for row in rows:
        yield row["first"], np.frombuffer(row["codes"], np.uint8).reshape(-1, width), np.frombuffer(row["labels"])
