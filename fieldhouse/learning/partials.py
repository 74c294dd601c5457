"""Sums of per-partition numeric results, the building block of the
iterative model fits.

A fit step turns each partition's rows (standardised features ``X`` and
labels ``y``) into a fixed-length vector with NumPy inside the task; Spark
sums the vectors with a shuffle on the vector index. Only the summed vector
(sufficient statistics or gradients) reaches the driver,
never rows. Fits that take many passes keep the rows as ``Blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from .data import LABEL, SCALED

PartFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Rows of a partition of ``Blocks``: a pass over them takes about as long as starting a task.
ROWS_PER_PARTITION = 10_000


def arrays(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(-1, width) if width else np.zeros((batch.num_rows, 0))
    y = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
    return x, y


def _indexed_batch(vec: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(vec.size, dtype=np.int32)), pa.array(vec.astype(np.float64))],
        names=["idx", "value"],
    )


def _reduce(rows: DataFrame, run_vectors, size: int) -> np.ndarray:
    """Sum the per-partition vectors produced by ``run_vectors``, by index."""
    parts = rows.mapInArrow(lambda it: map(_indexed_batch, run_vectors(it)), "idx int, value double")
    out = np.zeros(size)
    for row in parts.groupBy("idx").agg(F.sum("value").alias("value")).collect():
        out[row["idx"]] = row["value"]
    return out


def batch_sums(rows: DataFrame, width: int, size: int, fn: PartFn,
               x_col: str = SCALED, y_col: str = LABEL) -> np.ndarray:
    """Sum ``fn(X, y)`` over all Arrow batches of all partitions.

    Each task streams its batches and keeps one running vector, so memory
    per task is one batch plus the vector.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        acc = np.zeros(size)
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = arrays(batch, width)
            acc += fn(x, y)
            seen = True
        if seen:
            yield acc

    return _reduce(rows.select(x_col, y_col), run, size)


@dataclass
class Blocks:
    """Training rows as stored NumPy arrays, for fits that pass over them many times.

    A pass is one Spark job without planning or parsing. There are as many
    partitions as the rows call for, so a small table costs few tasks a pass.
    """

    parts: RDD

    @classmethod
    def of(cls, rows: DataFrame, width: int) -> "Blocks":
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = arrays(batch, width)
                yield pa.record_batch([pa.array([x.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

        dealt = rows.select(SCALED, LABEL).repartition(rows.count() // ROWS_PER_PARTITION + 1)
        parts = dealt.mapInArrow(packed, "x binary, y binary").rdd.map(
            lambda b: (np.frombuffer(b.x).reshape(-1, width), np.frombuffer(b.y)))
        return cls(parts.persist(StorageLevel.MEMORY_AND_DISK))

    def sums(self, size: int, fn: PartFn) -> np.ndarray:
        """Sum ``fn(X, y)``, a vector of ``size``, over all blocks."""
        def run(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            yield sum((fn(x, y) for x, y in blocks), np.zeros(size))

        return self.parts.mapPartitions(run).treeReduce(np.add)

    def close(self) -> None:
        self.parts.unpersist()


def gram(rows: DataFrame, width: int) -> dict[str, np.ndarray | float]:
    """Sufficient statistics of least squares in one pass: ``n``, column sums
    of ``X``, ``X'X``, ``X'y``, sum of ``y`` and of ``y^2``."""
    p = width
    size = 1 + p + p * p + p + 2

    def stats(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([
            [float(len(y))], x.sum(axis=0), (x.T @ x).ravel(), x.T @ y, [y.sum(), y @ y]])

    v = batch_sums(rows, width, size, stats)
    i = 0
    n = v[i]; i += 1
    sx = v[i:i + p]; i += p
    xtx = v[i:i + p * p].reshape(p, p); i += p * p
    xty = v[i:i + p]; i += p
    sy, syy = v[i], v[i + 1]
    return {"n": n, "sx": sx, "xtx": xtx, "xty": xty, "sy": sy, "syy": syy}


def append_scores(rows: DataFrame, x_col: str, out: str, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add ``score(X)`` of each Arrow batch's vectors as the column ``out``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(batch.schema.get_field_index(x_col)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = score(x.reshape(batch.num_rows, -1)) if batch.num_rows else np.zeros(0)
            yield batch.append_column(out, pa.array(np.broadcast_to(values, batch.num_rows), pa.float64()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())]))
