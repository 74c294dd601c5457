"""Fitted-model store.

Fitting is the expensive step of the modelling jobs, and several jobs of one
run (leaderboard, winner, validation, stored predictions) need the same
fitted candidates. Models are saved under the shared storage folder, keyed
by a fingerprint of the input files (path, size, modification time), the
as-of year, the feature set and the estimator's settings, so a job reuses
a model only when its inputs are unchanged.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from ..session import path_exists, read_marker, storage_root, write_marker
from .boosting import BoostedModel
from .forest import ForestModel
from .linear import LinearModel
from .mlp import MLPModel

#: Models stored as JSON parameters, by the kind in their marker.
PARAMETRIC = {"linear": LinearModel, "mlp": MLPModel, "penalised": BoostedModel}


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            total, newest = 0, 0
            for status in fs.listStatus(hp) if fs.getFileStatus(hp).isDirectory() else [fs.getFileStatus(hp)]:
                total += status.getLen()
                newest = max(newest, status.getModificationTime())
            parts.append(f"{hp.makeQualified(fs.getUri(), fs.getWorkingDirectory())}:{total}:{newest}")
        else:
            parts.append(f"{p}:missing")
    return "|".join(parts)


class ModelStore:
    def __init__(self, spark: SparkSession, run_key: str):
        self.spark = spark
        self.root = f"{storage_root(spark)}/models/{hashlib.sha1(run_key.encode()).hexdigest()[:20]}"

    def dataset(self, name: str, build):
        """A DataFrame stored under this run's key: read it if a complete copy
        exists, else build, write and read it."""
        path = f"{self.root}/data/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _slot(self, estimator) -> str:
        key = hashlib.sha1(repr(estimator).encode()).hexdigest()[:16]
        return f"{self.root}/{key}"

    def load(self, estimator):
        slot = self._slot(estimator)
        done = f"{slot}/_DONE"
        if not path_exists(self.spark, done):
            return None
        kind = read_marker(self.spark, done).strip()
        if kind == "forest":
            return ForestModel.load(self.spark, f"{slot}/model")
        params = json.loads(read_marker(self.spark, f"{slot}/params.json"))
        return PARAMETRIC[kind].from_params(params)

    def save(self, estimator, model) -> None:
        slot = self._slot(estimator)
        if isinstance(model, ForestModel):
            model.save(f"{slot}/model")
            kind = estimator.kind
        else:
            kind = next(k for k, cls in PARAMETRIC.items() if isinstance(model, cls))
            write_marker(self.spark, f"{slot}/params.json", json.dumps(model.params()))
        write_marker(self.spark, f"{slot}/_DONE", kind)
