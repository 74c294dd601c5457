"""Regressors of Spark MLlib, to compare with the candidates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from .data import LABEL, SCALED

VECTOR = "_zvec"
PREDICTION = "prediction"


@dataclass
class TreeModel:
    model: object

    def predict(self, rows: DataFrame, out: str = PREDICTION, x_col: str = SCALED) -> DataFrame:
        scored = self.model.setFeaturesCol(VECTOR).setPredictionCol(out).transform(
            rows.withColumn(VECTOR, array_to_vector(x_col)))
        return scored.drop(VECTOR)


# Bootstrap samples follow a row's partition and place, so both depend on the
# row's values alone: a fit is the same on any cluster. Their number follows the rows.
LEAST_PARTITIONS = 16
ROWS_PER_PARTITION = 50_000


def _vectors(train: DataFrame) -> DataFrame:
    """Training vectors, dealt and ordered by their values."""
    partitions = max(LEAST_PARTITIONS, train.count() // ROWS_PER_PARTITION)
    dealt = train.select(SCALED, LABEL).repartition(partitions, SCALED, LABEL).sortWithinPartitions(LABEL, SCALED)
    return dealt.select(array_to_vector(SCALED).alias(VECTOR), LABEL).persist()


@dataclass
class MLlibRegressor:
    """Any ``pyspark.ml`` regressor as a candidate: it is fitted on the
    standardised features as a vector column and scores like the others."""

    estimator: object
    name: str
    kind: str = "mllib"

    def fit(self, train: DataFrame, width: int) -> TreeModel:
        est = self.estimator.copy().setFeaturesCol(VECTOR).setLabelCol(LABEL)
        data = _vectors(train)
        try:
            return TreeModel(est.fit(data))
        finally:
            data.unpersist()
