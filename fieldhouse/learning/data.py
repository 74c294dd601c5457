"""Model inputs: zero-filled feature rows, the repeatable train/test split and
training-only standardisation.

Rows keep ``year, school, conference``, the label ``WinRatio`` and the
features as an ordered ``array<double>``. All steps are column expressions
or single aggregations; only the per-feature moments reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .. import config
from ..functions.columns import fill_numeric_zero

LABEL = config.LABEL
FEATURES = "features"
SCALED = "z"
SPLIT_SEED = 42
TEST_PERCENT = 20


def zero_filled(features: DataFrame) -> DataFrame:
    """Numeric NULL and NaN set to 0 (label included), then rows with
    positive talent kept; the fill comes first so NaN never passes."""
    filled = fill_numeric_zero(features)
    return filled.where(F.col("CompositeTalent") > 0)


def feature_vector(names: tuple[str, ...]) -> Column:
    return F.array(*[F.col(n).cast("double") for n in names]).alias(FEATURES)


def model_rows(features: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``year, school, conference, WinRatio, features`` from zero-filled rows."""
    return features.select("year", "school", "conference", F.col(LABEL).cast("double").alias(LABEL),
                           feature_vector(names))


def history(rows: DataFrame, as_of_year: int) -> DataFrame:
    """Seasons before the holdout season (``year < as_of_year - 1``)."""
    return rows.where(F.col("year") < as_of_year - 1)


def holdout(rows: DataFrame, as_of_year: int) -> DataFrame:
    """The holdout season, the year before the as-of year."""
    return rows.where(F.col("year") == as_of_year - 1)


def is_test(seed: int = SPLIT_SEED, percent: int = TEST_PERCENT) -> Column:
    """True for test rows: the first 8 hex digits of md5('seed:year:school'),
    as an unsigned number, modulo 100, below ``percent``.

    Depends only on the row's year and school, so the split is the same for
    any partitioning and equal keys always land on the same side.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col("year").cast("string"), F.lit(":"), F.col("school"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return F.coalesce(bucket < percent, F.lit(False))


@dataclass(frozen=True)
class Scaler:
    """Per-feature centring and scaling moments from training rows."""

    names: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    def apply(self, rows: DataFrame, out: str = SCALED) -> DataFrame:
        """Add the standardised vector ``(x - mean) / scale`` as ``out``."""
        mean = F.array(*[F.lit(float(m)) for m in self.mean])
        scale = F.array(*[F.lit(float(s)) for s in self.scale])
        z = F.transform(FEATURES, lambda x, i: (x - mean[i]) / scale[i])
        return rows.withColumn(out, z)

    def table(self, spark) -> DataFrame:
        data = [(i + 1, n, float(m), float(s))
                for i, (n, m, s) in enumerate(zip(self.names, self.mean, self.scale))]
        return spark.createDataFrame(data, "position int, feature string, mean double, scale double")


def fit_scaler(train: DataFrame, names: tuple[str, ...]) -> Scaler:
    """Means and population deviations (0 replaced by 1) in one aggregation."""
    values = train.select(F.posexplode(FEATURES).alias("feature", "x")).groupBy("feature")
    mean, sd = np.zeros(len(names)), np.zeros(len(names))
    for row in values.agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).collect():
        mean[row["feature"]], sd[row["feature"]] = row["mean"] or 0.0, row["sd"] or 0.0
    return Scaler(tuple(names), mean, np.where(sd > 0, sd, 1.0))
