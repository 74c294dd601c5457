"""Win-ratio modelling jobs.

A run fixes the as-of year Y: history is every season before Y-1, the
holdout is season Y-1, and Y itself is in neither. History rows are split
80/20 by a hash of ``(year, school)``; feature moments come from training
rows only and are reused, unchanged, for test and holdout rows. Candidates
are fitted on the training split, ranked by test R2, and the winner (fitted
once, never refitted) validates on the holdout and scores it.

Features and label describe the same season: the models explain a season's
win ratio from its production, they do not forecast a future season.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..learning import data as D
from ..learning.candidates import by_name, candidates, choose_best, evaluate, position_of
from ..learning.store import ModelStore, file_fingerprint
from ..learning.svr import LinearSVR
from ..session import code_fingerprint
from ..sources.sinks import store
from ..sources.tables import table_location
from .features import features
from .feeds import Feeds

OUTPUT_KEYS = ("year", "school", "conference", config.LABEL)
# Used when no candidate has a defined test R2 (for example a one-row test split).
FALLBACK_MODEL = "Linear Regression"
# Candidates fitted side by side. Their rows are stored in parts that can go to
# disk, so an executor's memory follows its tasks and not the number of fits. All
# start at once, since boosting keeps few cores busy while the forest needs many.
MAX_FIT_WORKERS = 8


class ModelingRun:
    """Inputs, split, scaler and fitted candidates of one modelling run."""

    def __init__(self, spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR,
                 extended: bool = True, stored: DataFrame | None = None):
        """``stored`` is a feature table to use in place of one built from the
        responses under ``root``."""
        self.spark = spark
        self.root = root
        self.as_of_year = as_of_year
        self.extended = extended
        self.stored = stored
        self.names = config.EXTENDED_FEATURES if extended else config.BASIC_FEATURES
        self.width = len(self.names)
        self._models: dict[str, object] = {}
        self._lock = threading.Lock()
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def close(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def table(self) -> DataFrame:
        """Zero-filled feature table rows with positive talent, built once per
        set of input files."""
        if self.stored is not None:
            return self._keep(D.zero_filled(self.stored))
        kind = "extended" if self.extended else "basic"
        return self.store.dataset(f"features_{kind}",
                                  lambda: D.zero_filled(features(Feeds(self.spark, self.root), self.extended)))

    @cached_property
    def rows(self) -> DataFrame:
        """Model rows (keys, label, feature vector) of every season, kept in
        memory because every fit and metric reads them."""
        return self._keep(D.model_rows(self.table, self.names))

    @cached_property
    def history(self) -> DataFrame:
        return D.history(self.rows, self.as_of_year)

    @cached_property
    def holdout(self) -> DataFrame:
        return D.holdout(self.rows, self.as_of_year)

    @cached_property
    def assigned(self) -> DataFrame:
        return self.history.withColumn("is_test", D.is_test())

    @cached_property
    def train(self) -> DataFrame:
        return self.assigned.where(~F.col("is_test")).drop("is_test")

    @cached_property
    def test(self) -> DataFrame:
        return self.assigned.where(F.col("is_test")).drop("is_test")

    @cached_property
    def scaler(self) -> D.Scaler:
        return D.fit_scaler(self.train, self.names)

    @cached_property
    def train_z(self) -> DataFrame:
        return self._keep(self.scaler.apply(self.train))

    @cached_property
    def test_z(self) -> DataFrame:
        return self.scaler.apply(self.test)

    @cached_property
    def holdout_z(self) -> DataFrame:
        return self.scaler.apply(self.holdout)

    @cached_property
    def store(self) -> ModelStore:
        files = [table_location(self.root, f"{feed}_responses") for feed in config.RESPONSE_FEEDS]
        key = (f"{file_fingerprint(self.spark, files)}|{self.as_of_year}|{self.extended}|{D.SPLIT_SEED}"
               f"|{code_fingerprint()}")
        return ModelStore(self.spark, key)

    @cached_property
    def models(self) -> ModelStore:
        """Fitted models belong to the values of the feature table, wherever it
        comes from: the key sums the hashes of all its rows."""
        count, total = self.table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*self.table.columns).cast("decimal(38,0)"))).first()
        return ModelStore(self.spark, f"{count}|{total}|{self.as_of_year}|{self.extended}|{D.SPLIT_SEED}|{code_fingerprint()}")

    def fitted(self, name: str):
        """The named candidate fitted on the training split (stored and reused)."""
        with self._lock:
            if name in self._models:
                return self._models[name]
        est = by_name(name)
        model = self.models.load(est)
        if model is None:
            if isinstance(est, LinearSVR):
                model = est.fit(self.train_z, self.width, label_mean=self._label_mean())
            else:
                model = est.fit(self.train_z, self.width)
            self.models.save(est, model)
        with self._lock:
            self._models.setdefault(name, model)
            return self._models[name]

    def fit_all(self, workers: int = MAX_FIT_WORKERS) -> None:
        """Fit every candidate, several at once: each fit is a series of
        small Spark jobs, so running them side by side keeps the cluster
        busy while one fit waits on its driver-side step."""
        # Build the shared inputs once, before the threads start.
        _ = (self.train_z, self.models)
        # The longest fits, which come last in the list, start first.
        names = [est.name for est in reversed(candidates())]
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(self.fitted, names))

    def _label_mean(self) -> float:
        return float(self.train_z.agg(F.avg(config.LABEL)).first()[0] or 0.0)

    def predict(self, name: str, rows: DataFrame) -> DataFrame:
        return self.fitted(name).predict(rows, out="prediction")

    def test_predictions(self, name: str) -> DataFrame:
        return self.predict(name, self.test_z).select(*OUTPUT_KEYS, "prediction")

    @staticmethod
    def _board(scored: list[tuple[str, DataFrame]]) -> DataFrame:
        """One metrics row per (name, scored test rows), numbered in order."""
        frames = []
        for pos, (name, rows) in enumerate(scored, start=1):
            metrics = evaluate(rows, config.LABEL, "prediction")
            frames.append(metrics.select(F.lit(pos).cast("int").alias("position"),
                                         F.lit(name).alias("model"), "mse", "r2"))
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def compare(self, estimators: list) -> DataFrame:
        """Test MSE and R2 of any list of estimators (each with ``name`` and
        ``fit(train, width)``), in list order."""
        return self._board([(est.name, est.fit(self.train_z, self.width).predict(self.test_z, out="prediction"))
                            for est in estimators])

    def leaderboard(self) -> DataFrame:
        """Test MSE and R2 of every candidate, stored once per run."""
        def build() -> DataFrame:
            self.fit_all()
            scored = [(est.name, self.test_predictions(est.name)) for est in candidates()]
            return self._board(scored).coalesce(1)

        return self.models.dataset("leaderboard", build)

    def best(self) -> DataFrame:
        return choose_best(self.leaderboard())

    def best_name(self) -> str:
        row = self.best().first()
        return row["model"] if row else FALLBACK_MODEL

    def holdout_predictions(self, name: str) -> DataFrame:
        return self.predict(name, self.holdout_z)


def model_input_history(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Zero-filled history rows with the 44-value feature vector and label."""
    return ModelingRun(spark, root, as_of_year).history


def holdout_rows(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Zero-filled holdout-season rows in the history's shape."""
    return ModelingRun(spark, root, as_of_year).holdout


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each history row with its side of the repeatable 80/20 split."""
    return ModelingRun(spark, root).assigned.select("year", "school", "conference", "is_test")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature training mean and scale, in feature-vector order."""
    run = ModelingRun(spark, root)
    return run.scaler.table(spark)


def fit_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares on standardised features; test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Linear Regression")


def fit_lasso(spark: SparkSession, root: str) -> DataFrame:
    """L1-penalised least squares (alpha 0.1); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Lasso Regression")


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net (alpha 0.1, L1 ratio 0.5); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("ElasticNet Regression")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """100-tree random forest using every feature per split; test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Random Forest Regressor")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (100 trees, depth 3, rate 0.1); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Gradient Boosting Regressor")


def fit_linear_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear support vector regression (C 1, epsilon 0.1); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Support Vector Machine (SVM) Regressor")


def fit_deep_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Deeper boosted trees (100 trees, depth 6, rate 0.3, leaf penalty 1); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("XGBoost Regressor")


def fit_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Two-hidden-layer ReLU network (100, 50); test-row predictions."""
    return ModelingRun(spark, root).test_predictions("Neural Network (MLP) Regressor")


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Test MSE and R2 of the eight candidates, in their listed order."""
    return ModelingRun(spark, root).leaderboard()


def best_model_choice(spark: SparkSession, root: str) -> DataFrame:
    """The candidate with the highest defined test R2; earliest listed wins ties."""
    return ModelingRun(spark, root).best()


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The winner's MSE and R2 on the holdout season, with the training scaler."""
    run = ModelingRun(spark, root)
    name = run.best_name()
    metrics = evaluate(run.holdout_predictions(name), config.LABEL, "prediction")
    return metrics.select(F.lit(name).alias("model"), "rows", "mse", "r2")


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted win ratio of every holdout row (the validation scatter)."""
    run = ModelingRun(spark, root)
    scored = run.holdout_predictions(run.best_name())
    return scored.select("year", "school", "conference", F.col(config.LABEL).alias("actual"),
                         F.col("prediction").alias("predicted"))


def _prediction_table(run: ModelingRun, name: str, columns: tuple[str, ...]) -> DataFrame:
    """Zero-filled holdout columns plus the named model's prediction."""
    holdout = D.holdout(run.table, run.as_of_year)
    rows = run.scaler.apply(holdout.withColumn(D.FEATURES, D.feature_vector(run.names)))
    scored = run.fitted(name).predict(rows, out=config.PREDICTION_COLUMN)
    return scored.select(*columns, config.PREDICTION_COLUMN)


def win_ratio_baseline_predictions(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR,
                                   stored: DataFrame | None = None) -> DataFrame:
    """Least squares on the basic features; holdout predictions stored with
    the holdout's basic features (and a header-less CSV copy)."""
    run = ModelingRun(spark, root, as_of_year, extended=False, stored=stored)
    out = _prediction_table(run, "Linear Regression", config.BASIC_FEATURE_TABLE)
    return store(spark, out, config.TABLES["predictions"], csv=True)


def win_ratio_best_predictions(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR,
                               stored: DataFrame | None = None) -> DataFrame:
    """The winning candidate's holdout predictions stored with the extended
    holdout features (and a header-less CSV copy)."""
    run = ModelingRun(spark, root, as_of_year, stored=stored)
    out = _prediction_table(run, run.best_name(), config.EXTENDED_FEATURE_TABLE)
    return store(spark, out, config.TABLES["predictions"], csv=True)


def predict_with_named_model(spark: SparkSession, root: str, model: str = "Linear Regression") -> DataFrame:
    """Holdout predictions of a caller-named candidate instead of the winner."""
    run = ModelingRun(spark, root)
    position_of(model)
    return run.holdout_predictions(model).select(*OUTPUT_KEYS, "prediction")


def best_model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much the winner's test error grows when a feature has its training mean in every row."""
    run = ModelingRun(spark, root)
    name = run.best_name()
    # Scaled features have the mean 0. Variant 0 leaves the row as it is.
    variants = run.test_z.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(run.width)))).withColumn(
        D.SCALED, F.transform(D.SCALED, lambda z, i: F.when(i + 1 == F.col("variant"), 0.0).otherwise(z)))
    error = F.avg(F.pow(F.col(config.LABEL) - F.col("prediction"), 2))
    errors = {r["variant"]: r["mse"] for r in run.predict(name, variants).groupBy("variant").agg(error.alias("mse")).collect()}
    base = errors.get(0)
    rows = [(n, name, base, errors.get(i)) for i, n in enumerate(run.names, start=1)]
    return spark.createDataFrame(rows, "feature string, model string, base_mse double, without_mse double").withColumn(
        "importance", F.col("without_mse") - F.col("base_mse"))


def feature_correlations_with_win_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each feature with the win ratio over the history."""
    run = ModelingRun(spark, root)
    hist = run.history
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i in range(run.width):
        x = F.col(D.FEATURES)[i]
        aggs += [F.corr(x, F.col(config.LABEL)).alias(f"c{i}"), F.var_pop(x).alias(f"v{i}")]
    aggs.append(F.var_pop(config.LABEL).alias("vy"))
    wide = hist.agg(*aggs)
    defined = lambda i: (F.col("rows") >= 2) & (F.col(f"v{i}") > 0) & (F.col("vy") > 0)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.when(defined(i), F.col(f"c{i}")).alias("corr"))
        for i, n in enumerate(run.names)
    ])
    return wide.select("rows", F.inline(pairs)).select("feature", "rows", "corr")
