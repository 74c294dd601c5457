"""Modelling jobs on the sf0.01 tables: linear fits against NumPy on the same
split and scaling, and the laws that tie leaderboard, winner, validation
and stored predictions together."""

import threading

import numpy as np
import pytest

from fieldhouse.learning.candidates import MODEL_NAMES
from fieldhouse.plans import modeling

from .conftest import tables_dir
from .test_learning import fista

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def split(spark):
    folder = tables_dir(FOLDER)
    hist = modeling.model_input_history(spark, folder).collect()
    sides = modeling.train_test_assignment(spark, folder).collect()
    assert len(hist) == len(sides)
    test_keys = {(r.year, r.school) for r in sides if r.is_test}
    x = np.array([r.features for r in hist], dtype=float)
    y = np.array([r.WinRatio for r in hist], dtype=float)
    is_test = np.array([(r.year, r.school) in test_keys for r in hist])
    keys = [(r.year, r.school) for r in hist]
    mean = x[~is_test].mean(axis=0)
    sd = x[~is_test].std(axis=0)
    scale = np.where(sd > 0, sd, 1.0)
    z = (x - mean) / scale
    return {"z": z, "y": y, "test": is_test, "keys": keys, "mean": mean, "scale": scale}


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault((r.year, r.school), []).append(r.prediction)
    return out


def _expected(split, pred):
    out = {}
    for key, p, t in zip(split["keys"], pred, split["test"]):
        if t:
            out.setdefault(key, []).append(p)
    return out


def _compare(got, want, rel, abs_tol):
    assert set(got) == set(want)
    for key in want:
        assert sorted(got[key]) == pytest.approx(sorted(want[key]), rel=rel, abs=abs_tol)


def test_scaler_matches_numpy(spark, split):
    rows = modeling.standardize_features(spark, tables_dir(FOLDER)).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 45))
    np.testing.assert_allclose([r.mean for r in rows], split["mean"], rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose([r.scale for r in rows], split["scale"], rtol=1e-7, atol=1e-9)


def test_least_squares_predictions(spark, split):
    z, y, t = split["z"], split["y"], split["test"]
    design = np.hstack([np.ones((len(y), 1)), z])
    coef, *_ = np.linalg.lstsq(design[~t], y[~t], rcond=None)
    got = _by_key(modeling.fit_linear_regression(spark, tables_dir(FOLDER)).collect())
    _compare(got, _expected(split, design @ coef), 1e-4, 1e-6)


@pytest.mark.parametrize("job,l1,l2", [(modeling.fit_lasso, 0.1, 0.0), (modeling.fit_elastic_net, 0.05, 0.025)])
def test_penalised_predictions(spark, split, job, l1, l2):
    z, y, t = split["z"], split["y"], split["test"]
    w, b = fista(z[~t], y[~t], l1, l2, iters=200_000)
    got = _by_key(job(spark, tables_dir(FOLDER)).collect())
    _compare(got, _expected(split, z @ w + b), 1e-4, 1e-6)


def test_leaderboard_winner_and_holdout_laws(spark):
    folder = tables_dir(FOLDER)
    board = modeling.model_leaderboard(spark, folder).orderBy("position").collect()
    assert [(r.position, r.model) for r in board] == list(enumerate(MODEL_NAMES, start=1))
    assert all(np.isfinite(r.mse) for r in board)
    best = modeling.best_model_choice(spark, folder).first()
    defined = [r for r in board if r.r2 is not None and not np.isnan(r.r2)]
    assert best.r2 == max(r.r2 for r in defined)
    assert best.position == min(r.position for r in defined if r.r2 == best.r2)

    metrics = modeling.holdout_metrics(spark, folder).first()
    points = modeling.actual_vs_predicted(spark, folder).collect()
    assert metrics.model == best.model and metrics.rows == len(points)
    assert metrics.mse == pytest.approx(np.mean([(p.actual - p.predicted) ** 2 for p in points]), rel=1e-9)

    stored = modeling.win_ratio_best_predictions(spark, folder).collect()
    want = sorted((p.year, p.school, p.predicted) for p in points)
    got = sorted((r.year, r.school, r.Predicted_WinRatio_priorYear) for r in stored)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-12)


def test_nonlinear_candidates_beat_the_mean(spark, split):
    folder = tables_dir(FOLDER)
    y, t = split["y"], split["test"]
    baseline = np.mean((y[t] - y[~t].mean()) ** 2)
    for job in (modeling.fit_random_forest, modeling.fit_gradient_boosting,
                modeling.fit_deep_boosted_trees, modeling.fit_mlp):
        rows = job(spark, folder).collect()
        pred = np.array([r.prediction for r in rows])
        actual = np.array([r.WinRatio for r in rows])
        assert np.all(np.isfinite(pred))
        assert np.mean((pred - actual) ** 2) < baseline, job.__name__
        if job is modeling.fit_random_forest:
            assert pred.min() >= y[~t].min() - 1e-12 and pred.max() <= y[~t].max() + 1e-12


def test_baseline_predictions_match_numpy(spark):
    import hashlib
    import math

    from fieldhouse.config import BASIC_FEATURES
    from fieldhouse.plans import features

    folder = tables_dir(FOLDER)
    table = features.team_season_features_basic(spark, folder).collect()

    def filled(v):
        return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)

    rows = [r for r in table if filled(r.CompositeTalent) > 0]
    history = [r for r in rows if r.year < 2025]

    def is_test(r):
        digest = hashlib.md5(f"42:{r.year}:{r.school}".encode("utf-8")).hexdigest()
        return int(digest[:8], 16) % 100 < 20

    train = [r for r in history if not is_test(r)]
    x = np.array([[filled(getattr(r, f)) for f in BASIC_FEATURES] for r in train])
    y = np.array([filled(r.WinRatio) for r in train])
    design = np.hstack([np.ones((len(y), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)

    stored = modeling.win_ratio_baseline_predictions(spark, folder).collect()
    holdout = [r for r in rows if r.year == 2025]
    assert len(stored) == len(holdout)
    want = sorted(float(np.dot(coef, [1.0] + [filled(getattr(r, f)) for f in BASIC_FEATURES])) for r in holdout)
    got = sorted(r.Predicted_WinRatio_priorYear for r in stored)
    assert got == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_compare_accepts_any_estimators(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    from fieldhouse.learning.linear import LinearRegression
    from fieldhouse.learning.trees import MLlibRegressor

    run = modeling.ModelingRun(spark, tables_dir(FOLDER))
    board = run.compare([LinearRegression(), MLlibRegressor(DecisionTreeRegressor(maxDepth=4, seed=1), "Tree")])
    rows = board.orderBy("position").collect()
    assert [(r.position, r.model) for r in rows] == [(1, "Linear Regression"), (2, "Tree")]
    assert all(np.isfinite(r.mse) for r in rows)


def test_feature_importance_follows_the_winner(spark):
    folder = tables_dir(FOLDER)
    best = modeling.best_model_choice(spark, folder).first()
    found = modeling.best_model_feature_importance(spark, folder).collect()
    assert len({r.feature for r in found}) == 44 and {r.model for r in found} == {best.model}
    assert [r.base_mse for r in found] == pytest.approx([best.mse] * 44)
    assert all(r.importance == r.without_mse - r.base_mse for r in found) and any(r.importance > 0 for r in found)


def test_all_candidates_are_fitted_side_by_side():
    together = threading.Barrier(len(MODEL_NAMES), timeout=10)

    class Run(modeling.ModelingRun):
        train_z = models = None

        def fitted(self, name):
            together.wait()  # fails unless every fit has begun

    Run(None, "").fit_all()
