"""Model fits against brute-force NumPy solutions and optimality conditions,
on small planted-signal data built here."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from fieldhouse.learning import boosting, data as D, forest
from fieldhouse.learning.boosting import BoostedModel, PenalisedBoosting
from fieldhouse.learning.candidates import choose_best, evaluate
from fieldhouse.learning.linear import ElasticNet, Lasso, LinearRegression
from fieldhouse.learning.forest import RandomForest
from fieldhouse.learning.mlp import MLPRegressor, flatten, init_weights, loss_and_grad, unflatten
from fieldhouse.learning.svr import LinearSVR, settled


def planted(n=80, p=4, seed=7, collinear=False, noise=0.05):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    if collinear:
        x[:, -1] = x[:, 0] + x[:, 1]
    y = 0.5 + x @ np.linspace(0.3, -0.2, p) * 0.3 + noise * rng.normal(size=n)
    return x, y


def frame(spark, x, y, parts=3):
    rows = [(2000 + i, f"s{i}", float(y[i]), [float(v) for v in x[i]]) for i in range(len(y))]
    df = spark.createDataFrame(rows, "year bigint, school string, WinRatio double, z array<double>")
    return df.repartition(parts)


def predictions(model, df):
    out = model.predict(df).select("year", "prediction").orderBy("year").collect()
    return np.array([r.prediction for r in out])


def test_least_squares_matches_numpy_with_collinear_columns(spark):
    x, y = planted(collinear=True)
    df = frame(spark, x, y)
    got = predictions(LinearRegression().fit(df, x.shape[1]), df)
    design = np.hstack([np.ones((len(y), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    np.testing.assert_allclose(got, design @ coef, rtol=1e-7, atol=1e-9)


def fista(x, y, l1, l2, iters=50_000):
    """Proximal-gradient reference for SSE/(2n) + l1*|w| + l2*|w|^2, free intercept."""
    n = len(y)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    lip = np.linalg.eigvalsh(xc.T @ xc / n).max() + 2 * l2
    w = np.zeros(x.shape[1]); z = w.copy(); t = 1.0
    for _ in range(iters):
        grad = xc.T @ (xc @ z - yc) / n + 2 * l2 * z
        step = z - grad / lip
        w_new = np.sign(step) * np.maximum(np.abs(step) - l1 / lip, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = w_new + (t - 1) / t_new * (w_new - w)
        w, t = w_new, t_new
    return w, y.mean() - x.mean(axis=0) @ w


@pytest.mark.parametrize("alpha,ratio", [(0.1, 1.0), (0.01, 1.0), (0.1, 0.5), (0.02, 0.3)])
def test_penalised_fits_match_proximal_gradient(spark, alpha, ratio):
    x, y = planted(p=5, seed=3)
    df = frame(spark, x, y)
    est = Lasso(alpha) if ratio == 1.0 else ElasticNet(alpha=alpha, l1_ratio=ratio)
    got = predictions(est.fit(df, x.shape[1]), df)
    w, b = fista(x, y, alpha * ratio, 0.5 * alpha * (1 - ratio))
    np.testing.assert_allclose(got, x @ w + b, rtol=1e-4, atol=1e-6)


def test_linear_svr_meets_optimality_conditions(spark):
    x, y = planted(n=60, p=3, seed=11, noise=0.2)
    df = frame(spark, x, y)
    c, eps = 1.0, 0.1
    model = LinearSVR(C=c, epsilon=eps).fit(df, x.shape[1], label_mean=float(y.mean()))
    w, b = model.coef, model.intercept
    r = y - x @ w - b
    tol = 1e-6
    beta = np.where(np.abs(r) > eps + tol, c * np.sign(r), 0.0)
    free = np.abs(np.abs(r) - eps) <= tol
    # w = sum(beta_i x_i) and sum(beta_i) = 0, with free beta_i in [0, C] * sign(r_i).
    target = np.append(w - x[~free].T @ beta[~free], -beta[~free].sum())
    a = np.vstack([x[free].T, np.ones(free.sum())])
    sol, *_ = np.linalg.lstsq(a, target, rcond=None) if free.any() else (np.zeros(0),)
    assert np.linalg.norm(a @ sol - target) < 1e-5
    signed = sol * np.sign(r[free])
    assert np.all(signed >= -1e-5) and np.all(signed <= c + 1e-5)


def test_scaler_uses_training_moments_only(spark):
    train = spark.createDataFrame([([1.0, 4.0],), ([3.0, 4.0],)], "features array<double>")
    other = spark.createDataFrame([([5.0, 6.0],)], "features array<double>")
    scaler = D.fit_scaler(train, ("a", "b"))
    assert list(scaler.mean) == [2.0, 4.0] and list(scaler.scale) == [1.0, 1.0]
    assert [r.z for r in scaler.apply(train).collect()] == [[-1.0, 0.0], [1.0, 0.0]]
    assert scaler.apply(other).first().z == [3.0, 2.0]


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    row = evaluate(df, "y", "p").first()
    assert row.rows == 3 and row.mse == pytest.approx(1.0) and row.r2 == pytest.approx(-0.5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    assert evaluate(const, "y", "p").first().r2 == 1.0
    one = spark.createDataFrame([(1.0, 2.0)], "y double, p double")
    assert evaluate(one, "y", "p").first().r2 is None


def test_best_model_prefers_earliest_on_ties_and_skips_nan(spark):
    board = spark.createDataFrame(
        [(1, "a", 1.0, 0.4), (2, "b", 1.0, 0.7), (3, "c", 1.0, 0.7), (4, "d", 1.0, float("nan")), (5, "e", 1.0, None)],
        "position int, model string, mse double, r2 double")
    assert choose_best(board).first().model == "b"


def test_split_ignores_partitioning(spark):
    rows = [(2000 + i % 20, f"school {i}") for i in range(400)]
    df = spark.createDataFrame(rows, "year bigint, school string")
    one = {(r.year, r.school): r.t for r in df.repartition(1).select("year", "school", D.is_test().alias("t")).collect()}
    many = {(r.year, r.school): r.t for r in df.repartition(7).select("year", "school", D.is_test().alias("t")).collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert 0.12 < share < 0.28


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [3, 5, 4, 1]
    params = init_weights(sizes, 1)
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    loss, grads = loss_and_grad(params, x, y, alpha=1e-2)
    vec, g = flatten(params), flatten(grads)
    for i in rng.choice(vec.size, 12, replace=False):
        up, down = vec.copy(), vec.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        num = (loss_and_grad(unflatten(up, sizes), x, y, 1e-2)[0] - loss_and_grad(unflatten(down, sizes), x, y, 1e-2)[0]) / 2e-6
        assert num == pytest.approx(g[i], rel=1e-4, abs=1e-7)


def test_mlp_beats_the_mean_on_a_planted_signal(spark):
    x, y = planted(n=300, p=4, seed=5)
    df = frame(spark, x, y)
    model = MLPRegressor(hidden=(16, 8), max_iter=300).fit(df, x.shape[1])
    pred = predictions(model, df.orderBy("year"))
    assert np.all(np.isfinite(pred))
    assert np.mean((pred - y) ** 2) < np.var(y)


def test_forest_predictions_stay_in_label_range(spark):
    x, y = planted(n=120, p=3, seed=9)
    df = frame(spark, x, y)
    model = RandomForest(trees=10, max_depth=8).fit(df, x.shape[1])
    pred = predictions(model, df)
    assert pred.min() >= y.min() - 1e-12 and pred.max() <= y.max() + 1e-12
    assert np.mean((pred - y) ** 2) < np.var(y)


def test_full_trees_fit_their_rows_and_each_other(spark, monkeypatch):
    """Fully grown trees hold the label of every row they saw. Trees whose first
    nodes are split from sums over all tasks equal trees grown by one task each."""
    x, y = planted(n=400, p=3, seed=2)
    codes = np.argsort(np.argsort(x, axis=0), axis=0).astype(np.uint8)
    codes[:, 0] = np.argsort(np.argsort(x[:, 0])) // 2
    tree = forest.grown(codes, y, np.ones(400, np.uint8))
    np.testing.assert_array_equal(tree.means[tree.leaf_of(codes)], y)
    df = frame(spark, x, y)
    whole = RandomForest(trees=4).fit(df, 3)
    monkeypatch.setattr(forest, "LOCAL_ROWS", 60)
    parted = RandomForest(trees=4).fit(df, 3)
    assert whole.subtrees.count() == 4 and parted.subtrees.count() >= 4 * 7
    np.testing.assert_allclose(predictions(parted, df), predictions(whole, df), atol=1e-12)


def test_zero_fill_and_history_split(spark):
    df = spark.createDataFrame(
        [(2023, "a", None, 700.0), (2024, "b", 0.5, 700.0), (2025, "c", 0.1, None), (2026, "d", 0.9, 800.0)],
        "year bigint, school string, WinRatio double, CompositeTalent double")
    filled = D.zero_filled(df)
    rows = D.model_rows(filled.withColumn("conference", F.lit(None).cast("string")), ("CompositeTalent",))
    assert [r.year for r in D.history(rows, 2026).collect()] == [2023, 2024]
    assert D.history(rows, 2026).orderBy("year").first().WinRatio == 0.0
    assert D.holdout(rows, 2026).count() == 0


def test_any_mllib_regressor_can_compete(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    from fieldhouse.learning.trees import MLlibRegressor

    x, y = planted(n=100, p=3, seed=4)
    df = frame(spark, x, y)
    model = MLlibRegressor(DecisionTreeRegressor(maxDepth=3), "Decision Tree").fit(df, x.shape[1])
    pred = predictions(model, df)
    assert np.mean((pred - y) ** 2) < np.var(y)


def test_fits_do_not_depend_on_the_partitions(spark):
    x, y = planted(n=200, p=4, seed=6)
    for est, within in ((LinearSVR(), 1e-8), (MLPRegressor(hidden=(8, 4)), 1e-4), (RandomForest(trees=5, max_depth=5), 1e-9)):
        one, many = (frame(spark, x, y, parts) for parts in (1, 7))
        np.testing.assert_allclose(predictions(est.fit(one, 4), one), predictions(est.fit(many, 4), one), atol=within)


def test_a_small_leaf_is_drawn_towards_zero(spark):
    """A leaf of n rows predicts sum / (n + 1) of what the mean leaves over."""
    x, y = np.array([[0.0], [0.0], [0.0], [1.0]]), np.array([0.2, 0.2, 0.2, 1.0])
    df = frame(spark, x, y)
    model = PenalisedBoosting(trees=1, depth=1, rate=1.0).fit(df, 1)
    np.testing.assert_allclose(predictions(model, df), 0.4 + np.array([-0.6 / 4] * 3 + [0.6 / 2]))


def test_only_splits_of_boosted_trees_reach_the_driver(spark, monkeypatch):
    x, y = planted(n=300, p=12, seed=3)
    df, one, sizes, collect = frame(spark, x, y), PenalisedBoosting(trees=3, depth=4), [], RDD.collect
    alone = predictions(one.fit(df, 12), df)

    def measured(rdd):
        sizes.append(len(pickle.dumps(out := collect(rdd))))
        return out

    monkeypatch.setattr(RDD, "collect", measured)
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 60)
    parted = one.fit(df, 12)
    monkeypatch.undo()
    assert len(sizes) == 3 * 4 and max(sizes) < 10_000  # one node's table of sums has 49,152 bytes
    np.testing.assert_allclose(predictions(parted, df), alone, atol=1e-9)


def plain_tree(x, rest, rows, depth, out):
    """Grow one penalised tree by trying every cut of every feature."""
    score = lambda r: rest[r].sum() ** 2 / (len(r) + 1)
    cuts = [(score(a) + score(b) - score(rows), f, c) for f in range(x.shape[1]) for c in np.unique(x[rows, f])[:-1]
            for a, b in [(rows[x[rows, f] <= c], rows[x[rows, f] > c])]] if depth else []
    gain, f, c = max(cuts, key=lambda cut: cut[0], default=(0, 0, 0))
    if gain <= 1e-12:
        out[rows] = rest[rows].sum() / (len(rows) + 1)
    else:
        plain_tree(x, rest, rows[x[rows, f] <= c], depth - 1, out)
        plain_tree(x, rest, rows[x[rows, f] > c], depth - 1, out)


def test_penalised_boosting_matches_trying_every_cut(spark):
    x, y = planted(n=120, p=3, seed=5)
    df = frame(spark, x, y)
    model = PenalisedBoosting(trees=12, depth=3, rate=0.3).fit(df, 3)
    fitted = np.full(len(y), y.mean())
    for _ in range(12):
        step = np.zeros(len(y))
        plain_tree(x, y - fitted, np.arange(len(y)), 3, step)
        fitted += 0.3 * step
    np.testing.assert_allclose(predictions(model, df), fitted, atol=1e-9)
    np.testing.assert_allclose(predictions(BoostedModel.from_params(model.params()), df), fitted, atol=1e-9)
    assert PenalisedBoosting(trees=2).fit(df.limit(0), 3).predict(df).where("prediction != 0").count() == 0


def test_a_small_table_takes_few_jobs(spark):
    """Where all rows fit in one part, the trees of a fit share one job."""
    x, y = planted(n=200, p=3, seed=8)
    df = frame(spark, x, y).persist()
    spark.sparkContext.setJobGroup("few-jobs", "boosted trees")
    PenalisedBoosting(trees=20, depth=4).fit(df, 3)
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")) < 20


def test_svr_settles_rows_near_the_edge():
    """From a rough start and with all rows near the edge, the result is the optimum."""
    x, y = planted(n=150, p=4, seed=12, noise=0.3)
    design = np.hstack([x, np.ones((len(y), 1))])
    cost = lambda t: 0.5 * t[:-1] @ t[:-1] + np.maximum(np.abs(y - design @ t) - 0.1, 0).sum()
    best = settled(design, y, np.append(np.zeros(4), y.mean()), np.zeros(5), 1.0, 0.1)
    rng = np.random.default_rng(1)
    assert all(cost(best) <= cost(best + size * rng.normal(size=5)) for size in (1e-5, 1e-3, 1e-1) for _ in range(200))
