"""Percentiles, drift, expected scoring and penalty tuning against plain NumPy."""

import collections
import math

import numpy as np
import pytest

from fieldhouse import config
from fieldhouse.learning.linear import coordinate_descent
from fieldhouse.plans import profiles, ratings, tuning
from fieldhouse.plans.drives import drive_latest_version
from fieldhouse.plans.features import team_season_features_extended
from fieldhouse.plans.modeling import holdout_rows, model_input_history

from .conftest import tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def sides(spark, folder):
    """Years, features and labels of the history and of the holdout season."""
    def arrays(df):
        rows = df.collect()
        x = np.array([r.features for r in rows]).reshape(len(rows), len(config.EXTENDED_FEATURES))
        return np.array([r.year for r in rows]), x, np.array([r.WinRatio for r in rows])
    return arrays(model_input_history(spark, folder)), arrays(holdout_rows(spark, folder))


def test_percentiles_count_the_teams_below(spark, folder):
    best = collections.defaultdict(dict)
    metrics = (config.LABEL, *config.EXTENDED_FEATURES)
    for r in team_season_features_extended(spark, folder).collect():
        for m in metrics:
            if None not in (r.year, r.school, r[m]) and not math.isnan(r[m]):
                best[r.year, m][r.school] = max(float(r[m]), best[r.year, m].get(r.school, -math.inf))
    got = profiles.team_profile_percentiles(spark, folder).collect()
    assert len(got) == sum(map(len, best.values()))
    for r in got:
        values = best[r.year, r.metric]
        below = sum(v < r.value for v in values.values())
        assert r.value == values[r.school] and r.percentile == pytest.approx(below / max(len(values) - 1, 1))


def test_drift_is_the_largest_distance_of_shares(spark, folder, sides):
    (_, past, _), (_, held, _) = sides
    got = {r.feature: r for r in profiles.holdout_feature_drift(spark, folder).collect()}
    assert sorted(got) == sorted(config.EXTENDED_FEATURES)
    for i, name in enumerate(config.EXTENDED_FEATURES):
        a, b = past[:, i], held[:, i]
        want = (a.mean() if len(a) else None, b.mean() if len(b) else None,
                max(abs((a <= v).mean() - (b <= v).mean()) for v in np.append(a, b)) if len(a) and len(b) else None)
        assert tuple(got[name])[1:] == tuple(None if w is None else pytest.approx(w, abs=1e-9) for w in want)


def test_expected_scores_are_at_the_optimum(spark, folder):
    seasons = collections.defaultdict(list)
    for r in drive_latest_version(spark, folder).collect():
        clock = r.start_time or {}
        if None not in (r.scoring, r.start_yardline, r.start_period, clock.get("minutes"), clock.get("seconds")) and 1 <= r.start_period <= 4:
            seconds = clock["minutes"] * 60 + clock["seconds"] + 900 * (r.start_period in (1, 3))
            seasons[r.season].append((r.offense, r.start_yardline, r.start_yardline ** 2, seconds, r.scoring))
    got = {(r.season, r.offense): r for r in ratings.offense_scoring_vs_expected(spark, folder).collect()}
    assert len(got) == sum(len({row[0] for row in rows}) for rows in seasons.values())
    for season, rows in seasons.items():
        x, y = np.array([row[1:4] for row in rows], float), np.array([row[4] for row in rows], float)
        deviation = x.std(axis=0)
        x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)])
        ridge, w = np.diag([0.0, 1, 1, 1]), np.zeros(4)
        p = np.full(len(y), y.mean())
        if 0 < y.mean() < 1:
            for _ in range(60):  # short steps with the largest possible curvature always descend
                p = 1 / (1 + np.exp(-x @ w))
                w -= np.linalg.solve(x.T @ (x * np.maximum(p * (1 - p), 0.05)[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
            p = 1 / (1 + np.exp(-x @ w))
        for team in {row[0] for row in rows}:
            own = np.array([row[0] == team for row in rows])
            r = got[season, team]
            assert (r.drives, r.scoring_drives) == (own.sum(), y[own].sum())
            assert r.expected_scoring_drives == pytest.approx(p[own].sum(), rel=1e-6, abs=1e-9)


def test_penalties_are_judged_on_unseen_seasons(spark, folder, sides):
    (year, past, label), (_, held, held_label) = sides

    def error(x, y, new_x, new_y, alpha, l1_ratio):
        deviation = x.std(axis=0)
        scale = np.where(deviation > 1e-9 * np.abs(x).max(axis=0), deviation, 1.0)
        z = (x - x.mean(axis=0)) / scale
        w = coordinate_descent(z.T @ z / len(z), z.T @ (y - y.mean()) / len(z), alpha * l1_ratio, 0.5 * alpha * (1 - l1_ratio), tol=1e-10)
        return ((new_y - y.mean() - (new_x - x.mean(axis=0)) / scale @ w) ** 2).sum()

    got = tuning.tune_linear_penalty(spark, folder).collect()
    assert len(got) == (8 if len(set(year)) > 1 else 0)
    assert [r.best for r in got].count(True) == (1 if got else 0)
    assert not got or min(r.cv_mse for r in got) == next(r.cv_mse for r in got if r.best)
    for r in got:
        if r.alpha >= 0.01:
            folds = sum(error(past[year != s], label[year != s], past[year == s], label[year == s], r.alpha, r.l1_ratio) for s in set(year))
            assert r.cv_mse == pytest.approx(folds / len(year), rel=1e-6)
            want = error(past, label, held, held_label, r.alpha, r.l1_ratio) / len(held) if len(held) else None
            assert r.holdout_mse == (None if want is None else pytest.approx(want, rel=1e-6))
