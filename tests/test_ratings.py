"""Ratings against a dense solution, schedules against plain Python."""

import collections

import numpy as np
import pytest

from fieldhouse.plans import ratings
from fieldhouse.plans.drives import drive_latest_version

from .conftest import tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def season(spark, request):
    folder = tables_dir(request.param)
    return folder, drive_latest_version(spark, folder).collect()


def test_ratings_equal_a_dense_solution(spark, season):
    folder, drives = season
    got = {(r.season, r.team): r for r in ratings.opponent_adjusted_ratings(spark, folder).collect()}
    by_year = collections.defaultdict(list)
    for r in drives:
        if r.yards is not None:
            by_year[r.season].append(r)
    assert len(got) == sum(len({t for r in rows for t in (r.offense, r.defense)}) for rows in by_year.values())
    for year, rows in by_year.items():
        teams = sorted({t for r in rows for t in (r.offense, r.defense)})
        x = np.zeros((len(rows), 1 + 2 * len(teams)))
        x[:, 0] = 1
        for i, r in enumerate(rows):
            x[i, 1 + teams.index(r.offense)] += 1
            x[i, 1 + len(teams) + teams.index(r.defense)] -= 1
        penalty = np.diag([0.0] + [1.0] * (2 * len(teams)))
        want = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r.yards for r in rows], float))[1:]
        found = [got[year, t] for t in teams]
        np.testing.assert_allclose([r.offense_rating for r in found] + [r.defense_rating for r in found], want, rtol=1e-6, atol=1e-6)
        assert [r.drives for r in found] == [sum(r.offense == t for r in rows) for t in teams]
