"""The forecast against a proximal-gradient fit in NumPy over the same team-seasons."""

import numpy as np

from fieldhouse.learning.data import zero_filled
from fieldhouse.plans.features import team_season_features_extended
from fieldhouse.plans.forecast import forecast_backtest_by_season, next_season_win_forecast

from .conftest import tables_dir
from .test_learning import fista


def expected(table, season):
    """Forecasts for one season, from a pandas table of zero-filled features."""
    names = [c for c in table.columns if c not in ("year", "school", "conference")]
    later = table[["year", "school", "WinRatio"]].rename(columns={"WinRatio": "next"})
    later["year"] -= 1
    pairs = table[table.year < season - 1].merge(later, on=["year", "school"])
    x = pairs[names].to_numpy(float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    w, b = fista((x - mean) / scale, pairs["next"].to_numpy(float), 0.05, 0.025, iters=5_000)
    rows = table[table.year == season - 1]
    return rows.assign(forecast=(rows[names].to_numpy(float) - mean) / scale @ w + b)


def test_forecast_and_backtest(spark):
    folder = tables_dir("sf0.01")
    table = zero_filled(team_season_features_extended(spark, folder)).toPandas()
    got = next_season_win_forecast(spark, folder).toPandas()
    want = expected(table, 2026)
    order = ["school", "forecast"]
    got, want = got.sort_values(order), want.sort_values(order)
    assert list(got.school) == list(want.school) and set(got.season) == {2026}
    np.testing.assert_allclose(got.forecast, want.forecast, rtol=1e-4, atol=1e-6)

    back = forecast_backtest_by_season(spark, folder).toPandas().set_index("season")
    assert back.index.max() == 2025 and back.index.is_unique
    match = expected(table, 2020).merge(table[table.year == 2020][["school", "WinRatio"]], on="school", suffixes=("", "_next"))
    assert back.pairs[2020] == len(match)
    np.testing.assert_allclose(back.mse[2020], ((match.forecast - match.WinRatio_next) ** 2).mean(), rtol=1e-3)
    np.testing.assert_allclose(back.naive_mse[2020], ((match.WinRatio - match.WinRatio_next) ** 2).mean(), rtol=1e-6)
