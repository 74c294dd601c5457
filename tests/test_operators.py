"""Edge cases of the column functions and generic operators, on small rows
built here."""

import pytest
from pyspark.sql import functions as F

from fieldhouse.functions.columns import as_float, clock_seconds, fill_numeric_zero, ratio, split_clocks
from fieldhouse.functions.nested import clean_names, expand_structs, flatten, normalize_text
from fieldhouse.operators.reshape import enrich, latest_versions, pivot_max, top_k_per_group


def test_clock_split_needs_both_keys(spark):
    df = spark.createDataFrame(
        [(1, {"minutes": 12, "seconds": 5}), (2, {"seconds": 40}), (3, {"minutes": None, "seconds": 40}),
         (4, None), (5, {})],
        "id int, c map<string,bigint>")
    rows = {r["id"]: (r["c_minutes"], r["c_seconds"]) for r in df.select("id", *split_clocks(df, ("c",))).collect()}
    assert rows == {1: (12, 5), 2: (None, None), 3: (None, 40), 4: (None, None), 5: (None, None)}


def test_clock_seconds_is_null_when_any_part_missing(spark):
    df = spark.createDataFrame([({"minutes": 2, "seconds": 3},), ({"minutes": None, "seconds": 3},), (None,)],
                               "c map<string,bigint>")
    assert [r[0] for r in df.select(clock_seconds(F.col("c"))).collect()] == [123, None, None]


def test_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame([(9, 12), (3, 0), (None, 4), (0, 0)], "w bigint, g bigint")
    assert [r[0] for r in df.select(ratio(F.col("w"), F.col("g"))).collect()] == [0.75, None, None, None]


def test_float_cast_of_text(spark):
    df = spark.createDataFrame([("812.37",), ("n/a",), (None,), ("900.0",)], "t string")
    got = [r[0] for r in df.select(as_float(F.col("t")).cast("double")).collect()]
    assert got[0] == pytest.approx(812.3699951171875, abs=0)
    assert got[1:] == [None, None, 900.0]


def test_fill_then_filter_keeps_only_positive_talent(spark):
    df = spark.createDataFrame([(700.0, "a"), (0.0, "b"), (-1.0, "c"), (None, "d"), (float("nan"), "e")],
                               "talent double, conf string")
    kept = fill_numeric_zero(df).where(F.col("talent") > 0).collect()
    assert [(r.talent, r.conf) for r in kept] == [(700.0, "a")]


def test_fill_leaves_text_alone(spark):
    df = spark.createDataFrame([(None, None)], "x double, conf string")
    row = fill_numeric_zero(df).first()
    assert row.x == 0.0 and row.conf is None


def test_flatten_and_clean_names(spark):
    df = spark.createDataFrame([({"passingDowns": {"ppa": 0.25}},)], "offense struct<passingDowns: struct<ppa: double>>")
    flat = clean_names(flatten(df))
    assert flat.columns == ["offensepassingDownsppa"]
    assert flat.first()[0] == 0.25


def test_clean_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.bc` int, `ab.c` int")
    with pytest.raises(ValueError, match="a.bc.*ab.c"):
        clean_names(df)


def test_expand_structs_keeps_no_parent(spark):
    df = spark.createDataFrame([((6, 4, 2, 0),)], "homeGames struct<games:int,wins:int,losses:int,ties:int>")
    out = df.select(*expand_structs(df, [("homeGames", "home")], ("games", "wins", "losses", "ties")))
    assert out.columns == ["homegames", "homewins", "homelosses", "hometies"]
    assert tuple(out.first()) == (6, 4, 2, 0)


def test_pivot_takes_maximum_and_fills_missing(spark):
    df = spark.createDataFrame(
        [("t", "sacks", 9.0), ("t", "sacks", 10.0), ("t", "other", 1.0), ("u", "sacks", None)],
        "team string, name string, value double")
    out = {r.team: r for r in pivot_max(df, ["team"], "name", "value", ["sacks", "turnovers"]).collect()}
    assert out["t"].sacks == 10.0 and out["t"].turnovers == 0.0
    assert out["u"].sacks == 0.0


def test_latest_versions_prefers_latest_and_collapses_copies(spark):
    df = spark.createDataFrame(
        [("d1", 1, 10), ("d1", 1, 10), ("d1", 2, 30), ("d2", 5, 7)], "id string, ts int, yards int")
    out = {r.id: (r.ts, r.yards) for r in latest_versions(df, "id", "ts").collect()}
    assert out == {"d1": (2, 30), "d2": (5, 7)}


def test_top_k_orders_ties_by_text(spark):
    df = spark.createDataFrame([("s", "b", 3), ("s", "a", 3), ("s", "c", 5), ("s", "d", 0)],
                               "season string, team string, n int")
    got = [(r.rank, r.team) for r in
           top_k_per_group(df, ["season"], [F.desc("n"), F.asc("team")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_enrich_multiplies_repeated_keys_and_skips_null_keys(spark):
    base = spark.createDataFrame([(1, "a"), (1, None)], "year int, team string")
    look = spark.createDataFrame([(1, "a", 1.0), (1, "a", 2.0), (1, None, 3.0)], "year int, team string, v double")
    rows = enrich(base, [(look, ("year", "team"))]).collect()
    assert sorted((r.team, r.v) for r in rows if r.team) == [("a", 1.0), ("a", 2.0)]
    assert [r.v for r in rows if r.team is None] == [None]


def test_normalize_text():
    # Made-up spellings of one team name.
    assert normalize_text("  Écolé State ") == "ecole state"
    assert normalize_text("ＡＢＣ") == "abc"
    assert normalize_text(None) is None


def test_attach_predictions_fills_missing_scores(spark):
    from fieldhouse.operators.reshape import attach_predictions

    rows = spark.createDataFrame([(2025, "a", 0.5), (2025, "b", 0.7)], "year bigint, school string, WinRatio double")
    scores = spark.createDataFrame([(2025, "a", 0.55)], "year bigint, school string, p double")
    got = {r.school: r.p for r in attach_predictions(rows, scores, ["year", "school"], "p").collect()}
    assert got == {"a": 0.55, "b": 0.0}
