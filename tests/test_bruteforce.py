"""Queries without reference SQL, checked against brute-force Python over the
same tables: their error bounds, delivered-schema counts, averages and name
matching."""

import json
import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from fieldhouse.config import RESPONSE_FEEDS
from fieldhouse.plans import drives, quality

from .conftest import tables_dir

CURRENT = """
SELECT body FROM '{folder}/{feed}_responses.parquet'
WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
QUALIFY row_number() OVER (PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def current_objects(folder, feed):
    bodies = duckdb.sql(CURRENT.format(folder=folder, feed=feed)).fetchall()
    return [obj for (body,) in bodies for obj in json.loads(body)]


def latest_drives(folder, columns):
    return duckdb.sql(f"""
        SELECT {columns} FROM '{folder}/drives.parquet'
        QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1""").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_approx_distinct_offenses_within_5_percent(spark, folder):
    exact = dict(duckdb.sql(f"SELECT season, count(DISTINCT offense) FROM '{folder}/drives.parquet' GROUP BY 1").fetchall())
    got = {r.season: r.distinct_offenses for r in drives.approx_distinct_offenses_by_season(spark, folder).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def _rank_ok(values, q, target, slack):
    values = np.sort(np.asarray(values))
    n = len(values)
    below = np.searchsorted(values, q, side="left") / n
    at_or_below = np.searchsorted(values, q, side="right") / n
    return q in set(values.tolist()) and below <= target + slack and at_or_below >= target - slack


def test_elapsed_quantiles_rank_condition(spark, folder):
    rows = latest_drives(folder, "season, elapsed['minutes'] * 60 + elapsed['seconds']")
    per = defaultdict(list)
    for season, secs in rows:
        if secs is not None:
            per[season].append(secs)
    got = {r.season: r for r in drives.approx_elapsed_quantiles_by_season(spark, folder).collect()}
    assert set(got) == set(per)
    for season, values in per.items():
        assert got[season].n == len(values)
        assert _rank_ok(values, got[season].p50, 0.5, 0.01)
        assert _rank_ok(values, got[season].p90, 0.9, 0.01)


def test_frequent_offenses_bounds(spark, folder):
    counts = Counter(r[0] for r in duckdb.sql(f"SELECT offense FROM '{folder}/drives.parquet'").fetchall())
    total = sum(counts.values())
    got = {r.offense: r.share for r in drives.approx_frequent_offenses(spark, folder).collect()}
    for offense, n in counts.items():
        share = n / total
        if share >= 0.05:
            assert offense in got
        if share < 0.04:
            assert offense not in got
        if offense in got:
            assert abs(got[offense] - share) <= 0.005


def _json_type(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _walk(obj, prefix, out):
    for key, value in obj.items():
        path = f"{prefix}{key}"
        out[(path, _json_type(value))] += 1
        if isinstance(value, dict):
            _walk(value, path + ".", out)


def test_infer_feed_schema_counts(spark, folder):
    expected = Counter()
    for feed in RESPONSE_FEEDS:
        counts = Counter()
        for obj in current_objects(folder, feed):
            if isinstance(obj, dict):
                _walk(obj, "", counts)
        for (path, kind), n in counts.items():
            expected[(feed, path, kind)] = n
    got = {(r.feed, r.path, r.json_type): r.objects for r in quality.infer_feed_schema(spark, folder).collect()}
    assert got == dict(expected)


def _leaves(obj, prefix, out):
    for key, value in obj.items():
        path = f"{prefix}{key}"
        if isinstance(value, dict):
            _leaves(value, path + ".", out)
        else:
            out[path] = value


def _norm(text):
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).strip().lower()


def test_unmatched_team_names(spark, folder):
    records = defaultdict(set)
    for obj in current_objects(folder, "records"):
        if obj.get("team") is not None:
            records[obj.get("year")].add(obj["team"])
    names = set()
    for feed, key in (("talent", "school"), ("recruiting", "team")):
        for obj in current_objects(folder, feed):
            name = obj.get(key)
            if name is not None and name not in records.get(obj.get("year"), set()):
                names.add((feed, obj.get("year"), name))
    expected = {}
    for feed, year, name in names:
        matches = sorted(t for t in records.get(year, set()) if _norm(t) == _norm(name))
        expected[(feed, year, name)] = matches[0] if matches else None
    got = {(r.feed, r.year, r.name): r.matched_team for r in quality.unmatched_team_names(spark, folder).collect()}
    assert got == expected
