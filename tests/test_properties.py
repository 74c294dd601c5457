"""Property tests: generic operators against plain-Python definitions on
generated rows, nulls and repeats included."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from fieldhouse.functions.columns import ratio
from fieldhouse.operators.reshape import latest_versions, pivot_max

NAMES = ["a", "b", "c"]
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

long_rows = st.lists(
    st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from(NAMES + ["other", None]),
              st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))),
    max_size=25)


@SETTINGS
@given(rows=long_rows)
def test_pivot_is_max_per_name_or_zero(spark, rows):
    df = spark.createDataFrame(rows, "team string, name string, value double")
    got = {r.team: tuple(r[n] for n in NAMES) for r in pivot_max(df, ["team"], "name", "value", NAMES).collect()}
    want = {}
    for team in {r[0] for r in rows}:
        cells = []
        for n in NAMES:
            values = [v for t, name, v in rows if t == team and name == n and v is not None]
            cells.append(max(values) if values else 0.0)
        want[team] = tuple(cells)
    assert got == want


versions = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(min_value=0, max_value=5)),
    max_size=25)


@SETTINGS
@given(rows=versions)
def test_latest_version_keeps_the_newest_row(spark, rows):
    # Rows equal in id and time are identical copies, as the feed promises.
    full = [(i, ts, f"{i}@{ts}") for i, ts in rows]
    df = spark.createDataFrame(full, "id string, ts int, payload string")
    got = {r.id: r.payload for r in latest_versions(df, "id", "ts").collect()}
    want = {}
    for i, ts, payload in full:
        if i not in want or ts > int(want[i].split("@")[1]):
            want[i] = payload
    assert got == want


pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 50)), st.one_of(st.none(), st.integers(-5, 5))),
                 max_size=20)


@SETTINGS
@given(rows=pairs)
def test_ratio_is_null_safe(spark, rows):
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    want = [None if n is None or d is None or d == 0 else n / d for n, d in rows]
    assert got == want


names = st.lists(st.tuples(st.integers(1990, 2030), st.text(min_size=0, max_size=12)), min_size=1, max_size=20)


@SETTINGS
@given(rows=names)
def test_split_matches_md5_of_utf8_text(spark, rows):
    import hashlib

    from fieldhouse.learning.data import is_test

    df = spark.createDataFrame(rows, "year bigint, school string")
    got = [r.t for r in df.select(is_test().alias("t")).collect()]
    want = [int(hashlib.md5(f"42:{y}:{s}".encode("utf-8")).hexdigest()[:8], 16) % 100 < 20 for y, s in rows]
    assert got == want
