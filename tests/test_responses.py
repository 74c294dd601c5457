"""Response usability, current-response choice and body parsing on small
made-up responses."""

from datetime import datetime

from pyspark.sql import functions as F

from fieldhouse.config import FEED_OBJECT_DDL
from fieldhouse.plans.feeds import records_rows, talent_rows
from fieldhouse.plans.quality import failures
from fieldhouse.sources import responses as R

SCHEMA = "response_id bigint, season bigint, request_params string, status int, body string, fetched_at timestamp"


def _responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons(spark):
    t = datetime(2020, 1, 1)
    df = _responses(spark, [
        (1, 2020, "p", 200, "[]", t), (2, 2020, "p", 204, "[]", t), (3, 2020, "p", 401, "x", t),
        (4, 2020, "p", 200, "oops", t), (5, 2020, "p", 200, '{"error": 1}', t),
        (6, 2020, "p", 200, '[{"a":1}', t), (7, 2020, "p", 200, "null", t), (8, 2020, "p", 200, "", t),
    ])
    got = {r.response_id: r.reason for r in R.classify(df).collect()}
    assert got == {1: None, 2: "status", 3: "status", 4: "not_array", 5: "not_array",
                   6: "not_array", 7: "not_array", 8: "not_array"}


def test_current_response_is_latest_usable_then_largest_id(spark):
    early, late = datetime(2020, 1, 1), datetime(2021, 1, 1)
    df = _responses(spark, [
        (1, 2020, "p", 200, '[{"year":2020}]', early),
        (2, 2020, "p", 500, "err", late),
        (3, 2020, "p", 200, '[{"year":2020},{"year":2020}]', late),
        (4, 2020, "p", 200, '[{"year":2020}]', late),
        (5, 2020, "q", 200, "oops", late),
    ])
    ids = R.current_response_ids(df).collect()
    assert [(r.request_params, r.response_id, r.objects) for r in ids] == [("p", 4, 1)]


def test_failures_report_recovery(spark):
    early, late = datetime(2020, 1, 1), datetime(2021, 1, 1)
    df = _responses(spark, [
        (1, 2020, "p", 429, "slow down", early),
        (2, 2020, "p", 200, "[]", late),
        (3, 2020, "q", 200, "oops", late),
        (4, 2020, "q", 200, "[]", early),
    ]).withColumn("feed", F.lit("talent"))
    got = {r.response_id: (r.reason, r.recovered) for r in failures(df).collect()}
    assert got == {1: ("status", True), 3: ("not_array", False)}


def test_talent_text_keeps_quotes_and_numbers(spark):
    t = datetime(2020, 1, 1)
    body = ('[{"year":2020,"school":" Écolé ","talent":"812.37"},{"year":2020,"school":"B","talent":900.0},'
            '{"year":2020,"school":"C"},{"year":2020,"school":"D","talent":null,"extra":1}]')
    rows = talent_rows(_responses(spark, [(1, 2020, "p", 200, body, t)])).collect()
    assert [(r.school, r.talent) for r in rows] == [(" Écolé ", "812.37"), ("B", "900.0"), ("C", None), ("D", None)]


def test_records_flatten_with_missing_split(spark):
    t = datetime(2020, 1, 1)
    body = ('[{"year":2020,"teamId":1,"team":"A","conference":null,"total":{"games":12,"wins":9,"losses":3,'
            '"ties":0},"homeGames":{"games":6,"wins":4,"losses":2,"ties":0},"classification":"fbs"}]')
    row = records_rows(_responses(spark, [(1, 2020, "p", 200, body, t)])).first()
    assert (row.totalgames, row.totalwins, row.homegames, row.hometies) == (12, 9, 6, 0)
    assert row.conferencegames is None and row.awaywins is None
    assert row.classification == "fbs" and row.conference is None


def test_empty_array_gives_no_rows_but_full_schema(spark):
    t = datetime(2020, 1, 1)
    out = R.objects(R.current_responses(_responses(spark, [(1, 2020, "p", 200, "[]", t)])), FEED_OBJECT_DDL["talent"])
    assert out.count() == 0
    assert out.columns == ["year", "school", "talent"]


def test_split_by_status(spark):
    t = datetime(2020, 1, 1)
    df = _responses(spark, [(1, 2020, "p", 200, "[]", t), (2, 2020, "p", 204, "[]", t), (3, 2020, "p", 401, "x", t)])
    payloads, failed = R.split_by_status(df)
    assert [r.response_id for r in payloads.collect()] == [1]
    assert sorted((r.response_id, r.season, r.status) for r in failed.collect()) == [(2, 2020, 204), (3, 2020, 401)]
