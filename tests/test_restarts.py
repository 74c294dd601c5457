"""Streamed upserts after a stop, and parsing of odd feed bodies."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldhouse.sources import responses as R
from fieldhouse.sources.schema import key_path_counts, variants
from fieldhouse.streaming import jobs

# Made-up drives for these tests.
DRIVES = "drive_id string, season long, offense string, yards long, drive_result string, scoring boolean, fetched_at timestamp"


def land(spark, folder, *rows):
    when = lambda day: datetime.datetime(2022, 1, day)
    spark.createDataFrame([(i, s, "A", y, "TD", True, when(d)) for i, s, y, d in rows], DRIVES) \
        .coalesce(1).write.mode("append").parquet(folder + "/drives.parquet")


def totals(frame):
    return {(r.season, r.drives, r.yards) for r in frame.collect()}


def test_totals_survive_a_stop_before_they_are_stored(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, folder, ("a", 2020, 10, 1), ("b", 2020, 5, 1))
    assert totals(jobs.stream_drive_totals_by_team_season(spark, folder)) == {(2020, 2, 15)}

    land(spark, folder, ("a", 2021, 7, 2))  # the correction moves a drive to another season
    store = jobs.store

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "store", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.stream_drive_totals_by_team_season(spark, folder)
    monkeypatch.setattr(jobs, "store", store)
    for _ in range(2):
        assert totals(jobs.stream_drive_totals_by_team_season(spark, folder)) == {(2020, 1, 5), (2021, 1, 7)}


def test_number_text_and_trailing_text(spark):
    rows = spark.createDataFrame([('[{"year": 2020, "school": "A", "talent": 812.370}]',), ('[{"talent":"1e3"}]',)], "body string")
    assert [r.talent for r in R.objects(rows, "school STRING, talent STRING").collect()] == ["812.370", "1e3"]
    unusable = ["[] trailing", "{}", "[] junk]", "[1] [2]", "[1],[2]", "[1]] x [", "[1],[2]] junk", "[,]"]
    bodies = spark.createDataFrame([(b,) for b in [*unusable, "[] \n", '[{"a": "]"}]']], "body string")
    assert [r[0] for r in bodies.select(R.failure_reason(F.lit(200), F.col("body"))).collect()] == ["not_array"] * len(unusable) + [None, None]


def test_schema_follows_deep_objects_and_repeated_keys(spark):
    deep = '{"k": ' * 20 + "1" + "}" * 20
    found = key_path_counts(spark, variants(spark.createDataFrame([(deep,), ('{"a": 1, "a": "x", "b": 2}',)], "obj string"))).collect()
    assert max(r.path.count(".") for r in found) == 19
    assert {(r.path, r.json_type) for r in found if not r.path.startswith("k")} == {("a", "string"), ("b", "number")}
