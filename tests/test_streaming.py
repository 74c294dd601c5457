"""Streaming jobs: restarting adds nothing, new landed files are picked up,
and late corrections replace earlier versions."""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from fieldhouse.streaming import jobs

DRIVE_SCHEMA = pa.schema([
    ("drive_id", pa.string()), ("season", pa.int64()), ("week", pa.int64()), ("game_id", pa.int64()),
    ("drive_number", pa.int64()), ("offense", pa.string()), ("offense_conference", pa.string()),
    ("defense", pa.string()), ("defense_conference", pa.string()), ("start_period", pa.int64()),
    ("start_yardline", pa.int64()), ("plays", pa.int64()), ("yards", pa.int64()),
    ("drive_result", pa.string()), ("scoring", pa.bool_()),
    ("start_time", pa.map_(pa.string(), pa.int64())), ("end_time", pa.map_(pa.string(), pa.int64())),
    ("elapsed", pa.map_(pa.string(), pa.int64())), ("fetched_at", pa.timestamp("us", tz="UTC")),
])


def drive(drive_id, offense, yards, scoring, fetched):
    # A made-up drive row for the test.
    clock = [("minutes", 1), ("seconds", 2)]
    return {"drive_id": drive_id, "season": 2020, "week": 1, "game_id": 1, "drive_number": int(drive_id),
            "offense": offense, "offense_conference": None, "defense": "B", "defense_conference": None,
            "start_period": 1, "start_yardline": 20, "plays": 5, "yards": yards, "drive_result": "PUNT",
            "scoring": scoring, "start_time": clock, "end_time": clock, "elapsed": clock,
            "fetched_at": fetched}


def write_file(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=DRIVE_SCHEMA), os.path.join(folder, name))


def test_drive_streams_survive_restart_and_apply_corrections(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "drives.parquet")
    os.makedirs(table)
    t1, t2, t0 = datetime(2021, 1, 1), datetime(2022, 1, 1), datetime(2020, 12, 1)
    write_file(table, "a.parquet", [drive("1", "A", 10, False, t1), drive("2", "A", 30, True, t1)])

    first = jobs.stream_drive_totals_by_team_season(spark, root + "/").collect()
    assert [(r.drives, r.scoring_drives, r.yards) for r in first] == [(2, 1, 40)]
    again = jobs.stream_drive_totals_by_team_season(spark, root + "/").collect()
    assert [(r.drives, r.scoring_drives, r.yards) for r in again] == [(2, 1, 40)]

    # A later correction of drive 1, a stale copy of drive 2 and a new drive.
    write_file(table, "b.parquet", [drive("1", "A", 50, True, t2), drive("2", "A", 0, False, t0),
                                    drive("3", "A", 5, False, t1)])
    totals = jobs.stream_drive_totals_by_team_season(spark, root + "/").collect()
    assert [(r.drives, r.scoring_drives, r.yards) for r in totals] == [(3, 2, 85)]

    latest = {r.drive_id: r.yards for r in jobs.stream_latest_drives(spark, root + "/").collect()}
    assert latest == {"1": 50, "2": 30, "3": 5}

    ingested = jobs.stream_drive_ingest(spark, root + "/")
    assert ingested.count() == 5
    assert jobs.stream_drive_ingest(spark, root + "/").count() == 5


RESPONSE_SCHEMA = pa.schema([
    ("response_id", pa.int64()), ("season", pa.int64()), ("request_params", pa.string()),
    ("status", pa.int32()), ("body", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
])


def test_response_streams_survive_restart(spark):
    from fieldhouse.config import RESPONSE_FEEDS

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t1, t2 = datetime(2021, 1, 1), datetime(2022, 1, 1)
    for i, feed in enumerate(RESPONSE_FEEDS):
        folder = os.path.join(root, f"{feed}_responses.parquet")
        os.makedirs(folder)
        # Made-up landed responses: one usable, one failed request.
        rows = [
            {"response_id": 10 * i + 1, "season": 2020, "request_params": "year=2020", "status": 200,
             "body": '[{"a":1},{"a":2}]', "fetched_at": t1},
            {"response_id": 10 * i + 2, "season": 2020, "request_params": "year=2020&x=1", "status": 500,
             "body": "error", "fetched_at": t1},
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema=RESPONSE_SCHEMA), os.path.join(folder, "a.parquet"))

    assert jobs.stream_feed_failures(spark, root).count() == 5
    assert jobs.stream_feed_failures(spark, root).count() == 5
    current = jobs.stream_current_responses(spark, root).collect()
    assert len(current) == 5 and all(r.objects == 2 for r in current)

    # A later re-fetch of the failed request lands for one feed.
    folder = os.path.join(root, f"{RESPONSE_FEEDS[0]}_responses.parquet")
    later = [{"response_id": 99, "season": 2020, "request_params": "year=2020&x=1", "status": 200,
              "body": "[]", "fetched_at": t2}]
    pq.write_table(pa.Table.from_pylist(later, schema=RESPONSE_SCHEMA), os.path.join(folder, "b.parquet"))
    assert jobs.stream_feed_failures(spark, root).count() == 5
    current = {(r.feed, r.request_params): r.response_id for r in jobs.stream_current_responses(spark, root).collect()}
    assert len(current) == 6 and current[(RESPONSE_FEEDS[0], "year=2020&x=1")] == 99
