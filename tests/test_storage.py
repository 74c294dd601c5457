"""Stored tables are replaced whole once their new rows are complete, and CSV
copies carry no header."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from fieldhouse.session import table_path
from fieldhouse.sources.sinks import read_stored, store


def test_store_replaces_table_and_writes_headerless_csv(spark):
    store(spark, spark.createDataFrame([(1,), (2,), (3,)], "x int"), "replace_check", csv=True)
    stored = store(spark, spark.createDataFrame([(9,)], "x int"), "replace_check", csv=True)
    assert [r.x for r in stored.collect()] == [9]
    csv_dir = table_path(spark, "replace_check_csv").replace("file:", "")
    lines = [line.strip() for f in glob.glob(os.path.join(csv_dir, "part-*")) for line in open(f) if line.strip()]
    assert lines == ["9"]


def test_a_stopped_load_leaves_the_old_rows(spark):
    store(spark, spark.range(3), "stopped_load")
    stopped = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store(spark, stopped, "stopped_load")
    assert read_stored(spark, "stopped_load").count() == 3
    # A table can be written from its own rows, and emptied.
    assert store(spark, read_stored(spark, "stopped_load").where("id > 0"), "stopped_load").count() == 2
    assert store(spark, spark.range(0), "stopped_load").count() == 0


def test_drive_upsert_rerun_gives_the_same_table(spark):
    import os

    from fieldhouse.plans.drives import drive_latest_version

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = sorted((r.drive_id, str(r.fetched_at), r.yards) for r in drive_latest_version(spark, folder).collect())
    again = sorted((r.drive_id, str(r.fetched_at), r.yards) for r in drive_latest_version(spark, folder).collect())
    assert first == again
    assert len(first) == len({d for d, _, _ in first})


def test_clock_issues_follow_the_latest_delivery_without_clock_maps(spark):
    from fieldhouse.plans.drives import clock_issues

    clock = lambda minutes: {"minutes": minutes, "seconds": 0}
    rows = [("a", 2020, 1, clock(9), clock(5), clock(4)), ("a", 2020, 2, clock(9), clock(5), clock(3)),
            ("b", 2020, 2, clock(9), clock(5), clock(4)), ("b", 2020, 1, None, clock(5), clock(4)),
            ("c", 2021, 1, clock(9), {"minutes": 5}, clock(4))]
    kind = "map<string,bigint>"
    found = clock_issues(spark.createDataFrame(
        rows, f"drive_id string, season bigint, fetched_at bigint, start_time {kind}, end_time {kind}, elapsed {kind}"))
    assert sorted(map(tuple, found.collect())) == [("a", 2020, "mismatch"), ("c", 2021, "incomplete")]
    # Maps in an aggregation would need every row sorted.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_stored_frame_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert store(spark, spark.range(10).mapInArrow(noted, "id long").groupBy("id").count(), "computed_once").count() == 10
    assert seen.value == 10


def test_current_drives_are_stored_by_ranges_of_ids(spark, tmp_path):
    """Rows of one game travel and are stored together, each file with its own ids. The drives are made up."""
    from fieldhouse.plans import drives

    clock = F.create_map(F.lit("minutes"), F.col("id") % 15, F.lit("seconds"), F.lit(None).cast("long"))
    own = {"drive_id": F.format_string("4%05d", F.col("id") * 7919 % 500), "fetched_at": F.timestamp_seconds("id"), "yards": F.col("id"),
           **dict.fromkeys(("start_time", "end_time", "elapsed"), clock)}
    rows = spark.range(600).select(*(own.get(c, F.lit(None).cast("string")).alias(c) for c in drives.DRIVE_COLUMNS))
    rows.write.parquet(f"{tmp_path}/drives.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = drives.drive_latest_version(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.yards for r in table.collect()) == list(range(100, 600))
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("drive_id").alias("low"), F.max("drive_id").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
