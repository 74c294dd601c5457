"""Structured Streaming jobs over landed tables.

Each job reads a landed table as a file stream (new files are new data),
keeps its progress in a checkpoint folder under the shared storage root
(one per job and source folder), and runs until it has caught up
(``availableNow``), so it can be scheduled like a batch job or left running
with a processing-time trigger.

All jobs append through Spark's file sink, whose metadata log makes each
micro-batch land exactly once, so a restart neither loses nor repeats output.
Where corrections replace earlier rows, the current rows are chosen from all that
has landed, and the stored table is replaced once the stream has caught up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..operators.reshape import latest_versions
from ..session import path_exists, source_scope, stream_state_path, table_path
from ..sources import responses as R
from ..sources.sinks import store
from ..sources.tables import table_location
from ..plans.feeds import drive_rows


# New files taken per micro-batch; bounds a batch's size when a large
# backlog lands at once (availableNow still drains the whole backlog).
FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table as a stream. A table stored as one file is matched
    exactly with a one-character glob, a folder is watched for new files."""
    location = table_location(root, name)
    schema = spark.read.parquet(location).schema
    path = location if location.endswith("/") else location[:-1] + f"[{location[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    scope = source_scope(root)
    return stream_state_path(spark, f"{name}-{scope}"), table_path(spark, f"{name}-{scope}")


def stream_drive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append every delivered drive, clocks split and year tagged, to the
    stored drive table as drives land."""
    checkpoint, target = _paths(spark, root, "drive_ingest")
    rows = drive_rows(stream_source(spark, root, "drives"))
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target).select(
        "drive_id", "year", "game_id", "drive_number", "offense", "defense", "yards", "scoring",
        "fetched_at", "start_time_minutes", "start_time_seconds", "end_time_minutes",
        "end_time_seconds", "elapsed_minutes", "elapsed_seconds")


def response_stream(spark: SparkSession, root: str) -> DataFrame:
    """The five response tables as one stream with a ``feed`` column."""
    streams = [
        stream_source(spark, root, f"{feed}_responses").select(F.lit(feed).alias("feed"), "*")
        for feed in config.RESPONSE_FEEDS
    ]
    return reduce(lambda a, b: a.unionByName(b), streams)


def stream_feed_failures(spark: SparkSession, root: str) -> DataFrame:
    """Append unusable landed responses of the five feeds to a failure log."""
    checkpoint, target = _paths(spark, root, "feed_failures")
    failures = R.classify(response_stream(spark, root)).where(F.col("reason").isNotNull()).select(
        "feed", "response_id", "season", "request_params", "status", "reason")
    _run(failures.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target)


LATEST_COLUMNS = ("drive_id", "season", "offense", "yards", "drive_result", "scoring", "fetched_at")


def _appended(spark: SparkSession, rows: DataFrame, root: str, name: str) -> DataFrame:
    """Append the stream's new rows to the table ``name`` and return all of it."""
    checkpoint, target = _paths(spark, root, name)
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], rows.schema)


def _current_drives(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each drive among all that have streamed in; the
    order of arrival does not matter."""
    delivered = _appended(spark, stream_source(spark, root, "drives").select(*LATEST_COLUMNS), root, "drive_versions")
    return latest_versions(delivered, "drive_id", "fetched_at", LATEST_COLUMNS).select(*LATEST_COLUMNS)


def stream_latest_drives(spark: SparkSession, root: str) -> DataFrame:
    """Keep the current version of every drive as deliveries and corrections stream in."""
    return store(spark, _current_drives(spark, root), f"latest_drives-{source_scope(root)}")


def team_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("season", "offense").agg(
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives"),
        F.sum("yards").alias("yards"),
    )


def stream_drive_totals_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Per-offense season totals over current drive versions; a correction
    replaces its drive's earlier contribution, also where it moves to another season."""
    return store(spark, team_totals(_current_drives(spark, root)), f"drive_totals-{source_scope(root)}")


def stream_current_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per feed request, the current usable response (latest fetched, then
    largest id) and its object count, as re-fetches stream in."""
    keys = ["feed", *R.REQUEST_KEYS]
    measured = response_stream(spark, root).select(
        *keys, F.col("response_id").cast("bigint").alias("response_id"), "fetched_at", "status",
        R.array_length(F.col("body")).cast("bigint").alias("objects"))
    usable = measured.where((F.col("status") == 200) & F.col("objects").isNotNull()).drop("status")
    best = F.max(F.struct("fetched_at", "response_id", "objects")).alias("best")
    latest = _appended(spark, usable, root, "usable_responses").groupBy(*keys).agg(best)
    return store(spark, latest.select(*keys, "best.response_id", "best.fetched_at", "best.objects"), f"current_responses-{source_scope(root)}")
