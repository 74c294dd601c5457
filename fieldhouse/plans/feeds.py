"""Feed rows as delivered: each feed's current responses parsed into one row
per JSON object, with the feed's own column names.

These are the lazy inputs of every team-season job. Nothing here collects
data; each builder is one scan, one narrow aggregation to pick the current
response per request, and a JSON parse of the chosen bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..functions.columns import split_clocks
from ..functions.nested import expand_structs
from ..sources import responses as R
from ..sources.schema import variants
from ..sources.sinks import read_stored
from ..sources.tables import read_drives, read_responses


def records_rows(responses: DataFrame) -> DataFrame:
    """Win/loss records: 7 scalar columns, then the four game splits
    flattened into 16 counts (``totalgames`` ... ``awayties``)."""
    objs = R.feed_objects(responses, "records")
    splits = expand_structs(objs, list(config.GAME_SPLITS), config.GAME_SPLIT_FIELDS)
    return objs.select(
        "year", "teamId", "team", "conference", "division", "expectedWins", "classification",
        *splits,
    )


def talent_rows(responses: DataFrame) -> DataFrame:
    """Talent composite: ``year, school, talent`` with talent as delivered text."""
    return R.feed_objects(responses, "talent").select("year", "school", "talent")


def recruiting_rows(responses: DataFrame) -> DataFrame:
    """Recruiting rankings: ``year, rank, team, points`` (points as text)."""
    return R.feed_objects(responses, "recruiting").select("year", "rank", "team", "points")


def stats_rows(responses: DataFrame) -> DataFrame:
    """Long season statistics: one row per team, season, conference and name.
    A quoted number counts as a number."""
    return R.feed_objects(responses, "stats").select(
        "season", "team", "conference", "statName", F.col("statValue").try_cast("double").alias("statValue"))


def advanced_objects(responses: DataFrame) -> DataFrame:
    """Advanced-statistics objects as VARIANT values (``v``), one per row.

    The body is parsed once into a binary variant, so any nested path can be
    read later without re-parsing text.
    """
    current = R.current_responses(responses)
    return variants(R.object_texts(current).select("obj"))


def advanced_metric(path: str):
    """A nested advanced metric as a double; quoted numbers count as numbers."""
    return F.try_variant_get(F.col("v"), f"$.{path}", "double")


def advanced_rows(responses: DataFrame, paths: tuple[str, ...] = config.ADVANCED_COMPOSITE_PATHS,
                  dotted: bool = True) -> DataFrame:
    """Advanced statistics: ``season, team, conference`` and the requested
    metric paths as doubles, named by path (dotted, or with dots removed)."""
    v = advanced_objects(responses)
    metrics = [advanced_metric(p).alias(p if dotted else config.flat_name(p)) for p in paths]
    return v.select(
        F.try_variant_get("v", "$.season", "bigint").alias("season"),
        F.try_variant_get("v", "$.team", "string").alias("team"),
        F.try_variant_get("v", "$.conference", "string").alias("conference"),
        *metrics,
    )


def drive_rows(drives: DataFrame) -> DataFrame:
    """The stored drive layout: ``season`` becomes ``year``, each clock map is
    split into minutes and seconds, and the maps themselves are dropped."""
    return drives.select(
        "drive_id", F.col("season").alias("year"), "week", "game_id", "drive_number",
        "offense", "offense_conference", "defense", "defense_conference",
        "start_period", "start_yardline", "plays", "yards", "drive_result", "scoring",
        "fetched_at", *split_clocks(drives, ("start_time", "end_time", "elapsed")),
    )


def delivered_drive_rows(responses: DataFrame) -> DataFrame:
    """Drives from the service's answers, one JSON array of drive objects per
    season, in the stored drive layout. The season is the requested one."""
    objects = F.from_json("body", f"ARRAY<STRUCT<{config.DRIVE_OBJECT_DDL}>>")
    return drive_rows(R.current_responses(responses).select("season", "fetched_at", F.inline(objects)))


class Feeds:
    """Lazy access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def responses(self, feed: str) -> DataFrame:
        return read_responses(self.spark, self.root, feed)

    def drives(self) -> DataFrame:
        return read_drives(self.spark, self.root)

    def records(self) -> DataFrame:
        return records_rows(self.responses("records"))

    def talent(self) -> DataFrame:
        return talent_rows(self.responses("talent"))

    def recruiting(self) -> DataFrame:
        return recruiting_rows(self.responses("recruiting"))

    def stats(self) -> DataFrame:
        return stats_rows(self.responses("stats"))

    def advanced(self, paths: tuple[str, ...] = config.ADVANCED_COMPOSITE_PATHS, dotted: bool = True) -> DataFrame:
        return advanced_rows(self.responses("advanced"), paths, dotted)

    def advanced_variants(self) -> DataFrame:
        return advanced_objects(self.responses("advanced"))


class StoredFeeds:
    """The stored feed tables, with the same rows as ``Feeds`` gives for the
    responses they were loaded from."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _table(self, feed: str) -> DataFrame:
        return read_stored(self.spark, config.TABLES[feed])

    def records(self) -> DataFrame:
        return self._table("records")

    def talent(self) -> DataFrame:
        return self._table("talent")

    def recruiting(self) -> DataFrame:
        return self._table("recruiting")

    def stats(self) -> DataFrame:
        return self._table("stats")

    def advanced(self, paths: tuple[str, ...] = config.ADVANCED_COMPOSITE_PATHS, dotted: bool = True) -> DataFrame:
        """A metric that no response delivered is null."""
        stored = self._table("advanced")
        metric = lambda p: F.col(f"`{p}`") if p in stored.columns else F.lit(None).cast("double")
        return stored.select(*config.ADVANCED_KEYS, *(metric(p).alias(p if dotted else config.flat_name(p)) for p in paths))
