"""Feed quality reports: unusable responses, delivered schema, coverage of
team-seasons across feeds, name mismatches and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..functions.nested import normalized
from ..sources import responses as R
from ..sources.schema import key_path_counts, variants
from .features import stats_wide
from .feeds import Feeds


def failures(responses: DataFrame) -> DataFrame:
    """Unusable responses of stacked feeds (column ``feed``) with a reason
    and whether the same request later got a usable response."""
    classified = R.classify(responses)
    bad = classified.where(F.col("reason").isNotNull())
    last_usable = (
        classified.where(F.col("reason").isNull())
        .groupBy("feed", *R.REQUEST_KEYS)
        .agg(F.max("fetched_at").alias("last_usable"))
    )
    joined = bad.join(last_usable, ["feed", *R.REQUEST_KEYS], "left")
    recovered = F.coalesce(F.col("last_usable") > F.col("fetched_at"), F.lit(False))
    return joined.select("feed", "response_id", "season", "request_params", "status", "reason",
                         recovered.alias("recovered"))


def feed_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that cannot be used, why, and whether its
    request was later answered usably."""
    feeds = Feeds(spark, root)
    return failures(R.all_feed_responses(feeds.responses))


def infer_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Which key paths and JSON types each feed delivers, counted over the
    objects of current responses."""
    feeds = Feeds(spark, root)
    frames = []
    for feed in config.RESPONSE_FEEDS:
        current = R.current_responses(feeds.responses(feed))
        frames.append(variants(R.object_texts(current).select(F.lit(feed).alias("feed"), "obj")))
    objects = frames[0]
    for frame in frames[1:]:
        objects = objects.unionByName(frame)
    return key_path_counts(spark, objects, keep=("feed",))


def feed_keys(feeds: Feeds) -> dict[str, DataFrame]:
    """``(year, team)`` of every row of each feed, under common names."""
    return {
        "records": feeds.records().select("year", "team"),
        "talent": feeds.talent().select("year", F.col("school").alias("team")),
        "recruiting": feeds.recruiting().select("year", "team"),
        "stats": stats_wide(feeds.stats()).select("year", F.col("school").alias("team")),
        "advanced": feeds.advanced(()).select(F.col("season").alias("year"), "team"),
    }


def team_season_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each records team-season: its row count and which other feeds
    have a row under exactly the same name."""
    keys = feed_keys(Feeds(spark, root))
    base = keys["records"].groupBy("year", "team").agg(F.count(F.lit(1)).alias("records_rows"))
    out = base
    flags = []
    for feed in ("talent", "recruiting", "stats", "advanced"):
        flag = f"in_{feed}"
        present = keys[feed].where(F.col("year").isNotNull() & F.col("team").isNotNull()) \
            .distinct().withColumn(flag, F.lit(True))
        out = out.join(present, ["year", "team"], "left")
        flags.append(F.coalesce(F.col(flag), F.lit(False)).alias(flag))
    return out.select("year", "team", "records_rows", *flags)


def unmatched_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Talent and recruiting names that miss the records spelling of their
    season, with the records name they equal once normalised."""
    feeds = Feeds(spark, root)
    records = feeds.records().select("year", "team").where(F.col("team").isNotNull()).distinct()
    names = (
        feeds.talent().select(F.lit("talent").alias("feed"), "year", F.col("school").alias("name"))
        .unionByName(feeds.recruiting().select(F.lit("recruiting").alias("feed"), "year", F.col("team").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    unmatched = names.join(records.withColumnRenamed("team", "name"), ["year", "name"], "left_anti")
    canon = (
        records.withColumn("norm", normalized(F.col("team")))
        .groupBy("year", "norm").agg(F.min("team").alias("matched_team"))
    )
    return (
        unmatched.withColumn("norm", normalized(F.col("name")))
        .join(canon, ["year", "norm"], "left")
        .select("feed", "year", "name", "matched_team")
    )


def duplicate_team_season_keys(spark: SparkSession, root: str) -> DataFrame:
    """Team-season keys delivered more than once by a feed (statistics
    counted after pivoting, so only a second conference repeats)."""
    frames = []
    for feed, keys in feed_keys(Feeds(spark, root)).items():
        counts = keys.groupBy("year", "team").agg(F.count(F.lit(1)).alias("copies"))
        frames.append(counts.where(F.col("copies") > 1).select(F.lit(feed).alias("feed"), "year", "team", "copies"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stats_conference_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Team-seasons whose statistics sit under a conference the records feed
    never gives that team-season."""
    feeds = Feeds(spark, root)
    records = feeds.records().groupBy("year", "team").agg(
        F.min("conference").alias("records_conference"),
        F.collect_set("conference").alias("_confs"),
    )
    stats = feeds.stats().select(
        F.col("season"), "team", F.col("conference").alias("stats_conference")).distinct()
    joined = stats.join(records, (stats.season == records.year) & (stats.team == records.team), "inner")
    mismatch = F.col("stats_conference").isNull() | ~F.array_contains("_confs", F.col("stats_conference"))
    return joined.where(mismatch).select("season", stats.team.alias("team"), "stats_conference", "records_conference")


def stat_coverage_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season and statistic name: distinct teams reporting it and rows."""
    stats = Feeds(spark, root).stats().where(F.col("statValue").isNotNull())
    return stats.groupBy("season", "statName").agg(
        F.count_distinct("team").alias("teams"), F.count(F.lit(1)).alias("rows"))
