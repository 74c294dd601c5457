"""Team-season feature tables.

The records feed is the base: one row per delivered team-season record.
Talent, recruiting, the pivoted season statistics and (for the extended
table) advanced metrics are left-joined on ``(year, team)`` with exact text
equality; repeated lookup keys multiply rows, exactly as the feeds deliver
them. Rates are derived in one projection with guarded division.

All four (or five) inputs are shuffled once on the shared join keys, and
the chain of left joins reuses that partitioning, so the whole table costs
one shuffle per feed.

Features and label describe the same season, so a model built on them
explains a season's win ratio from that season's production rather than
forecasting the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..functions.columns import add_ratios, as_float
from ..operators.reshape import enrich, pivot_max
from ..sources.sinks import store
from .feeds import Feeds


def stats_wide(stats: DataFrame) -> DataFrame:
    """Season statistics pivoted to one row per ``(season, team, conference)``
    with the 31 usual statistics; missing or all-NULL cells are 0. Output
    keys are named ``year, school, conference``."""
    wide = pivot_max(
        stats, ["season", "team", "conference"], "statName", "statValue",
        config.STAT_NAMES, config.STAT_ALIASES, fill=0.0,
    )
    stat_cols = [config.STAT_ALIASES.get(n, n) for n in config.STAT_NAMES]
    return wide.select(
        F.col("season").alias("year"), F.col("team").alias("school"), "conference", *stat_cols)


def composite(feeds: Feeds, extended: bool = False) -> DataFrame:
    """The joined team-season view: 53 columns, or 83 with advanced metrics."""
    base = feeds.records()
    talent = feeds.talent().select("year", F.col("school").alias("team"), "talent")
    recruiting = feeds.recruiting().select("year", "team", "rank", "points")
    stats = stats_wide(feeds.stats()).select(
        "year", F.col("school").alias("team"),
        *[F.col(c) for c in config.COMPOSITE_STATS],
    )
    lookups = [(talent, ("year", "team")), (recruiting, ("year", "team"))]
    advanced_cols: list = []
    if extended:
        advanced = feeds.advanced(config.ADVANCED_COMPOSITE_PATHS, dotted=False).select(
            F.col("season").alias("year"), "team", *config.ADVANCED_COMPOSITE_COLUMNS)
        lookups.append((advanced, ("year", "team")))
        advanced_cols = [F.col(c) for c in config.ADVANCED_COMPOSITE_COLUMNS]
    lookups.append((stats, ("year", "team")))
    joined = enrich(base, lookups)
    return joined.select(
        "year",
        F.col("team").alias("school"),
        as_float(F.col("talent")).alias("CompositeTalent"),
        as_float(F.col("points")).alias("RecruitingPoints"),
        F.col("rank").alias("RecruitingRank"),
        "teamId", "conference", "division", "expectedWins",
        *config.COMPOSITE_RECORD_COUNTS,
        *config.COMPOSITE_STATS,
        *advanced_cols,
    )


def features(feeds: Feeds, extended: bool = False) -> DataFrame:
    """The feature table: keys, talent, recruiting points, the win-ratio
    label, 12 production rates, and (extended) 30 advanced metrics."""
    joined = add_ratios(composite(feeds, extended), config.RATIOS)
    columns = config.EXTENDED_FEATURE_TABLE if extended else config.BASIC_FEATURE_TABLE
    return joined.select(*columns)


def season_stats_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Long season statistics as one wide row per team, season and conference."""
    return stats_wide(Feeds(spark, root).stats())


def composite_team_season_basic(spark: SparkSession, root: str) -> DataFrame:
    """The 53-column joined view behind the basic features."""
    return composite(Feeds(spark, root), extended=False)


def composite_team_season_extended(spark: SparkSession, root: str) -> DataFrame:
    """The 83-column joined view behind the extended features."""
    return composite(Feeds(spark, root), extended=True)


def team_season_features_basic(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the basic team-season feature table."""
    return store(spark, features(Feeds(spark, root), extended=False),
                 config.TABLES["features_basic"])


def team_season_features_extended(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the extended team-season feature table."""
    return store(spark, features(Feeds(spark, root), extended=True),
                 config.TABLES["features_extended"])
