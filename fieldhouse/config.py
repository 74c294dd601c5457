"""Domain configuration: feed names, JSON layouts and the column lists of the
team-season feature tables.

Everything football-specific lives here, so the operators in the rest of the
package stay generic DataFrame code over entities (teams) and periods (seasons).
"""

from __future__ import annotations

# The five feeds that land as raw HTTP responses, in load order.
RESPONSE_FEEDS = ("records", "talent", "recruiting", "stats", "advanced")

# Remote endpoint and fixed query parameters of each feed (the drives feed is
# requested per regular season; the advanced feed leaves out garbage time).
FEED_ENDPOINTS = {
    "drives": ("/drives", {"seasonType": "regular"}),
    "records": ("/records", {}),
    "talent": ("/talent", {}),
    "recruiting": ("/recruiting/teams", {}),
    "stats": ("/stats/season", {}),
    "advanced": ("/stats/season/advanced", {"excludeGarbageTime": "true"}),
}

# Number of seasons a load covers, ending at the as-of season.
SEASONS_PER_LOAD = 20
DEFAULT_AS_OF_YEAR = 2026

# JSON layout of one object in each feed body, as Spark DDL. Numbers that the
# source sometimes quotes (talent, points, advanced metrics) are read as text
# and cast later, so a quoted value is not lost.
GAME_SPLIT = "STRUCT<games: BIGINT, wins: BIGINT, losses: BIGINT, ties: BIGINT>"
FEED_OBJECT_DDL = {
    "records": (
        "year BIGINT, teamId BIGINT, team STRING, conference STRING, division STRING, "
        "expectedWins DOUBLE, classification STRING, "
        f"total {GAME_SPLIT}, conferenceGames {GAME_SPLIT}, "
        f"homeGames {GAME_SPLIT}, awayGames {GAME_SPLIT}"
    ),
    "talent": "year BIGINT, school STRING, talent STRING",
    "recruiting": "year BIGINT, rank BIGINT, team STRING, points STRING",
    "stats": "season BIGINT, team STRING, conference STRING, statName STRING, statValue STRING",
}

# One drive as the service delivers it; a clock holds minutes and seconds.
CLOCK = "MAP<STRING, BIGINT>"
DRIVE_OBJECT_DDL = (
    "drive_id STRING, week BIGINT, game_id BIGINT, drive_number BIGINT, offense STRING, "
    "offense_conference STRING, defense STRING, defense_conference STRING, start_period BIGINT, "
    "start_yardline BIGINT, plays BIGINT, yards BIGINT, drive_result STRING, scoring BOOLEAN, "
    f"start_time {CLOCK}, end_time {CLOCK}, elapsed {CLOCK}"
)

# Columns of an advanced-statistics object that are not metrics.
ADVANCED_KEYS = ("season", "team", "conference")

# The four game-split objects of a records object and the prefix each one
# takes when flattened (games, wins, losses, ties follow with no separator).
GAME_SPLITS = (
    ("total", "total"),
    ("conferenceGames", "conference"),
    ("homeGames", "home"),
    ("awayGames", "away"),
)
GAME_SPLIT_FIELDS = ("games", "wins", "losses", "ties")

# The 31 usual season statistic names, in the order of the wide statistics row.
STAT_NAMES = (
    "passAttempts", "passCompletions", "netPassingYards", "passingTDs",
    "rushingAttempts", "rushingYards", "rushingTDs", "totalYards", "firstDowns",
    "thirdDowns", "thirdDownConversions", "fourthDowns", "fourthDownConversions",
    "possessionTime", "turnovers", "fumblesLost", "interceptions", "sacks",
    "tacklesForLoss", "fumblesRecovered", "passesIntercepted", "interceptionYards",
    "interceptionTDs", "kickReturns", "kickReturnYards", "kickReturnTDs",
    "puntReturns", "puntReturnYards", "puntReturnTDs", "penalties", "penaltyYards",
)
# Output names that differ from the statistic name (the wide row spells this
# one with a lower-case "f").
STAT_ALIASES = {"tacklesForLoss": "tacklesforLoss"}

# The 29 statistics carried into the joined team-season view, in its order.
COMPOSITE_STATS = (
    "firstDowns", "fourthDownConversions", "fourthDowns", "fumblesLost",
    "interceptionTDs", "interceptionYards", "interceptions", "kickReturnTDs",
    "kickReturnYards", "kickReturns", "netPassingYards", "passAttempts",
    "passCompletions", "passesIntercepted", "passingTDs", "penalties",
    "penaltyYards", "possessionTime", "puntReturnTDs", "puntReturns",
    "rushingAttempts", "rushingTDs", "rushingYards", "sacks", "tacklesforLoss",
    "thirdDownConversions", "thirdDowns", "totalYards", "turnovers",
)

# The records counts carried into the joined view (total losses is left out).
COMPOSITE_RECORD_COUNTS = (
    "totalgames", "totalwins", "totalties",
    "conferencegames", "conferencewins", "conferencelosses", "conferenceties",
    "homegames", "homewins", "homelosses", "hometies",
    "awaygames", "awaywins", "awaylosses", "awayties",
)

# The 30 advanced metrics as dotted JSON paths, in the joined view's order.
ADVANCED_COMPOSITE_PATHS = (
    "offense.ppa", "offense.successRate", "offense.explosiveness",
    "defense.ppa", "defense.successRate", "defense.explosiveness",
    "offense.pointsPerOpportunity", "defense.pointsPerOpportunity",
    "offense.secondLevelYards", "offense.openFieldYards",
    "offense.standardDowns.successRate",
    "offense.passingDowns.ppa", "offense.passingDowns.successRate",
    "offense.passingDowns.explosiveness",
    "offense.rushingPlays.ppa", "offense.rushingPlays.successRate",
    "offense.rushingPlays.explosiveness",
    "defense.passingDowns.rate", "defense.passingDowns.ppa",
    "defense.passingDowns.successRate", "defense.passingDowns.explosiveness",
    "defense.rushingPlays.rate", "defense.rushingPlays.ppa",
    "defense.rushingPlays.totalPPA", "defense.rushingPlays.successRate",
    "defense.rushingPlays.explosiveness",
    "defense.passingPlays.rate", "defense.passingPlays.ppa",
    "defense.passingPlays.totalPPA", "defense.passingPlays.successRate",
)

# The same 30 metrics in feature order (offense and defense headline metrics
# first, then the situational ones).
ADVANCED_FEATURE_PATHS = (
    "offense.ppa", "offense.successRate", "offense.explosiveness",
    "offense.pointsPerOpportunity",
    "defense.ppa", "defense.successRate", "defense.explosiveness",
    "defense.pointsPerOpportunity",
    "offense.secondLevelYards", "offense.openFieldYards",
    "offense.standardDowns.successRate",
    "offense.passingDowns.ppa", "offense.passingDowns.successRate",
    "offense.passingDowns.explosiveness",
    "offense.rushingPlays.ppa", "offense.rushingPlays.successRate",
    "offense.rushingPlays.explosiveness",
    "defense.passingDowns.rate", "defense.passingDowns.ppa",
    "defense.passingDowns.successRate", "defense.passingDowns.explosiveness",
    "defense.rushingPlays.rate", "defense.rushingPlays.ppa",
    "defense.rushingPlays.totalPPA", "defense.rushingPlays.successRate",
    "defense.rushingPlays.explosiveness",
    "defense.passingPlays.rate", "defense.passingPlays.ppa",
    "defense.passingPlays.totalPPA", "defense.passingPlays.successRate",
)


def flat_name(path: str) -> str:
    """Column name of a dotted path once the dots are removed."""
    return path.replace(".", "")


ADVANCED_COMPOSITE_COLUMNS = tuple(flat_name(p) for p in ADVANCED_COMPOSITE_PATHS)
ADVANCED_FEATURE_COLUMNS = tuple(flat_name(p) for p in ADVANCED_FEATURE_PATHS)

# Derived rates: output name -> (numerator, denominator). Order is the order
# of the feature table. The label is the first one.
LABEL = "WinRatio"
RATIOS = {
    "WinRatio": ("totalwins", "totalgames"),
    "firstDownsPerGame": ("firstDowns", "totalgames"),
    "fourthDownRate": ("fourthDownConversions", "fourthDowns"),
    "interceptionYardsPerGame": ("interceptionYards", "totalgames"),
    "kickReturnYardsPerGame": ("kickReturnYards", "totalgames"),
    "passingYardsPerGame": ("netPassingYards", "totalgames"),
    "rushingYardsPerGame": ("rushingYards", "totalgames"),
    "rushingYardsAvg": ("rushingYards", "rushingAttempts"),
    "passingYardsAvg": ("netPassingYards", "passAttempts"),
    "passRate": ("passCompletions", "passAttempts"),
    "sacksperGame": ("sacks", "totalgames"),
    "tacklesperGame": ("tacklesforLoss", "totalgames"),
    "YardsPerGame": ("totalYards", "totalgames"),
}
PRODUCTION_RATIOS = tuple(name for name in RATIOS if name != LABEL)

KEY_COLUMNS = ("year", "school", "conference")
BASIC_FEATURES = ("CompositeTalent", "RecruitingPoints") + PRODUCTION_RATIOS
EXTENDED_FEATURES = BASIC_FEATURES + ADVANCED_FEATURE_COLUMNS
BASIC_FEATURE_TABLE = KEY_COLUMNS + ("CompositeTalent", "RecruitingPoints", LABEL) + PRODUCTION_RATIOS
EXTENDED_FEATURE_TABLE = BASIC_FEATURE_TABLE + ADVANCED_FEATURE_COLUMNS

PREDICTION_COLUMN = "Predicted_WinRatio_priorYear"

# Stored table names, by role.
TABLES = {
    "drives": "CFB_DriveStats",
    "records": "CFB_WinLoss",
    "talent": "CFB_TalentCompositeRankings",
    "recruiting": "CFB_RecruitingRankings",
    "stats": "CFB_SeasonStats",
    "advanced": "CFB_SeasonStats_Advanced",
    "predictions": "CFB_WinRatioPrediction",
    "features_basic": "CFB_TeamSeasonFeatures",
    "features_extended": "CFB_TeamSeasonFeatures_Extended",
}
