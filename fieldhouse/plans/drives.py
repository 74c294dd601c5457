"""Drive-level jobs.

The drives feed is the largest table and is dirty: exact re-deliveries,
later corrections, and one offense that holds a large share of all rows.
Most reports work on the latest version of each drive, found with one
``max_by`` aggregation per ``drive_id`` (copies collapse map-side). Every
per-team aggregate uses hash aggregation with partial aggregation, so the
hot offense is pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..functions.columns import clock_complete, clock_seconds, ratio
from ..operators.reshape import latest_versions, share_of_group, top_k_per_group
from ..session import path_exists, source_scope, table_path
from ..sources.sinks import read_stored, store
from ..sources.tables import read_drives
from .feeds import drive_rows

DRIVE_COLUMNS = (
    "drive_id", "season", "week", "game_id", "drive_number", "offense",
    "offense_conference", "defense", "defense_conference", "start_period",
    "start_yardline", "plays", "yards", "drive_result", "scoring",
    "start_time", "end_time", "elapsed", "fetched_at",
)


def latest_drives(drives: DataFrame, columns: tuple[str, ...] = DRIVE_COLUMNS) -> DataFrame:
    """Current version of every drive, carrying only ``columns``."""
    out = latest_versions(drives, "drive_id", "fetched_at", list(columns))
    return out.select(*[c for c in columns])


def season_range(as_of_year: int, seasons: int = config.SEASONS_PER_LOAD) -> tuple[int, int]:
    """First and last season of a load ending at ``as_of_year``."""
    return as_of_year - seasons + 1, as_of_year


def ingest_drives(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Load the drives feed into the stored drive table (and its CSV copy).

    Every delivered row is kept; the season filter reaches the Parquet scan.
    """
    first, last = season_range(as_of_year)
    drives = read_drives(spark, root).where(F.col("season").between(first, last))
    return store(spark, drive_rows(drives), config.TABLES["drives"], csv=True)


def drive_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the current version of every drive into the stored
    current-drive table and return it.

    The stored table and the incoming rows are merged with the same
    latest-version rule, so rerunning (or running after a stop) converges
    to the same table. Whole rows travel by ranges of ``drive_id``: drives of one
    game stay together, which compresses well, and are sorted only once.
    """
    name = f"drives_current-{source_scope(root)}"
    drives = read_drives(spark, root).select(*DRIVE_COLUMNS)
    if path_exists(spark, table_path(spark, name)):
        drives = drives.unionByName(read_stored(spark, name))
    return store(spark, latest_drives(drives.repartitionByRange("drive_id")), name)


def drive_summary_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season and offense: drives, scoring drives and rate, average
    yards, plays and elapsed time per drive."""
    latest = latest_drives(read_drives(spark, root),
                           ("drive_id", "season", "offense", "scoring", "yards", "plays", "elapsed", "fetched_at"))
    agg = latest.groupBy("season", "offense").agg(
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives"),
        F.avg("yards").alias("avg_yards"),
        F.avg("plays").alias("avg_plays"),
        F.sum("plays").alias("total_plays"),
        F.avg(clock_seconds(F.col("elapsed"))).alias("avg_elapsed_seconds"),
    )
    return agg.select(
        "season", "offense", "drives", "scoring_drives",
        ratio(F.col("scoring_drives"), F.col("drives")).alias("scoring_rate"),
        "avg_yards", "avg_plays", "total_plays", "avg_elapsed_seconds",
    )


def drive_result_mix_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Share of each drive result among a season's current drives."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "drive_result", "fetched_at"))
    counts = latest.groupBy("season", "drive_result").agg(F.count(F.lit(1)).alias("drives"))
    return counts.select(
        "season", "drive_result", "drives",
        share_of_group(F.col("drives"), ["season"]).cast("double").alias("share"),
    )


def top_offenses_by_scoring_drives(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` offenses with the most scoring drives in each season."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "offense", "scoring", "fetched_at"))
    counts = latest.groupBy("season", "offense").agg(
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives"))
    ranked = top_k_per_group(counts, ["season"], [F.desc("scoring_drives"), F.asc("offense")], k)
    return ranked.select("season", F.col("rank").cast("int").alias("rank"), "offense", "scoring_drives")


def clock_issues(drives: DataFrame) -> DataFrame:
    """``drive_id, season, issue`` for current drives whose clocks are
    incomplete or disagree (start minus elapsed differs from end).

    Each delivery is judged first, so that the choice of the latest one carries
    numbers only and no clock maps.
    """
    complete = (clock_complete(F.col("start_time")) & clock_complete(F.col("end_time"))
                & clock_complete(F.col("elapsed")))
    start, end, elapsed = (clock_seconds(F.col(c)) for c in ("start_time", "end_time", "elapsed"))
    judged = drives.select("drive_id", "season", "fetched_at",
                           F.when(~complete, 1).when(start - elapsed != end, 2).otherwise(0).alias("issue"))
    latest = judged.groupBy("drive_id").agg(*(F.max_by(c, "fetched_at").alias(c) for c in ("season", "issue")))
    return latest.where("issue > 0").select(
        "drive_id", "season", F.when(F.col("issue") == 1, "incomplete").otherwise("mismatch").alias("issue"))


def clock_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Flag drives with incomplete or inconsistent clocks and write them to
    the quarantine table."""
    return store(spark, clock_issues(read_drives(spark, root)), "drives_clock_quarantine")


def late_drive_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Drive deliveries that landed on or after 1 January two years after
    their season, with whole days counted from 1 January after the season."""
    drives = read_drives(spark, root).select("drive_id", "season", "fetched_at")
    season_end = F.make_timestamp(F.col("season") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    cutoff = F.make_timestamp(F.col("season") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    days = F.floor((F.unix_micros("fetched_at") - F.unix_micros(season_end)) / F.lit(86_400_000_000))
    return drives.where(F.col("fetched_at") >= cutoff).select(
        "drive_id", "season", "fetched_at", days.cast("bigint").alias("days_late"))


def game_drive_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per game: drive count, distinct teams, largest drive number, gaps in
    the numbering and distinct seasons; ``ok`` when it is a clean game."""
    latest = latest_drives(read_drives(spark, root),
                           ("drive_id", "game_id", "season", "offense", "defense", "drive_number", "fetched_at"))
    # One row per side of a drive, so both sides' teams are counted together.
    sides = latest.select("game_id", "season", "drive_number", F.posexplode(F.array("offense", "defense")).alias("side", "team"))
    out = sides.groupBy("game_id").agg(
        F.count(F.when(F.col("side") == 0, 1)).alias("drives"),
        F.count_distinct("team").alias("teams"),
        F.max("drive_number").alias("max_number"),
        (F.max("drive_number") - F.count_distinct("drive_number")).alias("gaps"),
        F.count_distinct("season").alias("seasons"),
    )
    return out.withColumn(
        "ok", (F.col("teams") == 2) & F.coalesce(F.col("gaps") == 0, F.lit(False)) & (F.col("seasons") == 1))


def approx_distinct_offenses_by_season(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct offenses per season (all rows)."""
    drives = read_drives(spark, root)
    return drives.groupBy("season").agg(
        F.approx_count_distinct("offense", rsd).cast("bigint").alias("distinct_offenses"))


def approx_elapsed_quantiles_by_season(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of drive duration (seconds) per
    season over current drives, with the exact count of timed drives."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "elapsed", "fetched_at"))
    timed = latest.select("season", clock_seconds(F.col("elapsed")).alias("secs")).where(F.col("secs").isNotNull())
    q = F.percentile_approx("secs", [0.5, 0.9], accuracy)
    agg = timed.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("season", "n", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"))


def approx_frequent_offenses(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Offenses holding at least ``min_share`` of all drive rows.

    Exact per-offense counts come from a hash aggregation whose partial
    stage pre-aggregates the hot offense in every task; the total row count
    is a single scalar.
    """
    drives = read_drives(spark, root).select("offense")
    total = drives.count()
    counts = drives.groupBy("offense").agg(F.count(F.lit(1)).alias("n"))
    share = (F.col("n") / F.lit(float(max(total, 1)))).alias("share")
    return counts.select("offense", share).where(F.col("share") >= min_share)


def defense_drive_summary_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season and defense over current drives: drives faced, scoring
    drives allowed, the allowed scoring rate and average yards allowed."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "defense", "scoring", "yards", "fetched_at"))
    agg = latest.groupBy("season", "defense").agg(
        F.count(F.lit(1)).alias("drives_faced"),
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives_allowed"),
        F.avg("yards").alias("avg_yards_allowed"),
    )
    return agg.select("season", "defense", "drives_faced", "scoring_drives_allowed",
                      ratio(F.col("scoring_drives_allowed"), F.col("drives_faced")).alias("scoring_rate_allowed"),
                      "avg_yards_allowed")


# Starting field-position bands in yards from the offense's own goal line.
FIELD_BANDS = ((1, 20, "1-20"), (21, 40, "21-40"), (41, 60, "41-60"), (61, 80, "61-80"), (81, 99, "81-99"))


def field_band(yardline) -> F.Column:
    band = None
    for low, high, label in FIELD_BANDS:
        cond = yardline.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band


def scoring_by_field_position(spark: SparkSession, root: str) -> DataFrame:
    """Per season and starting field-position band over current drives:
    drives, scoring drives, scoring rate and average yards (a missing or
    out-of-range start is its own NULL band)."""
    latest = latest_drives(read_drives(spark, root),
                           ("drive_id", "season", "start_yardline", "scoring", "yards", "fetched_at"))
    banded = latest.withColumn("start_band", field_band(F.col("start_yardline")))
    agg = banded.groupBy("season", "start_band").agg(
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives"),
        F.avg("yards").alias("avg_yards"),
    )
    return agg.select("season", "start_band", "drives", "scoring_drives",
                      ratio(F.col("scoring_drives"), F.col("drives")).alias("scoring_rate"), "avg_yards")


def game_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Game log: what each team did, and allowed, against each opponent in every game."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "game_id", "week", "offense", "defense",
                                                      "scoring", "plays", "yards", "elapsed", "fetched_at"))
    sides = latest.groupBy("season", "game_id", "offense", "defense").agg(
        F.max("week").alias("week"),
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(F.col("scoring"), 1)).alias("scoring_drives"),
        F.sum("plays").alias("plays"),
        F.sum("yards").alias("yards"),
        F.sum(clock_seconds(F.col("elapsed"))).cast("bigint").alias("possession_seconds"),
    )
    own = ("drives", "scoring_drives", "plays", "yards", "possession_seconds")
    allowed = ("drives", "scoring_drives", "yards")
    nothing = F.lit(None).cast("bigint")

    def line(team: str, opponent: str, attacks: bool) -> F.Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"),
                        *[(F.col(c) if attacks else nothing).alias(c) for c in own],
                        *[(nothing if attacks else F.col(c)).alias(f"opponent_{c}") for c in allowed])

    # Each side's totals count for the offense and, as allowed, for the defense.
    lines = sides.select("season", "game_id", "week",
                         F.inline(F.array(line("offense", "defense", True), line("defense", "offense", False))))
    values = [*own, *(f"opponent_{c}" for c in allowed)]
    merged = lines.groupBy("season", "game_id", "team", "opponent").agg(
        F.max("week").alias("week"), *[F.max(c).alias(c) for c in values])
    return merged.select("season", "game_id", "week", "team", "opponent",
                         *[F.coalesce(c, F.lit(0)).alias(c) if c.endswith("drives") else F.col(c) for c in values])
