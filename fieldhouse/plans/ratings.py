"""Team ratings and schedules from the games that the drives feed records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import ratio
from ..sources.tables import read_drives, read_responses
from .drives import latest_drives
from .feeds import records_rows

RATINGS = "season bigint, team string, offense_rating double, defense_rating double, drives bigint"


def fit_ratings(offense: np.ndarray, defense: np.ndarray, drives: np.ndarray, yards: np.ndarray, teams: int,
                penalty: float = 1.0, tolerance: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Offense and defense ratings from drives and yards summed by pair of teams.

    Minimises the squared error of ``mean + offense - defense`` per drive plus the
    penalty times all squared ratings, by conjugate gradients on the pairs. The
    mean is free, so it is taken out of every step.
    """
    n, total = drives.astype(float), float(drives.sum())
    sums = lambda per_pair: np.concatenate([np.bincount(offense, per_pair, teams), -np.bincount(defense, per_pair, teams)])

    def apply(x: np.ndarray) -> np.ndarray:
        fitted = x[offense] - x[teams + defense]
        return sums(n * (fitted - n @ fitted / total)) + penalty * x

    rest = sums(yards - n * (yards.sum() / total))
    scale = 1 / (np.concatenate([np.bincount(offense, n, teams), np.bincount(defense, n, teams)]) + penalty)
    x, step = np.zeros(2 * teams), scale * rest
    size = first = rest @ step
    while size > tolerance ** 2 * first:
        moved = apply(step)
        length = size / (step @ moved)
        x += length * step
        rest = rest - length * moved
        before, size = size, rest @ (scale * rest)
        step = scale * rest + size / before * step
    return x[:teams], x[teams:]


def opponent_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rate each team's offense and defense by yards per drive, given the opponents it met.

    Drives are summed by pair of teams first. A task then fits one season from its
    pairs, which are at most two for each game of the season.
    """
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "offense", "defense", "yards", "fetched_at"))
    pairs = latest.where("yards is not null").groupBy("season", "offense", "defense").agg(
        F.count(F.lit(1)).alias("drives"), F.sum("yards").alias("yards"))

    def fit(key: tuple, season: pa.Table) -> pa.Table:
        sides = [season[c].to_pylist() for c in ("offense", "defense")]
        teams = sorted({*sides[0], *sides[1]})
        number = {t: i for i, t in enumerate(teams)}
        offense, defense = (np.array([number[t] for t in side]) for side in sides)
        drives, yards = season["drives"].to_numpy(), season["yards"].to_numpy()
        own = np.bincount(offense, drives, len(teams)).astype(np.int64)
        attack, guard = fit_ratings(offense, defense, drives, yards, len(teams))
        return pa.table([pa.array([key[0].as_py()] * len(teams), pa.int64()), pa.array(teams, pa.string()), pa.array(attack), pa.array(guard),
                         pa.array(own)], ["season", "team", "offense_rating", "defense_rating", "drives"])

    rated = pairs.groupBy("season").applyInArrow(fit, RATINGS)
    return rated.select("season", "team", "offense_rating", "defense_rating",
                        (F.col("offense_rating") + F.col("defense_rating")).alias("overall_rating"), "drives")


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Rate each team's season by the win ratios of its opponents and of their opponents."""
    latest = latest_drives(read_drives(spark, root), ("drive_id", "season", "game_id", "offense", "defense", "fetched_at"))
    sides = F.array(F.struct(F.col("offense").alias("team"), F.col("defense").alias("opponent")),
                    F.struct(F.col("defense").alias("team"), F.col("offense").alias("opponent")))
    met = latest.where("offense != defense").select("season", "game_id", F.inline(sides)).distinct()
    met = met.groupBy("season", "team", "opponent").agg(F.count(F.lit(1)).alias("games"))
    wins = (records_rows(read_responses(spark, root, "records")).where("totalwins is not null and totalgames is not null")
            .groupBy(F.col("year").alias("season"), "team").agg(ratio(F.sum("totalwins"), F.sum("totalgames")).alias("value")))

    def mean_over_opponents(values: DataFrame, name: str) -> DataFrame:
        known = met.join(values.withColumnRenamed("team", "opponent"), ["season", "opponent"], "left")
        weight = F.sum(F.when(F.col("value").isNotNull(), F.col("games")))
        return known.groupBy("season", "team").agg(F.sum("games").alias("games"), ratio(F.sum(F.col("value") * F.col("games")), weight).alias(name))

    first = mean_over_opponents(wins, "opponents_win_ratio")
    second = mean_over_opponents(first.select("season", "team", F.col("opponents_win_ratio").alias("value")), "second_order_win_ratio")
    return first.join(second.drop("games"), ["season", "team"]).select(
        "season", "team", "games", "opponents_win_ratio", "second_order_win_ratio",
        ((2 * F.col("opponents_win_ratio") + F.col("second_order_win_ratio")) / 3).alias("schedule_strength"))


def fit_scoring_odds(inputs: np.ndarray, drives: np.ndarray, scored: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Intercept and weights of a logistic fit to counted outcomes, by Newton steps.

    Minimises the negative log-likelihood plus half the penalty times the squared
    weights. The intercept is free, so expected and actual scores have equal sums.
    Both outcomes must occur.
    """
    x = np.column_stack([np.ones(len(inputs)), inputs])
    ridge = np.array([0.0] + [penalty] * inputs.shape[1])
    loss = lambda w: drives @ np.logaddexp(0, x @ w) - scored @ (x @ w) + 0.5 * ridge @ (w * w)
    w = np.zeros(x.shape[1])
    w[0] = np.log(scored.sum() / (drives - scored).sum())
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (drives * p - scored) + ridge * w
        step = np.linalg.solve((x * (drives * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        length = 1.0
        while loss(w - length * step) > loss(w) + 1e-9 * abs(loss(w)) and length > 1e-6:
            length /= 2
        w = w - length * step
        if np.abs(step).max() < 1e-12:
            break
    return w


def offense_scoring_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Show which offenses score more often than an average team would from the same places and times.

    A season's fit reads its drives counted by yard line and time left in the half,
    so it never holds more rows than there are such pairs.
    """
    columns = ("drive_id", "season", "offense", "scoring", "start_yardline", "start_period", "start_time", "fetched_at")
    clock = F.col("start_time.minutes") * 60 + F.col("start_time.seconds") + F.when(F.col("start_period").isin(1, 3), 900).otherwise(0)
    used = latest_drives(read_drives(spark, root), columns).where("scoring is not null and start_period between 1 and 4").select(
        "season", "offense", F.col("start_yardline").cast("double").alias("yardline"), clock.cast("double").alias("clock"),
        F.col("scoring").cast("long").alias("scored")).where("yardline is not null and clock is not null")
    totals = (F.count(F.lit(1)).alias("drives"), F.sum("scored").alias("scored"))

    def fit(key: tuple, season: pa.Table) -> pa.Table:
        yardline, clock, drives, scored = (season[c].to_numpy().astype(float) for c in ("yardline", "clock", "drives", "scored"))
        rate = scored.sum() / drives.sum()
        weights = np.zeros(4)
        if 0 < rate < 1:
            inputs = np.column_stack([yardline, yardline ** 2, clock])
            mean = drives @ inputs / drives.sum()
            deviation = np.sqrt(drives @ (inputs - mean) ** 2 / drives.sum())
            scale = np.where(deviation > 0, deviation, 1.0)
            weights = fit_scoring_odds((inputs - mean) / scale, drives, scored)
            weights[1:] /= scale
            weights[0] -= weights[1:] @ mean
        return pa.table([pa.array([key[0].as_py()], pa.int64()), pa.array([rate]), pa.array([weights.tolist()])], ["season", "rate", "w"])

    odds = used.groupBy("season", "yardline", "clock").agg(*totals).groupBy("season").applyInArrow(fit, "season bigint, rate double, w array<double>")
    y, w = F.col("yardline"), lambda i: F.col("w")[i]
    chance = F.when(F.col("rate").isin(0.0, 1.0), F.col("rate")).otherwise(1 / (1 + F.exp(-(w(0) + w(1) * y + w(2) * y * y + w(3) * F.col("clock")))))
    judged = used.join(odds, "season").groupBy("season", "offense").agg(*totals, F.sum(chance).alias("expected_scoring_drives"))
    return judged.select("season", "offense", "drives", F.col("scored").alias("scoring_drives"), "expected_scoring_drives",
                         ratio(F.col("scored"), F.col("expected_scoring_drives")).alias("scoring_index"))
