"""Where teams and seasons stand: percentiles within a season, and how far the
season to be scored has moved away from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import config
from ..functions.columns import ratio
from ..learning import data as D
from .features import features
from .feeds import Feeds
from .modeling import ModelingRun


def team_profile_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Show where each team stands among its season's teams on the win ratio and every feature.

    The percentile is the share of the other teams with a smaller value. A team with
    several rows in a season counts once, with its largest value.
    """
    metrics = [config.LABEL, *config.EXTENDED_FEATURES]
    known = lambda name: F.max(F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double"))).alias(name)
    teams = features(Feeds(spark, root), extended=True).where("year is not null and school is not null")
    long = teams.groupBy("year", "school").agg(*map(known, metrics)).unpivot(["year", "school"], metrics, "metric", "value")
    order = Window.partitionBy("year", "metric").orderBy("value")
    return long.where("value is not null").withColumn("percentile", F.percent_rank().over(order))


def holdout_feature_drift(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Warn when the season to be scored looks unlike the history, feature by feature.

    The drift is the largest distance between the cumulative shares of both sides
    (the two-sample Kolmogorov-Smirnov statistic). Equal values are counted before
    they are sorted. A side without rows has no mean, and there is no drift then.
    """
    run = ModelingRun(spark, root, as_of_year)
    rows = D.model_rows(run.table, run.names).where(F.col("year") < as_of_year)
    values = rows.select((F.col("year") == as_of_year - 1).alias("held"), F.posexplode(D.FEATURES).alias("position", "value"))
    counts = values.groupBy("position", "value").agg(F.count_if(~F.col("held")).alias("past"), F.count_if("held").alias("held"))
    each = Window.partitionBy("position")
    upto = each.orderBy("value")
    share = lambda side: ratio(F.sum(side).over(upto), F.sum(side).over(each))
    found = counts.withColumn("distance", F.abs(share("past") - share("held"))).groupBy("position").agg(
        *(ratio(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(name) for side, name in (("past", "history_mean"), ("held", "holdout_mean"))),
        F.max("distance").alias("drift"))
    names = spark.createDataFrame(list(enumerate(run.names)), "position int, feature string")
    return names.join(found, "position", "left").select("feature", "history_mean", "holdout_mean", "drift")
