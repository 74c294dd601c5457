"""Next season's win ratio, forecast from the finished season.

A training pair is a team-season with the same school's next one: 45 inputs
(the win ratio and the 44 features) and the next win ratio. Only pairs whose
later season is over by then take part, so a forecast never sees its future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import config
from ..learning import data as D
from ..learning.linear import ElasticNet
from ..sources.sinks import store
from .modeling import ModelingRun
from .tuning import Moments, season_moments


def season_inputs(rows: DataFrame) -> DataFrame:
    """Model rows with their own win ratio as the first input."""
    return rows.select("year", "school", "conference", F.col(D.LABEL).alias("prior_win_ratio"),
                       F.concat(F.array(D.LABEL), F.col(D.FEATURES)).alias(D.FEATURES))


def with_next_season(inputs: DataFrame, rows: DataFrame) -> DataFrame:
    """Inputs joined with the same school's win ratio one year later."""
    later = rows.select((F.col("year") - 1).alias("year"), "school", D.LABEL)
    return inputs.join(later, ["year", "school"])


def forecast_season(inputs: DataFrame, pairs: DataFrame, season: int) -> DataFrame:
    """Forecasts for one season from the inputs of the season before."""
    train = pairs.where(F.col("year") < season - 1)
    names = (D.LABEL, *config.EXTENDED_FEATURES)
    scaler = D.fit_scaler(train, names)
    model = ElasticNet(alpha=0.1, l1_ratio=0.5).fit(scaler.apply(train), len(names))
    scored = model.predict(scaler.apply(inputs.where(F.col("year") == season - 1)), out="forecast")
    return scored.select(F.lit(season).cast("bigint").alias("season"), "school", "conference", "prior_win_ratio", "forecast")


def next_season_win_forecast(spark: SparkSession, root: str, as_of_year: int = config.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Forecast and store every team's win ratio for the as-of season from the season before."""
    run = ModelingRun(spark, root, as_of_year)
    try:
        inputs = season_inputs(run.rows)
        return store(spark, forecast_season(inputs, with_next_season(inputs, run.rows), as_of_year), "win_ratio_forecast")
    finally:
        run.close()


def forecast_backtest_by_season(spark: SparkSession, root: str, last_season: int = config.DEFAULT_AS_OF_YEAR - 1) -> DataFrame:
    """Error of each past season's forecast, against repeating the previous win ratio.

    A season's fit needs only the sums of products of the pairs before it, so one
    pass serves all seasons. The pairs of its own year are what it is judged on.
    """
    run = ModelingRun(spark, root)
    try:
        pairs = with_next_season(season_inputs(run.rows), run.rows).where(F.col("year") < last_season).persist()
        years = sorted(r["year"] for r in pairs.select("year").distinct().collect())
        names = (D.LABEL, *config.EXTENDED_FEATURES)
        # The first season sets the units, so that later ones never change a fit.
        scaled = D.fit_scaler(pairs.where(F.col("year") == years[0]), names).apply(pairs) if years else pairs
        past = season_moments(scaled, len(names), years).cumsum(axis=0) if len(years) > 1 else []
        fits = [(year, Moments(table).fit(0.1, 0.5).tolist()) for year, table in zip(years[1:], past)]
        judged = scaled.join(F.broadcast(spark.createDataFrame(fits, "year bigint, weights array<double>")), "year") if fits else \
            pairs.limit(0).withColumns({D.SCALED: F.col(D.FEATURES), "weights": F.col(D.FEATURES)})
        products = F.zip_with(F.concat(F.array(F.lit(1.0)), D.SCALED), "weights", lambda z, w: z * w)
        error = lambda forecast: F.avg(F.pow(forecast - F.col(D.LABEL), 2))
        sums = judged.groupBy((F.col("year") + 1).alias("season")).agg(
            F.count(F.lit(1)).alias("pairs"), error(F.aggregate(products, F.lit(0.0), lambda a, b: a + b)).alias("mse"),
            error(F.col("prior_win_ratio")).alias("naive_mse"), F.var_pop(D.LABEL).alias("spread"))
        r2 = (F.when(F.col("pairs") < 2, None).when(F.col("spread") > 0, 1 - F.try_divide("mse", "spread"))
              .otherwise((F.col("mse") == 0).cast("double")))
        out = store(spark, sums.select("season", "pairs", "mse", "naive_mse", r2.alias("r2")), "forecast_backtest")
        pairs.unpersist()
        return out
    finally:
        run.close()
