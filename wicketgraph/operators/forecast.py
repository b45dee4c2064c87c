"""Forecast of runs a ball for each batter against each bowler.

A batter's and a bowler's average are each drawn towards the overall mean, the
more the fewer balls stand behind them, and their distances from the mean add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketgraph.operators.matchups import legal_deliveries

#: Balls of average scoring that a player is taken to have besides their own, at most.
MOST_PRIOR_BALLS = 10_000


def usable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Legal deliveries with known date, batter, bowler and runs."""
    return legal_deliveries(deliveries).filter("match_date != 'unknown'").dropna(
        subset=["match_date", "batter", "bowler", "runs_batter"])


def fit_run_rates(balls: DataFrame, most_prior_balls: int = MOST_PRIOR_BALLS) -> DataFrame:
    """The model: per role and name, ``effect`` (runs a ball above or below the mean), and one row of role ``mean``.

    How far averages are drawn to the mean is learned for each role: the less players differ beyond
    what chance explains, the more.
    """
    roles = [F.struct(F.lit(role).alias("role"), F.col(role).alias("name")) for role in ("batter", "bowler")]
    totals = balls.select("runs_batter", F.inline(F.array(*roles))).groupBy("role", "name").agg(
        F.sum("runs_batter").alias("runs"), F.count(F.lit(1)).cast("double").alias("n"))
    overall = balls.agg(F.avg("runs_batter").alias("mean"), F.var_pop("runs_batter").alias("chance")).filter("mean is not null")
    players = totals.crossJoin(F.broadcast(overall)).withColumn("above", F.col("runs") - F.col("mean") * F.col("n"))
    sums = players.groupBy("role").agg(
        F.sum(F.col("above") * F.col("above") / F.col("n")).alias("between"), F.count(F.lit(1)).alias("players"),
        F.sum("n").alias("balls"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.first("chance").alias("chance"))
    differ = F.try_divide(F.col("between") - (F.col("players") - 1) * F.col("chance"),
                          F.col("balls") - F.col("squares") / F.col("balls"))
    prior = F.when(differ * most_prior_balls > F.col("chance"), F.try_divide("chance", differ)).otherwise(most_prior_balls)
    learned = players.join(F.broadcast(sums.select("role", prior.alias("prior"))), "role").select(
        "role", "name", (F.col("above") / (F.col("n") + F.col("prior"))).alias("effect"))
    return learned.union(overall.select(F.lit("mean"), F.lit(None).cast("string"), "mean"))


def _mean(model: DataFrame) -> DataFrame:
    return F.broadcast(model.filter("role = 'mean'").select(F.col("effect").alias("mean")))


def forecast(model: DataFrame, later: DataFrame) -> DataFrame:
    """Balls and runs of each pair in ``later`` with ``expected_runs_per_ball``; a player not seen before counts as average.

    A model learned from nothing forecasts nothing: the result is empty.
    """
    met = later.groupBy(F.col("batter").alias("src"), F.col("bowler").alias("dst")).agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs"))
    for role, end in (("batter", "src"), ("bowler", "dst")):
        effects = model.filter(F.col("role") == role).select(F.col("name").alias(end), F.col("effect").alias(role))
        met = met.join(effects, end, "left")
    expected = F.col("mean") + F.coalesce("batter", F.lit(0.0)) + F.coalesce("bowler", F.lit(0.0))
    return met.crossJoin(_mean(model)).select(
        "src", "dst", "balls", "runs", F.greatest(expected, F.lit(0.0)).alias("expected_runs_per_ball"))


def forecast_error(model: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row: squared error a ball of the forecasts, and of the plain mean in their place."""
    def error(expected: str):
        miss = F.col("runs") / F.col("balls") - F.col(expected)
        return F.sum(F.col("balls") * miss * miss) / F.sum("balls")

    return forecasts.crossJoin(_mean(model)).agg(
        error("expected_runs_per_ball").alias("forecast_error"), error("mean").alias("mean_error"))
