"""Runs a ball of every player against an average opponent.

Each legal ball's runs are taken as the overall mean plus a number for its
batter plus one for its bowler. The numbers make the squared misses smallest,
with a penalty on their size that draws players with few balls to the mean.

Given the bowlers' numbers, a batter's number follows directly. That leaves one
linear equation per bowler, solved by conjugate gradients: a round is two joins
of the pair table with the current values and two sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketgraph.operators.matchups import legal_deliveries

PENALTY = 100.0
#: Largest error of a player's runs a ball, as a share of the overall mean.
TOLERANCE = 1e-5


def pair_runs(deliveries: DataFrame) -> DataFrame:
    """Balls and runs of every (batter, bowler) over legal deliveries where both and the runs are known."""
    known = legal_deliveries(deliveries).dropna(subset=["batter", "bowler", "runs_batter"])
    return known.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs"))


def _side(pairs: DataFrame, role: str, mean: float, penalty: float) -> DataFrame:
    """Per player of a role: balls, runs, runs above the mean, and ``weight``, the balls with the penalty."""
    return pairs.groupBy(role).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).select(
        role, "balls", "runs", (F.col("runs") - F.lit(mean) * F.col("balls")).alias("above"),
        (F.col("balls") + F.lit(penalty)).alias("weight"))


def _matched(left: DataFrame, right: DataFrame, role: str) -> DataFrame:
    """Join on a player; never through the driver, to which every round would send all players again."""
    return left.join(right.hint("shuffle_hash"), role)


def _met(pairs: DataFrame, values: DataFrame, role: str, other: str) -> DataFrame:
    """Per player of ``role``, the sum of the opponents' ``value`` over all balls against them."""
    return _matched(pairs, values, other).groupBy(role).agg(F.sum(F.col("balls") * F.col("value")).alias("met"))


def adjusted_ratings(pairs: DataFrame, work_dir: str, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Per player and role: balls, runs a ball, and runs a ball against an average opponent.

    ``pairs`` is from :func:`pair_runs` and is read in every round, so pass a written table. Rounds are
    written under ``work_dir``. The rounds end once no player's error can exceed ``tolerance`` times the
    mean: every equation's matrix is at least ``penalty`` times the identity, which bounds the error by
    the remaining residual. No pairs give no rows.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    spark = pairs.sparkSession
    totals = pairs.agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls")).first()
    mean = totals["runs"] / totals["balls"] if totals["balls"] else 0.0

    for role in ("batter", "bowler"):
        _side(pairs, role, mean, penalty).write.parquet(f"{work_dir}/{role}")
    batters, bowlers = (spark.read.parquet(f"{work_dir}/{role}") for role in ("batter", "bowler"))

    def through_batters(values: DataFrame) -> DataFrame:
        return _met(pairs, values, "bowler", "batter")

    direct = through_batters(batters.select("batter", (F.col("above") / F.col("weight")).alias("value")))
    residual = F.col("above") - F.col("met")
    state = _matched(bowlers, direct, "bowler").select(
        "bowler", "weight", F.lit(0.0).alias("solution"), residual.alias("residual"),
        (residual / F.col("weight")).alias("direction"))
    allowed = (tolerance * mean * penalty) ** 2
    rounds = 0
    while True:
        state.write.parquet(f"{work_dir}/round-{rounds}")
        state = spark.read.parquet(f"{work_dir}/round-{rounds}")
        left = state.agg(F.sum(F.col("residual") * F.col("residual")).alias("squares"),
                         F.sum(F.col("residual") * F.col("residual") / F.col("weight")).alias("scaled")).first()
        if not left["squares"] or left["squares"] <= allowed:
            break
        rounds += 1
        met = _met(pairs, state.select("bowler", F.col("direction").alias("value")), "batter", "bowler")
        back = through_batters(_matched(met, batters, "batter").select("batter", (F.col("met") / F.col("weight")).alias("value")))
        _matched(state, back, "bowler").select(
            *state.columns, (F.col("weight") * F.col("direction") - F.col("met")).alias("image")).write.parquet(
            f"{work_dir}/image-{rounds}")
        image = spark.read.parquet(f"{work_dir}/image-{rounds}")
        step = left["scaled"] / image.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = image.select(
            "bowler", "weight", (F.col("solution") + F.lit(step) * F.col("direction")).alias("solution"),
            (F.col("residual") - F.lit(step) * F.col("image")).alias("residual"), "direction")
        scaled = moved.agg(F.sum(F.col("residual") * F.col("residual") / F.col("weight"))).first()[0]
        state = moved.withColumn("direction", F.col("residual") / F.col("weight")
                                 + F.lit(scaled / left["scaled"]) * F.col("direction"))

    solved = state.select("bowler", F.col("solution").alias("value"))
    batter_numbers = _matched(batters, _met(pairs, solved, "batter", "bowler"), "batter").withColumn(
        "value", (F.col("above") - F.col("met")) / F.col("weight"))

    def rated(players: DataFrame, role: str) -> DataFrame:
        return players.select(
            F.col(role).alias("id"), F.lit(role).alias("type"), "balls",
            (F.col("runs") / F.col("balls")).alias("runs_per_ball"), (F.lit(mean) + F.col("value")).alias("adjusted_runs_per_ball"))

    return rated(batter_numbers, "batter").union(rated(_matched(bowlers, solved, "bowler"), "bowler"))
