"""What a delivery is worth, by the runs an innings is expected to add from each position.

A position is the kind of match, the over and the wickets that have fallen. A
delivery's value is its runs plus the change in the runs still expected, so a
wicket costs what it costs an average innings at that point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["match_type", "over", "wickets"]


def innings_positions(balls: DataFrame) -> DataFrame:
    """First-innings deliveries with their position, the next one's, and the runs from them to the innings' end.

    ``balls`` are detailed deliveries with the ``doc_id`` of their file. ``next`` is null for the last delivery.
    """
    file = Window.partitionBy("doc_id")
    in_order = file.orderBy("ball")
    runs = F.coalesce("runs_total", F.lit(0))
    fallen = F.sum(F.col("is_wicket").cast("int")).over(in_order) - F.col("is_wicket").cast("int")
    placed = balls.filter("innings = 1").select(
        "doc_id", "ball", "match_type", "over", fallen.alias("wickets"), "batter", "bowler",
        F.coalesce("runs_batter", F.lit(0)).alias("runs_batter"), runs.alias("runs_total"),
        (F.sum(runs).over(file) - F.sum(runs).over(in_order) + runs).alias("runs_to_come"))
    return placed.withColumn("next", F.lead(F.struct(*POSITION)).over(in_order)).drop("doc_id", "ball")


def expected_runs(positions: DataFrame) -> DataFrame:
    """Mean runs from a delivery in each position to the end of its innings, and the deliveries behind it."""
    return positions.groupBy(*POSITION).agg(F.avg("runs_to_come").alias("expected_runs"), F.count(F.lit(1)).alias("balls"))


def pair_values(positions: DataFrame, expected: DataFrame) -> DataFrame:
    """Per (batter, bowler): balls, runs off the bat and summed value.

    How often a pair left each position and reached the next is counted before the expected runs are
    joined, so no delivery is joined.
    """
    left = F.struct(F.struct(*POSITION).alias("at"), F.lit(-1).alias("visits"), F.lit(1).alias("balls"),
                    F.col("runs_batter").alias("runs"), F.col("runs_total").alias("total"))
    nothing = F.lit(0)
    reached = F.struct(F.col("next").alias("at"), F.lit(1).alias("visits"), nothing.alias("balls"),
                       nothing.cast("bigint").alias("runs"), nothing.cast("bigint").alias("total"))
    moves = F.when(F.col("next").isNull(), F.array(left)).otherwise(F.array(left, reached))
    visits = positions.select("batter", "bowler", F.inline(moves)).groupBy("batter", "bowler", "at").agg(
        *(F.sum(c).alias(c) for c in ("visits", "balls", "runs", "total")))
    same: Column = reduce(Column.__and__, (visits["at"][c].eqNullSafe(expected[c]) for c in POSITION))
    valued = visits.join(expected.select(*POSITION, "expected_runs"), same)
    return valued.groupBy("batter", "bowler").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs"),
        F.sum(F.col("total") + F.col("visits") * F.col("expected_runs")).alias("run_value"))


def player_values(pairs: DataFrame, role: str) -> DataFrame:
    """Balls, runs off the bat and summed value per ``batter`` or ``bowler``; a null name is a group of its own."""
    return pairs.groupBy(role).agg(*(F.sum(c).alias(c) for c in ("balls", "runs", "run_value")))
