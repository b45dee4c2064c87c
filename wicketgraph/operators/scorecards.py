"""Scorecards, partnerships and innings phases from detailed deliveries.

Detailed deliveries (``operators.ingest.extract_detailed_deliveries``) name
their innings, their place in the file and the non-striker, which the flat
delivery table does not keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketgraph.operators import matchups as M

#: First and last over of each phase, counted from 0, by match type.
PHASE_OVERS = {
    "T20": {"powerplay": (0, 5), "middle": (6, 14), "death": (15, 19)},
    "ODI": {"powerplay": (0, 9), "middle": (10, 39), "death": (40, 49)},
}
#: Ways of leaving the field that do not cost the team a wicket.
NOT_OUT_KINDS = ["retired hurt", "retired not out"]


def _legal() -> Column:
    return ~F.col("is_wide") & ~F.col("is_noball")


def innings_phase() -> Column:
    """Phase of a delivery by match type and over; NULL for other match types and overs."""
    return F.coalesce(*(
        F.when((F.col("match_type") == kind) & F.col("over").between(*overs), F.lit(phase))
        for kind, phases in PHASE_OVERS.items() for phase, overs in phases.items()))


def phase_matchup_edges(balls: DataFrame, min_balls: int = M.MIN_BALLS) -> DataFrame:
    """Matchup edges within each phase, for pairs that share ``min_balls`` legal balls in it."""
    phased = M.legal_deliveries(balls).withColumn("phase", innings_phase()).filter("phase is not null")
    return M.matchup_edges(M.pair_totals(phased, ["phase"]), min_balls, keys=["phase"])


def partnerships(balls: DataFrame) -> DataFrame:
    """Per unordered pair of batting partners: innings together, runs added (extras included) and legal balls."""
    ends = F.col("batter"), F.col("non_striker")
    together = balls.filter(ends[0] != ends[1]).groupBy(
        F.least(*ends).alias("player_a"), F.greatest(*ends).alias("player_b"), "source", "innings").agg(
        F.sum("runs_total").alias("runs"), F.count_if(_legal()).alias("balls"))
    return together.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("innings"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.sum("balls").alias("balls"))


def batting_cards(balls: DataFrame) -> DataFrame:
    """Per innings and batter: runs, balls that were not wides, fours, sixes and the last way they got out.

    A batter run out without facing a ball has a row too.
    """
    nothing = F.lit(None).cast("bigint")
    faced = F.struct(F.col("batter"), F.lit(True).alias("faced"), F.col("runs_batter").alias("scored"),
                     nothing.alias("out_at"), F.lit(None).cast("string").alias("kind"))
    out = F.struct(F.col("player_out").alias("batter"), F.lit(False).alias("faced"), nothing.alias("scored"),
                   F.col("ball").cast("bigint").alias("out_at"), F.col("wicket_type").alias("kind"))
    sides = balls.select("source", "innings", "match_id", "batting_team", "is_wide", F.inline(F.array(faced, out)))
    return sides.filter("faced or batter is not null").groupBy(
        "source", "innings", "match_id", "batting_team", "batter").agg(
        F.coalesce(F.sum("scored"), F.lit(0)).alias("runs"),
        F.count_if(F.col("faced") & ~F.col("is_wide")).alias("balls"),
        F.count_if(F.col("scored") == 4).alias("fours"), F.count_if(F.col("scored") == 6).alias("sixes"),
        F.max(F.when(~F.col("faced"), F.struct("out_at", "kind")))["kind"].alias("how_out"))


def bowling_figures(balls: DataFrame) -> DataFrame:
    """Per innings and bowler: legal balls, runs charged (wides and no-balls included) and wickets credited."""
    charged = F.coalesce("runs_batter", F.lit(0)) + F.when(_legal(), F.lit(0)).otherwise(F.coalesce("runs_extras", F.lit(0)))
    return balls.groupBy("source", "innings", "match_id", "bowler").agg(
        F.count_if(_legal()).alias("balls"), F.sum(charged).alias("runs"),
        F.count_if(F.col("is_wicket") & F.col("wicket_type").isin(M.BOWLER_WICKET_KINDS)).alias("wickets"))


def innings_totals(balls: DataFrame) -> DataFrame:
    """Per innings: runs, extras included, and deliveries on which a wicket fell."""
    fell = F.col("is_wicket") & ~F.coalesce(F.col("wicket_type").isin(NOT_OUT_KINDS), F.lit(False))
    return balls.groupBy("source", "innings", "match_id", "batting_team").agg(
        F.coalesce(F.sum("runs_total"), F.lit(0)).alias("runs"), F.count_if(fell).alias("wickets"))
