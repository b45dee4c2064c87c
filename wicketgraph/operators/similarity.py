"""Batters who dominate most nearly the same bowlers.

Comparing all batters who dominate a common bowler would be a huge join for a bowler whom nearly everyone
dominates. The search therefore starts with a high similarity: two sets as alike as that share one of
their few rarest bowlers. A batter who has enough partners is done, as nobody left can be closer; the
others look again, further down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Similarities down to which partners are looked for, one after the other; at last any common bowler counts.
LEVELS = (0.5, 0.25, 0.1, 0.0)


def dominated_bowlers(edges: DataFrame, min_dominance: float = 0.5) -> DataFrame:
    """For each batter, the bowlers dominated, those whom fewest others dominate first: (batter, bowlers)."""
    pairs = edges.filter((F.col("dominance_score") > min_dominance) & F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    fame = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("fame"))
    ranked = pairs.join(fame, "dst").groupBy(F.col("src").alias("batter")).agg(F.array_sort(F.collect_list(F.struct("fame", "dst"))).alias("b"))
    return ranked.select("batter", F.col("b.dst").alias("bowlers"))


def _rarest(level: float) -> Column:
    """Bowlers of whom a set at least ``level`` alike must share one: all but as many as it may lack, and one more."""
    needed = F.greatest(F.ceil(F.size("bowlers") * F.lit(level) - 1e-9), F.lit(1)).cast("int")
    return F.slice("bowlers", 1, F.size("bowlers") - needed + 1)


def most_similar(sets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` others most similar to each batter: (batter, other, rank, shared_bowlers, similarity).

    ``sets`` has one row per batter with ``bowlers``, without repeats and in one order of rarity for all. Similarity is the number of
    common bowlers divided by that of bowlers whom either dominates. Equal ones are ordered by name. Batters
    without a common bowler are no partners, so there may be fewer than ``k``.
    """
    sets = sets.checkpoint()
    searching, found = sets, []
    for level in LEVELS:
        near = searching.select("batter", F.explode(_rarest(level)).alias("bowler")).join(
            sets.select(F.col("batter").alias("other"), F.explode(_rarest(level)).alias("bowler")), "bowler").filter(
            "batter != other").select("batter", "other").distinct()
        shared = F.size(F.array_intersect("bowlers", "theirs"))
        compared = near.join(sets, "batter").join(sets.select(F.col("batter").alias("other"), F.col("bowlers").alias("theirs")), "other").select(
            "batter", "other", shared.cast("long").alias("shared_bowlers"),
            (shared / (F.size("bowlers") + F.size("theirs") - shared)).alias("similarity")).filter(F.col("similarity") >= level)
        order = Window.partitionBy("batter").orderBy(F.desc("similarity"), "other")
        best = compared.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= k).checkpoint()
        done = best.filter(F.col("rank") == k).select("batter") if level else best.select("batter").distinct()
        found.append(best.join(done, "batter", "left_semi"))
        searching = searching.join(done, "batter", "left_anti").checkpoint()
    return reduce(DataFrame.union, found).select("batter", "other", "rank", "shared_bowlers", "similarity")
