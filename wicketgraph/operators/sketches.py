"""Approximate counts and quantiles with bounded-memory sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) merge partial sketches map-side, so a hot
bowler or season costs one small sketch per task rather than a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch: 1%, so a 5% bound holds
# with a wide margin.
DISTINCT_RSD = 0.01
# Slots of the growing sketch, as a power of two: a relative standard error below 1%.
REACH_LOG_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_distinct_players(legal: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per stored season, an estimate of distinct non-null names batting or bowling."""
    names = legal.select("season", F.explode(F.array("batter", "bowler")).alias("name"))
    return names.groupBy("season").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("est_players"))


def approx_bowler_reach(legal: DataFrame, log_size: int = REACH_LOG_SIZE) -> DataFrame:
    """Per non-null bowler, an estimate of the distinct batters bowled to.

    Most bowlers meet few batters, so this takes a sketch that starts as a short list and grows as needed.
    """
    return legal.filter(F.col("bowler").isNotNull()).groupBy(F.col("bowler").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("batter", log_size)).cast("double").alias("est_batters"))


def approx_strike_rate_quantiles(edges: DataFrame, quantiles: list[float] | None = None,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of edge strike rates; no rows when no edge has one."""
    qs = list(quantiles or QUANTILES)
    est = edges.agg(F.percentile_approx("strike_rate", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value"
    ).filter(F.col("value").isNotNull())
