"""Batter-versus-bowler matchups over legal deliveries.

The deliveries are shuffled once, into :func:`pair_totals`: one row per
(batter, bowler) with additive measures only. Matchup statistics, edges,
careers, vertices, degrees and graph totals all roll up from that table, so
no other operator goes back to the delivery rows. A null name is a group of
its own, and names match exactly (case, white space and accents count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketgraph.functions.scores import DISMISSAL_PENALTY, dominance_score, strike_rate

# Balls a pair must share to become a graph edge.
MIN_BALLS = 12
# Career wickets that make a bowler a quality bowler.
MIN_WICKETS = 50
# Dominance a batter must exceed against a quality bowler.
MIN_DOMINANCE = 0.5
# The bowler the single-matchup queries look at by default.
DEFAULT_BOWLER = "Q Marrabeck-Tolvane"
# Kinds of dismissal credited to the bowler (run-outs, retirements and
# obstruction are not).
BOWLER_WICKET_KINDS = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]

STAT_COLUMNS = [
    "src", "dst", "runs_scored", "balls_faced", "dismissals", "avg_runs_per_ball",
    "dot_balls", "fours", "sixes",
]
EDGE_COLUMNS = STAT_COLUMNS + ["dominance_score", "strike_rate"]
QUALITY_COLUMNS = [
    "src", "dst", "runs_scored", "balls_faced", "dismissals", "dominance_score",
    "strike_rate", "wickets_taken",
]


def legal_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows that are neither a wide nor a no-ball; a null flag drops the row."""
    return deliveries.filter(~F.col("is_wide") & ~F.col("is_noball"))


def _own_dismissal():
    return F.col("is_wicket") & (F.col("player_out") == F.col("batter"))


def pair_totals(legal: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive measures per (batter, bowler), optionally within extra ``keys``.

    ``runs_counted`` (balls with known runs) gives the mean; ``wicket_balls``
    (balls with any wicket) gives bowler wickets. Aggregation is partial
    map-side, so a bowler who bowls a large share of all balls costs no more
    than any other.
    """
    keys = list(keys or [])
    return legal.groupBy(*keys, F.col("batter").alias("src"), F.col("bowler").alias("dst")).agg(
        F.sum("runs_batter").alias("runs_scored"),
        F.count("runs_batter").alias("runs_counted"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if(_own_dismissal()).alias("dismissals"),
        F.count_if(F.col("is_wicket")).alias("wicket_balls"),
        F.count_if(F.col("runs_batter") == 0).alias("dot_balls"),
        F.count_if(F.col("runs_batter") == 4).alias("fours"),
        F.count_if(F.col("runs_batter") == 6).alias("sixes"),
    )


def matchup_stats(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per pair (within extra ``keys``): runs, balls, dismissals, mean runs per ball, dots, fours and sixes."""
    mean = F.when(F.col("runs_counted") > 0,
                  F.col("runs_scored").cast("double") / F.col("runs_counted").cast("double"))
    return pairs.select(
        *(keys or []), "src", "dst", "runs_scored", "balls_faced", "dismissals",
        mean.alias("avg_runs_per_ball"), "dot_balls", "fours", "sixes",
    )


def with_scores(df: DataFrame, penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    runs, balls, outs = F.col("runs_scored"), F.col("balls_faced"), F.col("dismissals")
    return df.withColumn("dominance_score", dominance_score(runs, balls, outs, penalty)).withColumn(
        "strike_rate", strike_rate(runs, balls))


def qualified_matchups(pairs: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Pairs that shared at least ``min_balls`` legal balls (a HAVING on the pair aggregate)."""
    return pairs.filter(F.col("balls_faced") >= min_balls)


def matchup_edges(pairs: DataFrame, min_balls: int = MIN_BALLS,
                  penalty: float = DISMISSAL_PENALTY, keys: list[str] | None = None) -> DataFrame:
    """Graph edges batter → bowler (within extra ``keys``): pairs with at least ``min_balls`` legal balls, with scores."""
    edges = matchup_stats(qualified_matchups(pairs, min_balls), keys)
    return with_scores(edges, penalty).select(*(keys or []), *EDGE_COLUMNS)


def batter_career_stats(pairs: DataFrame) -> DataFrame:
    """Career batting totals per batter over all legal balls (not only edges)."""
    return pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("runs_scored").alias("career_runs"),
        F.sum("balls_faced").alias("career_balls"),
        F.sum("dismissals").alias("career_dismissals"),
    )


def bowler_career_stats(pairs: DataFrame) -> DataFrame:
    """Career bowling totals per bowler; every wicket ball counts, run-outs included."""
    return pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("runs_scored").alias("runs_conceded"),
        F.sum("balls_faced").alias("balls_bowled"),
        F.sum("wicket_balls").alias("wickets_taken"),
    )


def batter_careers(legal: DataFrame) -> DataFrame:
    """What :func:`batter_career_stats` gives, straight from deliveries in one shuffle."""
    return legal.groupBy(F.col("batter").alias("id")).agg(
        F.sum("runs_batter").alias("career_runs"), F.count(F.lit(1)).alias("career_balls"),
        F.count_if(_own_dismissal()).alias("career_dismissals"))


def bowler_careers(legal: DataFrame) -> DataFrame:
    """What :func:`bowler_career_stats` gives, straight from deliveries in one shuffle."""
    return legal.groupBy(F.col("bowler").alias("id")).agg(
        F.sum("runs_batter").alias("runs_conceded"), F.count(F.lit(1)).alias("balls_bowled"),
        F.count_if("is_wicket").alias("wickets_taken"))


def matchup_bowler_wickets(pairs: DataFrame, min_balls: int = MIN_BALLS,
                           penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    """Every edge with its bowler's career wickets, from the pair table alone.

    A bowler's career wickets are the sum of ``wicket_balls`` over all of the
    bowler's pairs (not only edges), taken with a window partitioned by
    bowler. This equals joining the edges with the bowler careers, but the
    deliveries are scanned and shuffled once: the window's shuffle moves pair
    rows, bounded by the distinct (batter, bowler) combinations, and a bowler
    with a huge share of balls still has at most one pair per batter. A null
    bowler matches no career and is dropped.
    """
    by_bowler = Window.partitionBy("dst")
    scored = pairs.filter(F.col("dst").isNotNull()).withColumn(
        "wickets_taken", F.sum("wicket_balls").over(by_bowler))
    edges = qualified_matchups(scored, min_balls)
    mean = F.when(F.col("runs_counted") > 0,
                  F.col("runs_scored").cast("double") / F.col("runs_counted").cast("double"))
    edges = with_scores(edges.withColumn("avg_runs_per_ball", mean), penalty)
    return edges.select(*EDGE_COLUMNS, "wickets_taken")


def quality_matchups(pairs: DataFrame, min_wickets: int = MIN_WICKETS, min_dominance: float = MIN_DOMINANCE,
                     min_balls: int = MIN_BALLS, penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    """Edges against bowlers with ``min_wickets`` or more where dominance exceeds ``min_dominance``."""
    return matchup_bowler_wickets(pairs, min_balls, penalty).filter(
        (F.col("wickets_taken") >= min_wickets) & (F.col("dominance_score") > F.lit(float(min_dominance)))
    ).select(*QUALITY_COLUMNS)


def by_dominance(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("dominance_score").desc_nulls_last(), F.col("src").asc_nulls_last(),
                      F.col("dst").asc_nulls_last())


def asymmetric_matchups(quality: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` quality matchups with the highest dominance (a top-k, planned as one sort-limit)."""
    return by_dominance(quality).limit(k)


def matchup_record_before_match(legal: DataFrame, penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    """Per day and pair: that day's balls, runs and dismissals, and the same over all earlier days.

    Days without a known date are left out; dates order as text. Matches on
    one day see nothing of each other. The running totals go over one row per
    day, not over deliveries.
    """
    dated = legal.filter(F.col("match_date").isNotNull() & (F.col("match_date") != "unknown"))
    days = dated.groupBy("match_date", F.col("batter").alias("src"), F.col("bowler").alias("dst")).agg(
        F.count(F.lit(1)).alias("balls_faced"),
        F.coalesce(F.sum("runs_batter"), F.lit(0)).cast("bigint").alias("runs_scored"),
        F.count_if(_own_dismissal()).alias("dismissals"),
    )
    earlier = Window.partitionBy("src", "dst").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = {"prior_balls": "balls_faced", "prior_runs": "runs_scored", "prior_dismissals": "dismissals"}
    found = days.select("*", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for name, c in totals.items()))
    return found.withColumn("prior_dominance", F.when(F.col("prior_balls") > 0, dominance_score(
        F.col("prior_runs"), F.col("prior_balls"), F.col("prior_dismissals"), penalty)))


def head_to_head(legal: DataFrame, batter: str | None = None, bowler: str = DEFAULT_BOWLER,
                 penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    """One batter against one bowler over all their legal balls, with no ball threshold.

    Without ``batter``, the batter who faced ``bowler`` most is taken (ties to
    the smallest name), chosen inside the plan by a one-row top-k.
    """
    balls = legal.filter(F.col("bowler") == F.lit(bowler))
    if batter is not None:
        balls = balls.filter(F.col("batter") == F.lit(batter))
    pairs = pair_totals(balls)
    if batter is None:
        pairs = pairs.filter(F.col("src").isNotNull()).orderBy(
            F.col("balls_faced").desc(), F.col("src").asc()).limit(1)
    return with_scores(matchup_stats(pairs), penalty).select(*EDGE_COLUMNS)


def season_matchup_edges(legal: DataFrame, min_balls: int = MIN_BALLS,
                         penalty: float = DISMISSAL_PENALTY) -> DataFrame:
    """Edges computed within each stored season; pairs qualify on one season's balls."""
    pairs = pair_totals(legal, ["season"]).filter(F.col("balls_faced") >= min_balls)
    return with_scores(pairs, penalty).select(
        "season", "src", "dst", "runs_scored", "balls_faced", "dismissals",
        "dominance_score", "strike_rate")


def season_batter_stats(legal: DataFrame) -> DataFrame:
    """Batting totals per (season, batter) with strike rate."""
    totals = legal.groupBy("season", "batter").agg(
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(_own_dismissal()).alias("dismissals"),
    )
    return totals.withColumn("strike_rate", strike_rate(F.col("runs"), F.col("balls")))


def bowler_economy(deliveries: DataFrame) -> DataFrame:
    """Per (season, bowler): legal balls, runs charged to the bowler, bowler's wickets and economy.

    A bowler is charged the batter's runs on every ball plus the extras of
    wides and no-balls (byes and leg byes on legal balls are not the bowler's).
    Economy is runs charged per six legal balls, NULL without a legal ball.
    """
    illegal = F.col("is_wide") | F.col("is_noball")
    charged = F.coalesce(F.col("runs_batter"), F.lit(0)) + F.when(illegal, F.coalesce(F.col("runs_extras"), F.lit(0))).otherwise(F.lit(0))
    totals = deliveries.groupBy("season", F.col("bowler")).agg(
        F.count_if(~F.col("is_wide") & ~F.col("is_noball")).alias("legal_balls"),
        F.sum(charged).cast("bigint").alias("runs_conceded"),
        F.count_if(F.col("is_wicket") & F.col("wicket_type").isin(*BOWLER_WICKET_KINDS)).alias("bowler_wickets"),
    )
    economy = F.when(F.col("legal_balls") > 0,
                     F.col("runs_conceded").cast("double") * F.lit(6.0) / F.col("legal_balls").cast("double"))
    return totals.withColumn("economy", economy)


def venue_batting_stats(legal: DataFrame) -> DataFrame:
    """Per (venue, batter) over legal balls: runs, balls, dismissals and strike rate."""
    totals = legal.groupBy("venue", "batter").agg(
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(_own_dismissal()).alias("dismissals"),
    )
    return totals.withColumn("strike_rate", strike_rate(F.col("runs"), F.col("balls")))


# Reference SQL (DuckDB) over a view named ``deliveries``, stating what the
# operators above return.
LEGAL_DELIVERIES_SQL = """
SELECT * FROM deliveries WHERE NOT is_wide AND NOT is_noball
"""

MATCHUP_STATS_SQL = """
SELECT batter AS src, bowler AS dst,
       CAST(SUM(runs_batter) AS BIGINT) AS runs_scored,
       CAST(COUNT(*) AS BIGINT) AS balls_faced,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS dismissals,
       AVG(runs_batter) AS avg_runs_per_ball,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 0) AS BIGINT) AS dot_balls,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 4) AS BIGINT) AS fours,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 6) AS BIGINT) AS sixes
FROM deliveries WHERE NOT is_wide AND NOT is_noball
GROUP BY batter, bowler
"""

MATCHUP_EDGES_SQL = f"""
SELECT *, (CAST(runs_scored AS DOUBLE) / balls_faced) - dismissals * 8.0 AS dominance_score,
       (CAST(runs_scored AS DOUBLE) / balls_faced) * 100 AS strike_rate
FROM ({MATCHUP_STATS_SQL}) s WHERE balls_faced >= 12
"""

BATTER_CAREER_STATS_SQL = """
SELECT batter AS id, CAST(SUM(runs_batter) AS BIGINT) AS career_runs,
       CAST(COUNT(*) AS BIGINT) AS career_balls,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS career_dismissals
FROM deliveries WHERE NOT is_wide AND NOT is_noball GROUP BY batter
"""

BOWLER_CAREER_STATS_SQL = """
SELECT bowler AS id, CAST(SUM(runs_batter) AS BIGINT) AS runs_conceded,
       CAST(COUNT(*) AS BIGINT) AS balls_bowled,
       CAST(COUNT(*) FILTER (WHERE is_wicket) AS BIGINT) AS wickets_taken
FROM deliveries WHERE NOT is_wide AND NOT is_noball GROUP BY bowler
"""

MATCHUP_BOWLER_WICKETS_SQL = f"""
SELECT e.*, b.wickets_taken
FROM ({MATCHUP_EDGES_SQL}) e JOIN ({BOWLER_CAREER_STATS_SQL}) b ON e.dst = b.id
"""

QUALITY_MATCHUPS_SQL = f"""
SELECT src, dst, runs_scored, balls_faced, dismissals, dominance_score, strike_rate, wickets_taken
FROM ({MATCHUP_BOWLER_WICKETS_SQL}) m WHERE wickets_taken >= 50 AND dominance_score > 0.5
"""

ASYMMETRIC_MATCHUPS_SQL = f"""
SELECT * FROM ({QUALITY_MATCHUPS_SQL}) q
ORDER BY dominance_score DESC NULLS LAST, src ASC NULLS LAST, dst ASC NULLS LAST LIMIT 100
"""

TOP_DOMINANCE_SQL = f"""
SELECT * FROM ({MATCHUP_EDGES_SQL}) e
ORDER BY dominance_score DESC NULLS LAST, src ASC NULLS LAST, dst ASC NULLS LAST LIMIT 200
"""

TOP_EDGES_SQL = f"""
SELECT * FROM ({MATCHUP_EDGES_SQL}) e
ORDER BY balls_faced DESC, src ASC NULLS LAST, dst ASC NULLS LAST LIMIT 5000
"""

HEAD_TO_HEAD_SQL = f"""
WITH vs AS (SELECT * FROM deliveries
            WHERE NOT is_wide AND NOT is_noball AND bowler = '{DEFAULT_BOWLER}'),
pick AS (SELECT batter FROM vs WHERE batter IS NOT NULL GROUP BY batter
         ORDER BY COUNT(*) DESC, batter ASC LIMIT 1)
SELECT batter AS src, bowler AS dst,
       CAST(SUM(runs_batter) AS BIGINT) AS runs_scored,
       CAST(COUNT(*) AS BIGINT) AS balls_faced,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS dismissals,
       AVG(runs_batter) AS avg_runs_per_ball,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 0) AS BIGINT) AS dot_balls,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 4) AS BIGINT) AS fours,
       CAST(COUNT(*) FILTER (WHERE runs_batter = 6) AS BIGINT) AS sixes,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*))
         - COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) * 8.0 AS dominance_score,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*)) * 100 AS strike_rate
FROM vs WHERE batter IN (SELECT batter FROM pick) GROUP BY batter, bowler
"""

SEASON_MATCHUP_EDGES_SQL = """
SELECT season, batter AS src, bowler AS dst,
       CAST(SUM(runs_batter) AS BIGINT) AS runs_scored,
       CAST(COUNT(*) AS BIGINT) AS balls_faced,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS dismissals,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*))
         - COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) * 8.0 AS dominance_score,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*)) * 100 AS strike_rate
FROM deliveries WHERE NOT is_wide AND NOT is_noball
GROUP BY season, batter, bowler HAVING COUNT(*) >= 12
"""

SEASON_BATTER_STATS_SQL = """
SELECT season, batter, CAST(SUM(runs_batter) AS BIGINT) AS runs,
       CAST(COUNT(*) AS BIGINT) AS balls,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS dismissals,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*)) * 100 AS strike_rate
FROM deliveries WHERE NOT is_wide AND NOT is_noball GROUP BY season, batter
"""

BOWLER_ECONOMY_SQL = """
SELECT season, bowler,
       CAST(COUNT(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS BIGINT) AS legal_balls,
       CAST(SUM(COALESCE(runs_batter, 0)
                + CASE WHEN is_wide OR is_noball THEN COALESCE(runs_extras, 0) ELSE 0 END) AS BIGINT) AS runs_conceded,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND wicket_type IN
             ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS BIGINT) AS bowler_wickets,
       CASE WHEN COUNT(*) FILTER (WHERE NOT is_wide AND NOT is_noball) > 0
            THEN CAST(SUM(COALESCE(runs_batter, 0)
                          + CASE WHEN is_wide OR is_noball THEN COALESCE(runs_extras, 0) ELSE 0 END) AS DOUBLE) * 6.0
                 / COUNT(*) FILTER (WHERE NOT is_wide AND NOT is_noball) END AS economy
FROM deliveries GROUP BY season, bowler
"""

VENUE_BATTING_STATS_SQL = """
SELECT venue, batter, CAST(SUM(runs_batter) AS BIGINT) AS runs,
       CAST(COUNT(*) AS BIGINT) AS balls,
       CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS dismissals,
       (CAST(SUM(runs_batter) AS DOUBLE) / COUNT(*)) * 100 AS strike_rate
FROM deliveries WHERE NOT is_wide AND NOT is_noball GROUP BY venue, batter
"""

MATCHUP_RECORD_BEFORE_MATCH_SQL = """
WITH days AS (
  SELECT match_date, batter AS src, bowler AS dst, COUNT(*) AS balls_faced, COALESCE(SUM(runs_batter), 0) AS runs_scored,
         COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS dismissals
  FROM deliveries WHERE NOT is_wide AND NOT is_noball AND match_date <> 'unknown'
  GROUP BY ALL
), records AS (
  SELECT d.match_date, d.src, d.dst, d.balls_faced, d.runs_scored, d.dismissals,
         COALESCE(SUM(e.balls_faced), 0) AS prior_balls, COALESCE(SUM(e.runs_scored), 0) AS prior_runs,
         COALESCE(SUM(e.dismissals), 0) AS prior_dismissals
  FROM days d LEFT JOIN days e
    ON d.src IS NOT DISTINCT FROM e.src AND d.dst IS NOT DISTINCT FROM e.dst AND e.match_date < d.match_date
  GROUP BY ALL
)
SELECT match_date, src, dst, COLUMNS(* EXCLUDE (match_date, src, dst))::BIGINT,
       CASE WHEN prior_balls > 0 THEN prior_runs::DOUBLE / prior_balls - prior_dismissals * 8.0 END AS prior_dominance
FROM records
"""
