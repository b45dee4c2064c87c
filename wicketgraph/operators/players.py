"""Players as graph vertices: roles, careers, degrees and degree centrality.

All of it is one aggregation of the pair table by player name: each pair
contributes a batting side (keyed by the batter) and a bowling side (keyed by
the bowler), and summing the two sides per name gives both careers, both
degrees and the roles at once, instead of a chain of joins.

A player who both bats and bowls has one vertex row per role, and both rows
carry the same numbers. A null name is a vertex per role but matches nothing,
so its careers and degrees are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketgraph.functions.scores import CENTRALITY_SCALE, degree_centrality
from wicketgraph.operators.matchups import MIN_BALLS

CAREER_COLUMNS = [
    "career_runs", "career_balls", "career_dismissals",
    "runs_conceded", "balls_bowled", "wickets_taken",
]
VERTEX_COLUMNS = ["id", "type"] + CAREER_COLUMNS
CENTRALITY_COLUMNS = VERTEX_COLUMNS + ["out_degree", "in_degree", "pagerank"]
UNIQUE_COLUMNS = ["id", "is_batter", "is_bowler"] + CAREER_COLUMNS + ["out_degree", "in_degree", "pagerank"]


def player_profiles(pairs: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """One row per distinct name (null included) with roles, careers and degrees.

    Careers are NULL where the player has no ball in that role; degrees count
    edges of at least ``min_balls``. For the null name every measure is NULL,
    as it joins to nothing. ``edges_out`` and ``balls_out`` are the raw batting
    side counts, which sum to the edge and legal-ball totals.
    """
    none = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    is_edge = (F.col("balls_faced") >= min_balls).cast("bigint")
    batting = F.struct(
        F.col("src").alias("id"), F.lit(True).alias("is_batter"), F.lit(False).alias("is_bowler"),
        F.col("runs_scored").alias("career_runs"), F.col("balls_faced").alias("career_balls"),
        F.col("dismissals").alias("career_dismissals"),
        none.alias("runs_conceded"), none.alias("balls_bowled"), none.alias("wickets_taken"),
        is_edge.alias("edges_out"), zero.alias("edges_in"),
    )
    bowling = F.struct(
        F.col("dst").alias("id"), F.lit(False).alias("is_batter"), F.lit(True).alias("is_bowler"),
        none.alias("career_runs"), none.alias("career_balls"), none.alias("career_dismissals"),
        F.col("runs_scored").alias("runs_conceded"), F.col("balls_faced").alias("balls_bowled"),
        F.col("wicket_balls").alias("wickets_taken"),
        zero.alias("edges_out"), is_edge.alias("edges_in"),
    )
    # Each pair is read once and split into its two sides by a generator, so
    # the pair aggregation (and the delivery scan below it) is not duplicated.
    sides = pairs.select(F.inline(F.array(batting, bowling)))
    totals = sides.groupBy("id").agg(
        F.bool_or("is_batter").alias("is_batter"),
        F.bool_or("is_bowler").alias("is_bowler"),
        *[F.sum(c).alias(c) for c in CAREER_COLUMNS],
        F.sum("edges_out").alias("edges_out"),
        F.sum("edges_in").alias("edges_in"),
    )
    known = F.col("id").isNotNull()
    return totals.select(
        "id", "is_batter", "is_bowler",
        *[F.when(known, F.col(c)).alias(c) for c in CAREER_COLUMNS],
        F.when(known & F.col("is_batter"), F.col("edges_out")).alias("out_degree"),
        F.when(known & F.col("is_bowler"), F.col("edges_in")).alias("in_degree"),
        F.col("edges_out"), F.col("career_balls").alias("balls_out"),
    )


def _role_rows(profiles: DataFrame) -> DataFrame:
    roles = F.array_compact(F.array(
        F.when(F.col("is_batter"), F.lit("batter")), F.when(F.col("is_bowler"), F.lit("bowler"))))
    return profiles.select("*", F.explode(roles).alias("type"))


def player_vertices(profiles: DataFrame) -> DataFrame:
    """(id, type): each distinct batter tagged ``batter`` and each distinct bowler ``bowler``."""
    return _role_rows(profiles).select("id", "type")


def distinct_role_players(legal: DataFrame) -> DataFrame:
    """What :func:`player_vertices` gives, straight from deliveries in one shuffle of names."""
    roles = [F.struct(F.col(role).alias("id"), F.lit(role).alias("type")) for role in ("batter", "bowler")]
    return legal.select(F.inline(F.array(*roles))).distinct()


def vertex_career_stats(profiles: DataFrame) -> DataFrame:
    """Every vertex row with both careers; NULL where the player has no such role."""
    return _role_rows(profiles).select(*VERTEX_COLUMNS)


def out_degree(edges: DataFrame) -> DataFrame:
    """Per batter (null included): bowlers faced for at least the edge threshold."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Per bowler (null included): batters bowled to for at least the edge threshold."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def fill_missing_stats(profiles: DataFrame, scale: float = CENTRALITY_SCALE) -> DataFrame:
    """Numeric gaps (no such role, no edge, the null name) become 0; names stay; adds the degree score."""
    zero = F.lit(0).cast("bigint")
    filled = profiles.select(
        "id", "is_batter", "is_bowler",
        *[F.coalesce(F.col(c), zero).alias(c) for c in CAREER_COLUMNS + ["out_degree", "in_degree"]],
    )
    return filled.withColumn("pagerank", degree_centrality(F.col("out_degree"), F.col("in_degree"), scale))


def player_centrality(profiles: DataFrame, scale: float = CENTRALITY_SCALE) -> DataFrame:
    """Vertex rows with careers and degrees, numeric gaps as 0, and the degree score ``pagerank``.

    ``pagerank`` is ``(out_degree + in_degree) / 1000``: degree centrality, not an
    iterated rank (see :mod:`wicketgraph.operators.graph_algorithms` for that).
    """
    return _role_rows(fill_missing_stats(profiles, scale)).select(*CENTRALITY_COLUMNS)


def unique_player_centrality(profiles: DataFrame, scale: float = CENTRALITY_SCALE) -> DataFrame:
    """One row per distinct name rather than one per role."""
    return fill_missing_stats(profiles, scale).select(*UNIQUE_COLUMNS)


def graph_totals(profiles: DataFrame) -> DataFrame:
    """Vertex rows (a two-role player counts twice), edges, and legal balls analysed."""
    return profiles.agg(
        (F.count_if(F.col("is_batter")) + F.count_if(F.col("is_bowler"))).alias("total_players"),
        F.coalesce(F.sum("edges_out"), F.lit(0)).cast("bigint").alias("total_interactions"),
        F.coalesce(F.sum("balls_out"), F.lit(0)).cast("bigint").alias("total_deliveries_analyzed"),
    )


# Reference SQL (DuckDB) over a view named ``deliveries``.
_LEGAL = "(SELECT * FROM deliveries WHERE NOT is_wide AND NOT is_noball)"

PLAYER_VERTICES_SQL = f"""
SELECT DISTINCT batter AS id, 'batter' AS type FROM {_LEGAL} l
UNION ALL
SELECT DISTINCT bowler AS id, 'bowler' AS type FROM {_LEGAL} l
"""

VERTEX_CAREER_STATS_SQL = f"""
WITH bat AS (
  SELECT batter AS id, CAST(SUM(runs_batter) AS BIGINT) AS career_runs,
         CAST(COUNT(*) AS BIGINT) AS career_balls,
         CAST(COUNT(*) FILTER (WHERE is_wicket AND player_out = batter) AS BIGINT) AS career_dismissals
  FROM {_LEGAL} l GROUP BY batter),
bowl AS (
  SELECT bowler AS id, CAST(SUM(runs_batter) AS BIGINT) AS runs_conceded,
         CAST(COUNT(*) AS BIGINT) AS balls_bowled,
         CAST(COUNT(*) FILTER (WHERE is_wicket) AS BIGINT) AS wickets_taken
  FROM {_LEGAL} l GROUP BY bowler),
v AS ({PLAYER_VERTICES_SQL})
SELECT v.id, v.type, bat.career_runs, bat.career_balls, bat.career_dismissals,
       bowl.runs_conceded, bowl.balls_bowled, bowl.wickets_taken
FROM v LEFT JOIN bat ON v.id = bat.id LEFT JOIN bowl ON v.id = bowl.id
"""

_EDGES_SQL = f"""
SELECT batter AS src, bowler AS dst FROM {_LEGAL} l GROUP BY batter, bowler HAVING COUNT(*) >= 12
"""

OUT_DEGREE_SQL = f"SELECT src AS id, CAST(COUNT(*) AS BIGINT) AS out_degree FROM ({_EDGES_SQL}) e GROUP BY src"
IN_DEGREE_SQL = f"SELECT dst AS id, CAST(COUNT(*) AS BIGINT) AS in_degree FROM ({_EDGES_SQL}) e GROUP BY dst"

PLAYER_CENTRALITY_SQL = f"""
WITH vc AS ({VERTEX_CAREER_STATS_SQL}),
o AS ({OUT_DEGREE_SQL}), i AS ({IN_DEGREE_SQL}),
f AS (
  SELECT vc.id, vc.type,
         COALESCE(career_runs, 0) AS career_runs, COALESCE(career_balls, 0) AS career_balls,
         COALESCE(career_dismissals, 0) AS career_dismissals,
         COALESCE(runs_conceded, 0) AS runs_conceded, COALESCE(balls_bowled, 0) AS balls_bowled,
         COALESCE(wickets_taken, 0) AS wickets_taken,
         CAST(COALESCE(o.out_degree, 0) AS BIGINT) AS out_degree,
         CAST(COALESCE(i.in_degree, 0) AS BIGINT) AS in_degree
  FROM vc LEFT JOIN o ON vc.id = o.id LEFT JOIN i ON vc.id = i.id)
SELECT *, (out_degree + in_degree) / 1000.0::DOUBLE AS pagerank FROM f
"""

GRAPH_TOTALS_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM ({PLAYER_VERTICES_SQL}) v) AS total_players,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({_EDGES_SQL}) e) AS total_interactions,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM {_LEGAL} l) AS total_deliveries_analyzed
"""

UNIQUE_PLAYER_CENTRALITY_SQL = f"""
SELECT id, bool_or(type = 'batter') AS is_batter, bool_or(type = 'bowler') AS is_bowler,
       MAX(career_runs) AS career_runs, MAX(career_balls) AS career_balls,
       MAX(career_dismissals) AS career_dismissals, MAX(runs_conceded) AS runs_conceded,
       MAX(balls_bowled) AS balls_bowled, MAX(wickets_taken) AS wickets_taken,
       MAX(out_degree) AS out_degree, MAX(in_degree) AS in_degree, MAX(pagerank) AS pagerank
FROM ({PLAYER_CENTRALITY_SQL}) c GROUP BY id
"""
