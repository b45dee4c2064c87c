"""The analysis job: from the delivery table to the four JSON reports.

The deliveries are scanned and shuffled once, into the pair table, which is
written to the job's work folder and read back: every report derives from it,
and a written table cuts the lineage so a lost executor never forces a
re-scan of the deliveries. The per-player table is small (one row per name)
and is written the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas
from wicketgraph.operators import matchups as M
from wicketgraph.operators import players as P
from wicketgraph.operators import rankings as R
from wicketgraph.sources import reports as io

PLAYERS_LIMIT = 500
EDGES_LIMIT = 5000
LEADERBOARD_LIMIT = 30
ASYMMETRIC_LIMIT = 100


@dataclass
class GraphTables:
    """The tables every report is built from."""
    pairs: DataFrame
    profiles: DataFrame

    @property
    def edges(self) -> DataFrame:
        return M.matchup_edges(self.pairs)

    @property
    def centrality(self) -> DataFrame:
        return P.player_centrality(self.profiles)


def build_graph_tables(spark: SparkSession, deliveries: DataFrame, work_dir: str) -> GraphTables:
    """Aggregate the deliveries to pairs and players once, and write both to ``work_dir``."""
    pairs_path, profiles_path = f"{work_dir}/pairs", f"{work_dir}/profiles"
    M.pair_totals(M.legal_deliveries(deliveries)).write.mode("overwrite").parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    P.player_profiles(pairs).write.mode("overwrite").parquet(profiles_path)
    return GraphTables(pairs=pairs, profiles=spark.read.parquet(profiles_path))


def players_items(g: GraphTables, k: int = PLAYERS_LIMIT) -> DataFrame:
    sample = R.player_sample(g.centrality, k)
    order = [F.col("pagerank").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("type").asc_nulls_last()]
    shaped = sample.select(
        "id", "pagerank",
        F.coalesce(F.nullif(F.col("type"), F.lit("")), F.lit("unknown")).alias("type"),
        F.coalesce(F.col("career_runs"), F.lit(0)).cast("bigint").alias("career_runs"),
        F.coalesce(F.col("wickets_taken"), F.lit(0)).cast("bigint").alias("wickets"),
    )
    return R.ranked_list(shaped, order, k, ["id", "pagerank", "type", "career_runs", "wickets"])


def edges_items(g: GraphTables, k: int = EDGES_LIMIT) -> DataFrame:
    shaped = R.top_edges(g.edges, k).select(
        F.col("src").alias("source"), F.col("dst").alias("target"), F.col("runs_scored").alias("runs"),
        F.col("balls_faced").alias("balls"), "dismissals", F.col("dominance_score").alias("dominance"),
        "strike_rate", "dot_balls", "fours", "sixes")
    order = [F.col("balls").desc_nulls_last(), F.col("source").asc_nulls_last(), F.col("target").asc_nulls_last()]
    return R.ranked_list(shaped, order, k, [f.split()[0] for f in schemas.EDGES_REPORT_DDL.split(", ")])


def asymmetric_items(g: GraphTables, k: int = ASYMMETRIC_LIMIT) -> DataFrame:
    shaped = M.asymmetric_matchups(M.quality_matchups(g.pairs), k).select(
        F.col("src").alias("batter"), F.col("dst").alias("bowler"), F.col("runs_scored").alias("runs"),
        F.col("balls_faced").alias("balls"), "dismissals", F.col("dominance_score").alias("dominance"),
        "strike_rate", F.col("wickets_taken").alias("bowler_career_wickets"))
    order = [F.col("dominance").desc_nulls_last(), F.col("batter").asc_nulls_last(), F.col("bowler").asc_nulls_last()]
    return R.ranked_list(shaped, order, k, [f.split()[0] for f in schemas.ASYMMETRIC_REPORT_DDL.split(", ")])


def _board(df: DataFrame, score: str, label: str, k: int) -> DataFrame:
    order = [F.col(score).desc_nulls_last(), F.col("id").asc_nulls_last()]
    shaped = df.select(F.col("id").alias("player"), F.col(score).alias(label), "id", score)
    return R.ranked_list(shaped, order, k, ["player", label])


def metrics_row(g: GraphTables, k: int = LEADERBOARD_LIMIT, fix_role_labels: bool = False) -> DataFrame:
    """Totals and three leaderboards of ``k`` in one row.

    By default the activity captions are kept as the dashboard has always
    shown them: ``most_active_batters`` ranks by in-degree (a bowler measure)
    and ``most_active_bowlers`` by out-degree. ``fix_role_labels`` matches each
    list to its caption.
    """
    c = g.centrality
    top = _board(R.top_players(c, k), "pagerank", "score", k).select(F.col("items").alias("top_players_by_pagerank"))
    by_in = R.top_in_degree(c, k)
    by_out = R.top_out_degree(c, k)
    if fix_role_labels:
        batters = _board(by_out, "outDegree", "bowlers_faced", k)
        bowlers = _board(by_in, "inDegree", "batters_bowled_to", k)
    else:
        batters = _board(by_in, "inDegree", "bowlers_faced", k)
        bowlers = _board(by_out, "outDegree", "batters_bowled_to", k)
    parts = [
        P.graph_totals(g.profiles), top,
        batters.select(F.col("items").alias("most_active_batters")),
        bowlers.select(F.col("items").alias("most_active_bowlers")),
    ]
    return one_row(parts)


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row, without a join."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    columns = [c for p in parts for c in p.columns]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


@dataclass
class ReportPaths:
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"


def write_reports(spark: SparkSession, deliveries: DataFrame, out_dir: str, work_dir: str,
                  fix_role_labels: bool = False) -> ReportPaths:
    """Write players.json, edges.json, metrics.json and asymmetric_matchups.json to ``out_dir``."""
    g = build_graph_tables(spark, deliveries, work_dir)
    paths = ReportPaths(out_dir)
    io.write_array_report(players_items(g), paths.path("players.json"))
    io.write_array_report(edges_items(g), paths.path("edges.json"))
    io.write_object_report(metrics_row(g, fix_role_labels=fix_role_labels), paths.path("metrics.json"))
    io.write_array_report(asymmetric_items(g), paths.path("asymmetric_matchups.json"))
    return paths


def read_asymmetric_report(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    return io.read_array_report(spark, paths.path("asymmetric_matchups.json"), schemas.ASYMMETRIC_REPORT_DDL)


# Reference SQL (DuckDB) over a view named ``deliveries``: the elements of
# the exported reports with their 0-based positions.

EXPORT_PLAYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, id ASC NULLS LAST, type ASC) - 1 AS BIGINT) AS position,
       id, pagerank, COALESCE(NULLIF(type, ''), 'unknown') AS type,
       CAST(COALESCE(career_runs, 0) AS BIGINT) AS career_runs, CAST(COALESCE(wickets_taken, 0) AS BIGINT) AS wickets
FROM ({R.PLAYER_SAMPLE_SQL}) s
"""

EXPORT_EDGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY balls_faced DESC, src ASC NULLS LAST, dst ASC NULLS LAST) - 1 AS BIGINT)
         AS position,
       src AS source, dst AS target, runs_scored AS runs, balls_faced AS balls, dismissals,
       dominance_score AS dominance, strike_rate, dot_balls, fours, sixes
FROM ({M.TOP_EDGES_SQL}) e
"""

EXPORT_ASYMMETRIC_MATCHUPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dominance_score DESC NULLS LAST, src ASC NULLS LAST, dst ASC NULLS LAST) - 1
            AS BIGINT) AS position,
       src AS batter, dst AS bowler, runs_scored AS runs, balls_faced AS balls, dismissals,
       dominance_score AS dominance, strike_rate, wickets_taken AS bowler_career_wickets
FROM ({M.ASYMMETRIC_MATCHUPS_SQL}) q
"""
