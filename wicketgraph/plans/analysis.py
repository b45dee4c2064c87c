"""Analysis jobs over a tables folder: each reads ``deliveries`` and returns one result.

Every job takes ``(spark, tables_dir)``, reads the delivery table with its
declared schema and composes the operators; the plan stays lazy until the
caller acts on it. Jobs that write take their output folder from the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas, session
from wicketgraph.operators import audit as A
from wicketgraph.operators import forecast as FC
from wicketgraph.operators import loads as L
from wicketgraph.operators import matchups as M
from wicketgraph.operators import names as N
from wicketgraph.operators import players as P
from wicketgraph.operators import rankings as R
from wicketgraph.operators import ratings as RT
from wicketgraph.operators import sketches as S
from wicketgraph.plans import reports as RP
from wicketgraph.sources import deliveries as D
from wicketgraph.sources import reports as io


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.pair_totals(_legal(spark, tables_dir))


def _legal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.legal_deliveries(session.read_deliveries(spark, tables_dir))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.player_profiles(_pairs(spark, tables_dir))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.matchup_edges(_pairs(spark, tables_dir))


def _centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.player_centrality(_profiles(spark, tables_dir))


def legal_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that are neither a wide nor a no-ball."""
    return _legal(spark, tables_dir)


def matchup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batter and bowler over legal balls: runs, balls, dismissals, mean, dots, fours, sixes."""
    return M.matchup_stats(_pairs(spark, tables_dir))


def matchup_edges(spark: SparkSession, tables_dir: str, min_balls: int = M.MIN_BALLS,
                  penalty: float = M.DISMISSAL_PENALTY) -> DataFrame:
    """Pairs with at least ``min_balls`` legal balls, with dominance score and strike rate."""
    return M.matchup_edges(_pairs(spark, tables_dir), min_balls, penalty)


def batter_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career batting totals per batter over all legal balls."""
    return M.batter_careers(_legal(spark, tables_dir))


def bowler_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career bowling totals per bowler; every wicket ball counts."""
    return M.bowler_careers(_legal(spark, tables_dir))


def player_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (id, type) row per distinct batter and per distinct bowler."""
    return P.distinct_role_players(_legal(spark, tables_dir))


def vertex_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex row with both careers attached."""
    return P.vertex_career_stats(_profiles(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batter, the bowlers faced for at least the edge threshold."""
    return P.out_degree(_edges(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bowler, the batters bowled to for at least the edge threshold."""
    return P.in_degree(_edges(spark, tables_dir))


def player_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex rows with careers, degrees and the degree score ``pagerank``."""
    return _centrality(spark, tables_dir)


def unique_player_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct name with both roles' numbers."""
    return P.unique_player_centrality(_profiles(spark, tables_dir))


def graph_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex rows, edges and legal balls analysed."""
    return P.graph_totals(_profiles(spark, tables_dir))


def top_players(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertex rows with the highest degree score."""
    return R.top_players(_centrality(spark, tables_dir), k)


def top_in_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertex rows with the highest in-degree."""
    return R.top_in_degree(_centrality(spark, tables_dir), k)


def top_out_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertex rows with the highest out-degree."""
    return R.top_out_degree(_centrality(spark, tables_dir), k)


def top_dominance(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` edges with the highest dominance score."""
    return R.top_dominance(_edges(spark, tables_dir), k)


def top_edges(spark: SparkSession, tables_dir: str, k: int = 5000) -> DataFrame:
    """The ``k`` edges with the most legal balls."""
    return R.top_edges(_edges(spark, tables_dir), k)


def player_sample(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The bounded players list, highest score first."""
    return R.player_sample(_centrality(spark, tables_dir), k)


def matchup_bowler_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with its bowler's career wickets."""
    return M.matchup_bowler_wickets(_pairs(spark, tables_dir))


def quality_matchups(spark: SparkSession, tables_dir: str, min_wickets: int = M.MIN_WICKETS,
                     min_dominance: float = M.MIN_DOMINANCE) -> DataFrame:
    """Edges against bowlers with ``min_wickets`` or more where dominance exceeds ``min_dominance``."""
    return M.quality_matchups(_pairs(spark, tables_dir), min_wickets, min_dominance)


def asymmetric_matchups(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Flagship: the batters who most dominate bowlers with at least 50 career wickets."""
    return M.asymmetric_matchups(quality_matchups(spark, tables_dir), k)


def head_to_head(spark: SparkSession, tables_dir: str, batter: str | None = None,
                 bowler: str = M.DEFAULT_BOWLER) -> DataFrame:
    """One batter against one bowler over all their legal balls."""
    return M.head_to_head(_legal(spark, tables_dir), batter, bowler)


def season_matchup_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup edges within each stored season."""
    return M.season_matchup_edges(_legal(spark, tables_dir))


def season_batter_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting totals and strike rate per season and batter."""
    return M.season_batter_stats(_legal(spark, tables_dir))


def matchup_record_before_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day a batter met a bowler, their record against each other before that day."""
    return M.matchup_record_before_match(_legal(spark, tables_dir))


def matchup_forecast(spark: SparkSession, tables_dir: str, split_date: str = "2024-01-01") -> DataFrame:
    """Runs a ball that each pair is expected to score from ``split_date`` on, learned from the days before.

    Writes the learned model and its error beside that of the plain mean.
    """
    run = session.run_dir(spark, "forecast")
    balls = FC.usable_deliveries(session.read_deliveries(spark, tables_dir))
    FC.fit_run_rates(balls.filter(F.col("match_date") < split_date)).write.parquet(f"{run}/model")
    model = spark.read.parquet(f"{run}/model")
    FC.forecast(model, balls.filter(F.col("match_date") >= split_date)).write.parquet(f"{run}/forecasts")
    found = spark.read.parquet(f"{run}/forecasts")
    FC.forecast_error(model, found).write.parquet(f"{run}/error")
    return found


def merge_player_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case or white space, each with the one name that its player keeps.

    Writes the delivery table with one name per player, and its matchup edges.
    """
    run = session.run_dir(spark, "names")
    deliveries = session.read_deliveries(spark, tables_dir)
    N.name_variants(deliveries).write.parquet(f"{run}/names")
    names = spark.read.parquet(f"{run}/names")
    D.write_deliveries(N.with_one_name(deliveries, names), f"{run}/deliveries")
    corrected = M.legal_deliveries(D.read_deliveries(spark, f"{run}/deliveries"))
    M.matchup_edges(M.pair_totals(corrected)).write.parquet(f"{run}/edges")
    return names


def remove_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each match was loaded into the delivery table.

    Writes the delivery table with every match loaded once, and its matchup edges.
    """
    run = session.run_dir(spark, "loads")
    deliveries = session.read_deliveries(spark, tables_dir)
    L.possible_loads(deliveries).write.parquet(f"{run}/possible")
    possible = spark.read.parquet(f"{run}/possible")
    L.row_copies(deliveries, possible).write.parquet(f"{run}/copies")
    copies = spark.read.parquet(f"{run}/copies")
    L.match_loads(possible, copies).write.parquet(f"{run}/loads")
    loads = spark.read.parquet(f"{run}/loads")
    D.write_deliveries(L.one_load(deliveries, loads, copies), f"{run}/deliveries")
    corrected = M.legal_deliveries(D.read_deliveries(spark, f"{run}/deliveries"))
    M.matchup_edges(M.pair_totals(corrected)).write.parquet(f"{run}/edges")
    return loads


def opposition_adjusted_ratings(spark: SparkSession, tables_dir: str, penalty: float = RT.PENALTY) -> DataFrame:
    """Runs a ball of every batter and bowler against an average opponent."""
    run = session.run_dir(spark, "ratings")
    RT.pair_runs(session.read_deliveries(spark, tables_dir)).write.parquet(f"{run}/pairs")
    return RT.adjusted_ratings(spark.read.parquet(f"{run}/pairs"), run, penalty)


def bowler_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs charged per six legal balls, per season and bowler."""
    return M.bowler_economy(session.read_deliveries(spark, tables_dir))


def venue_batting_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting totals and strike rate per ground and batter."""
    return M.venue_batting_stats(_legal(spark, tables_dir))


def deliveries_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of what later analysis drops, merges or misreads."""
    return A.deliveries_audit(session.read_deliveries(spark, tables_dir))


def match_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, legal balls, runs, wickets and batting teams per match id."""
    return A.match_delivery_counts(session.read_deliveries(spark, tables_dir))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per season (HyperLogLog++)."""
    return S.approx_distinct_players(_legal(spark, tables_dir))


def approx_bowler_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct batters per bowler (HyperLogLog++)."""
    return S.approx_bowler_reach(_legal(spark, tables_dir))


def approx_strike_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of edge strike rates."""
    return S.approx_strike_rate_quantiles(_edges(spark, tables_dir))


# Jobs that write: the delivery table round trip, the season layout, the reports.

def deliveries_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery table as Parquet (replacing earlier output) and read it back."""
    out = f"{session.run_dir(spark, 'deliveries')}/deliveries"
    D.write_deliveries(session.read_deliveries(spark, tables_dir), out)
    return D.read_deliveries(spark, out)


def season_partitioned_deliveries(spark: SparkSession, tables_dir: str, season: str = "2019") -> DataFrame:
    """Write the delivery table partitioned by season; read back one season's partition only."""
    out = f"{session.run_dir(spark, 'by-season')}/deliveries"
    D.write_by_season(session.read_deliveries(spark, tables_dir), out)
    return D.read_season(spark, out, season)


def _reports(spark: SparkSession, tables_dir: str, fix_role_labels: bool = False) -> RP.ReportPaths:
    run = session.run_dir(spark, "reports")
    return RP.write_reports(spark, session.read_deliveries(spark, tables_dir), f"{run}/reports", f"{run}/work",
                            fix_role_labels=fix_role_labels)


def matchup_graph_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis job: write the four reports; return the asymmetric matchups report's elements."""
    return RP.read_asymmetric_report(spark, _reports(spark, tables_dir))


def _single_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = session.run_dir(spark, "report")
    g = RP.build_graph_tables(spark, session.read_deliveries(spark, tables_dir), f"{run}/work")
    path = f"{run}/reports/{name}"
    if name == "metrics.json":
        io.write_object_report(RP.metrics_row(g), path)
        return io.read_object_report(spark, path, schemas.METRICS_REPORT_DDL)
    items = {"players.json": RP.players_items, "edges.json": RP.edges_items,
             "asymmetric_matchups.json": RP.asymmetric_items}[name](g)
    io.write_array_report(items, path)
    return io.read_array_report(spark, path, io.REPORT_LAYOUTS[name])


def export_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write players.json; return its elements with positions."""
    return _single_report(spark, tables_dir, "players.json")


def export_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write edges.json; return its elements with positions."""
    return _single_report(spark, tables_dir, "edges.json")


def export_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write metrics.json; return the object as one row."""
    return _single_report(spark, tables_dir, "metrics.json")


def export_asymmetric_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write asymmetric_matchups.json; return its elements with positions."""
    return _single_report(spark, tables_dir, "asymmetric_matchups.json")


def metrics_fixed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics report with each activity list ranked by the degree its caption names."""
    run = session.run_dir(spark, "report")
    g = RP.build_graph_tables(spark, session.read_deliveries(spark, tables_dir), f"{run}/work")
    return RP.metrics_row(g, fix_role_labels=True)
