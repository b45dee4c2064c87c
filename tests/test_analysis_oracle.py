"""Analysis operators against reference SQL run by DuckDB over the same tables."""

import pytest

from helpers import assert_same_rows, tables
from wicketgraph.operators import audit, matchups, names, players, rankings
from wicketgraph.plans import analysis, reports

ORACLES = [
    ("legal_deliveries", matchups.LEGAL_DELIVERIES_SQL),
    ("matchup_stats", matchups.MATCHUP_STATS_SQL),
    ("matchup_edges", matchups.MATCHUP_EDGES_SQL),
    ("batter_career_stats", matchups.BATTER_CAREER_STATS_SQL),
    ("bowler_career_stats", matchups.BOWLER_CAREER_STATS_SQL),
    ("matchup_bowler_wickets", matchups.MATCHUP_BOWLER_WICKETS_SQL),
    ("quality_matchups", matchups.QUALITY_MATCHUPS_SQL),
    ("head_to_head", matchups.HEAD_TO_HEAD_SQL),
    ("season_matchup_edges", matchups.SEASON_MATCHUP_EDGES_SQL),
    ("season_batter_stats", matchups.SEASON_BATTER_STATS_SQL),
    ("bowler_economy", matchups.BOWLER_ECONOMY_SQL),
    ("venue_batting_stats", matchups.VENUE_BATTING_STATS_SQL),
    ("matchup_record_before_match", matchups.MATCHUP_RECORD_BEFORE_MATCH_SQL),
    ("merge_player_name_variants", names.NAME_VARIANTS_SQL),
    ("player_vertices", players.PLAYER_VERTICES_SQL),
    ("vertex_career_stats", players.VERTEX_CAREER_STATS_SQL),
    ("out_degree", players.OUT_DEGREE_SQL),
    ("in_degree", players.IN_DEGREE_SQL),
    ("player_centrality", players.PLAYER_CENTRALITY_SQL),
    ("graph_totals", players.GRAPH_TOTALS_SQL),
    ("unique_player_centrality", players.UNIQUE_PLAYER_CENTRALITY_SQL),
    ("deliveries_audit", audit.DELIVERIES_AUDIT_SQL),
    ("match_delivery_counts", audit.MATCH_DELIVERY_COUNTS_SQL),
]

ORDERED = [
    ("top_players", rankings.TOP_PLAYERS_SQL),
    ("top_in_degree", rankings.TOP_IN_DEGREE_SQL),
    ("top_out_degree", rankings.TOP_OUT_DEGREE_SQL),
    ("player_sample", rankings.PLAYER_SAMPLE_SQL),
    ("asymmetric_matchups", matchups.ASYMMETRIC_MATCHUPS_SQL),
    ("top_dominance", matchups.TOP_DOMINANCE_SQL),
    ("top_edges", matchups.TOP_EDGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, duck, scale, name, sql):
    df = getattr(analysis, name)(spark, tables(scale))
    cols, expected = duck(sql, scale)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_top_k_matches_reference_sql_in_order(spark, duck, scale, name, sql):
    df = getattr(analysis, name)(spark, tables(scale))
    cols, expected = duck(sql, scale)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=True)


EXPORTS = [
    ("export_players", reports.EXPORT_PLAYERS_SQL),
    ("export_edges", reports.EXPORT_EDGES_SQL),
    ("export_asymmetric_matchups", reports.EXPORT_ASYMMETRIC_MATCHUPS_SQL),
    ("matchup_graph_reports", reports.EXPORT_ASYMMETRIC_MATCHUPS_SQL),
]


@pytest.mark.parametrize("name,sql", EXPORTS, ids=[n for n, _ in EXPORTS])
def test_exported_reports_match_reference_sql(spark, duck, name, sql):
    df = getattr(analysis, name)(spark, tables("odd"))
    cols, expected = duck(sql, "odd")
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_metrics_lists_and_fixed_labels(spark, duck):
    _, top_out = duck(rankings.TOP_OUT_DEGREE_SQL, "sf0.01")
    _, top_in = duck(rankings.TOP_IN_DEGREE_SQL, "sf0.01")
    _, totals = duck(players.GRAPH_TOTALS_SQL, "sf0.01")
    kept = analysis.export_metrics(spark, tables("sf0.01")).first()
    fixed = analysis.metrics_fixed_labels(spark, tables("sf0.01")).first()
    assert tuple(kept[:3]) == tuple(totals[0]) == tuple(fixed[:3])
    assert [(e.player, e.bowlers_faced) for e in kept.most_active_batters] == [tuple(r) for r in top_in[:30]]
    assert [(e.player, e.batters_bowled_to) for e in kept.most_active_bowlers] == [tuple(r) for r in top_out[:30]]
    assert [(e.player, e.bowlers_faced) for e in fixed.most_active_batters] == [tuple(r) for r in top_out[:30]]
    assert [(e.player, e.batters_bowled_to) for e in fixed.most_active_bowlers] == [tuple(r) for r in top_in[:30]]
    assert kept.top_players_by_pagerank == fixed.top_players_by_pagerank
