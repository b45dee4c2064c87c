"""Properties that must hold whatever the data: totals agree, and partitioning changes nothing."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, tables
from wicketgraph.operators import matchups as M
from wicketgraph.operators import players as P
from wicketgraph.operators import rankings as R
from wicketgraph.session import read_deliveries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_agree(spark, scale):
    legal = M.legal_deliveries(read_deliveries(spark, tables(scale)))
    pairs = M.pair_totals(legal)
    n_legal = legal.count()
    assert M.batter_career_stats(pairs).agg(F.sum("career_balls")).first()[0] == n_legal
    assert M.bowler_career_stats(pairs).agg(F.sum("balls_bowled")).first()[0] == n_legal
    edges = M.matchup_edges(pairs)
    n_edges = edges.count()
    assert P.out_degree(edges).agg(F.sum("out_degree")).first()[0] == n_edges
    assert P.in_degree(edges).agg(F.sum("in_degree")).first()[0] == n_edges
    totals = P.graph_totals(P.player_profiles(pairs)).first()
    assert (totals.total_interactions, totals.total_deliveries_analyzed) == (n_edges, n_legal)


@pytest.mark.parametrize("partitions", [1, 13])
def test_repartitioning_changes_nothing(spark, partitions):
    base = read_deliveries(spark, tables("odd"))
    moved = base.repartition(partitions)

    def results(d):
        pairs = M.pair_totals(M.legal_deliveries(d))
        centrality = P.player_centrality(P.player_profiles(pairs))
        return [
            M.matchup_edges(pairs).collect(),
            M.quality_matchups(pairs).collect(),
            R.top_players(centrality, 50).collect(),
            R.top_edges(M.matchup_edges(pairs), 300).collect(),
            R.player_sample(centrality, 100).collect(),
        ]

    for got, expected, ordered in zip(results(moved), results(base), [False, False, True, True, True]):
        assert_same_rows(got, expected, ordered=ordered)
