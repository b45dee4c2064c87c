"""Plan shape: no Python in analysis plans, filters and columns reach the scan, top-k is one sort-limit."""

import pytest

from helpers import tables
from wicketgraph.plans import analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSIS = ["matchup_edges", "player_centrality", "asymmetric_matchups", "graph_totals", "deliveries_audit",
            "match_delivery_counts", "season_matchup_edges", "top_edges", "unique_player_centrality"]


@pytest.mark.parametrize("name", ANALYSIS)
def test_no_python_and_one_scan(spark, name):
    plan = _plan(getattr(analysis, name)(spark, tables("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert plan.count("FileScan parquet") == 1, plan


def test_legal_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(analysis.matchup_edges(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(is_wide), IsNotNull(is_noball), Not(EqualTo(is_wide,true))" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ["match_id", "venue", "season", "runs_total", "wicket_type"]:
        assert unused not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("name", ["top_players", "top_in_degree", "top_out_degree", "top_dominance",
                                  "top_edges", "player_sample", "asymmetric_matchups"])
def test_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in _plan(getattr(analysis, name)(spark, tables("sf0.01")))
