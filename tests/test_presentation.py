"""Presentation queries over the report table, against a plain-Python reading of the reports."""

import json

import pytest

from helpers import assert_same_rows, tables
from wicketgraph.plans import presentation as P
from wicketgraph.session import read_report_files
from wicketgraph.sources.reports import ReportLoadError, scan_reports


@pytest.fixture(scope="module")
def bodies(spark):
    return {r.name: json.loads(r.body) for r in read_report_files(spark, tables("sf0.01")).collect()}


def test_network_matches_python(spark, bodies):
    players = bodies["players.json"][:100]
    edges = bodies["edges.json"][:300]
    ids = {p["id"] for p in players if p["id"] is not None}
    kept = [(i, e) for i, e in enumerate(edges) if e["source"] in ids and e["target"] in ids]
    links = [(i, e["source"], e["target"], e["dominance"],
              max(e["dominance"] / 5, 0.5) if e["dominance"] is not None else 0.5) for i, e in kept]
    assert_same_rows(P.network_links(spark, tables("sf0.01")).collect(), links)
    assert_same_rows(P.network_view_links(spark, tables("sf0.01")).collect(), links)
    nodes = [(i, p["id"], p["id"], p["pagerank"] * 500, p["pagerank"] * 500 / 50,
              "#3B82F6" if p["pagerank"] > 0.15 else "#6B7280") for i, p in enumerate(players)]
    assert_same_rows(P.network_nodes(spark, tables("sf0.01")).collect(), nodes)
    top = P.network_top_players(spark, tables("sf0.01")).collect()
    assert [r.position for r in top] == list(range(len(players)))


def test_leaderboards_and_numbers(spark, bodies):
    m = bodies["metrics.json"]
    expected = [("score", i + 1, e["player"], float(e["score"])) for i, e in enumerate(m["top_players_by_pagerank"][:20])]
    expected += [("batters", i + 1, e["player"], float(e["bowlers_faced"])) for i, e in enumerate(m["most_active_batters"][:10])]
    expected += [("bowlers", i + 1, e["player"], float(e["batters_bowled_to"])) for i, e in enumerate(m["most_active_bowlers"][:10])]
    assert_same_rows(P.leaderboard_ranks(spark, tables("sf0.01")).collect(), expected)
    row = P.report_number_columns(spark, tables("sf0.01")).first()
    assert row.players_text == f"{m['total_players']:,}"
    assert row.interactions_text == f"{m['total_interactions']:,}"
    assert row.deliveries_text == f"{m['total_deliveries_analyzed'] / 1e6:.1f}M"


def test_scan_reports_keeps_order_and_nulls(spark, bodies):
    rows = P.scan_reports(spark, tables("sf0.01")).collect()
    got = {(r.file, r.position): json.loads(r.element) for r in rows}
    for name in ["players.json", "edges.json", "asymmetric_matchups.json"]:
        for i, e in enumerate(bodies[name]):
            assert got[(name, i)] == e
    assert got[("metrics.json", None)] == bodies["metrics.json"]
    assert len(rows) == sum(len(bodies[n]) for n in ["players.json", "edges.json", "asymmetric_matchups.json"]) + 1


def test_scan_reports_fails_as_a_whole(spark):
    files = read_report_files(spark, tables("sf0.01"))
    with pytest.raises(ReportLoadError):
        scan_reports(files.filter("name <> 'edges.json'"))
    broken = files.selectExpr("name", "CASE WHEN name = 'players.json' THEN '[{' ELSE body END AS body")
    with pytest.raises(ReportLoadError):
        scan_reports(broken)
    swapped = files.selectExpr("name", "CASE WHEN name = 'metrics.json' THEN '[]' ELSE body END AS body")
    with pytest.raises(ReportLoadError):
        scan_reports(swapped)


def test_display_texts(spark, bodies):
    from wicketgraph.plans.presentation import network_view
    view = network_view(read_report_files(spark, tables("sf0.01")))
    cards = view.matchup_cards.orderBy("position").collect()
    src = bodies["asymmetric_matchups.json"][:20]
    assert len(cards) == len(src)
    for c, e in zip(cards, src):
        assert abs(float(c.dominance_text) - e["dominance"]) <= 0.005 + 1e-9
        assert abs(float(c.strike_rate_text) - e["strike_rate"]) <= 0.05 + 1e-9
    scores = {r.position: r for r in view.scores.collect()}
    for i, p in enumerate(bodies["players.json"][:100]):
        assert abs(float(scores[i].score_text) - p["pagerank"]) <= 0.0005 + 1e-12
