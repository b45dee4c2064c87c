"""A small hand-worked graph: each line stands for n equal deliveries."""

import pytest

from helpers import assert_same_rows
from wicketgraph import schemas
from wicketgraph.operators import matchups as M
from wicketgraph.operators import players as P
from wicketgraph.operators import rankings as R
from wicketgraph.plans import presentation, reports
from wicketgraph.sources import reports as io

# (batter, bowler, n, runs_batter, player_out, kind) with kind legal / noball / wide.
LINES = [
    ("A", "X", 6, 4, None, "legal"),
    ("A", "X", 2, 6, None, "legal"),
    ("A", "X", 4, 0, None, "legal"),
    ("A", "X", 1, 6, None, "noball"),
    ("A", "X", 1, 0, "A", "wide"),
    ("A", "Y", 12, 1, None, "legal"),
    ("B", "X", 6, 1, None, "legal"),
    ("B", "X", 6, 0, None, "legal"),
    ("C", "X", 11, 1, None, "legal"),
    ("D", "X", 49, 0, "D", "legal"),
    ("D", "X", 1, 0, "Z", "legal"),
    ("D", "Y", 49, 0, "D", "legal"),
    ("X", "Y", 12, 2, None, "legal"),
]


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = []
    for batter, bowler, n, runs, out, kind in LINES:
        for _ in range(n):
            rows.append(("m", "2024-01-01", "v", "c", "2024", "T", 0, batter, bowler, runs, 0, runs,
                         out is not None, "caught" if out else None, out, kind == "noball", kind == "wide"))
    return spark.createDataFrame(rows, schemas.DELIVERIES_DDL)


def test_edges(deliveries):
    pairs = M.pair_totals(M.legal_deliveries(deliveries))
    expected = [
        ("A", "X", 36, 12, 0, 3.0, 4, 6, 2, 3.0, 300.0),
        ("A", "Y", 12, 12, 0, 1.0, 0, 0, 0, 1.0, 100.0),
        ("B", "X", 6, 12, 0, 0.5, 6, 0, 0, 0.5, 50.0),
        ("D", "X", 0, 50, 49, 0.0, 50, 0, 0, -392.0, 0.0),
        ("D", "Y", 0, 49, 49, 0.0, 49, 0, 0, -392.0, 0.0),
        ("X", "Y", 24, 12, 0, 2.0, 0, 0, 0, 2.0, 200.0),
    ]
    assert_same_rows(M.matchup_edges(pairs).collect(), expected)


def test_centrality_and_totals(deliveries):
    pairs = M.pair_totals(M.legal_deliveries(deliveries))
    profiles = P.player_profiles(pairs)
    expected = [
        ("A", "batter", 48, 24, 0, 0, 0, 0, 2, 0, 0.002),
        ("B", "batter", 6, 12, 0, 0, 0, 0, 1, 0, 0.001),
        ("C", "batter", 11, 11, 0, 0, 0, 0, 0, 0, 0.0),
        ("D", "batter", 0, 99, 98, 0, 0, 0, 2, 0, 0.002),
        ("X", "batter", 24, 12, 0, 53, 85, 50, 1, 3, 0.004),
        ("X", "bowler", 24, 12, 0, 53, 85, 50, 1, 3, 0.004),
        ("Y", "bowler", 0, 0, 0, 36, 73, 49, 0, 3, 0.003),
    ]
    assert_same_rows(P.player_centrality(profiles).collect(), expected)
    assert tuple(P.graph_totals(profiles).first()) == (7, 6, 158)
    quality = M.quality_matchups(pairs)
    assert [(r.src, r.dst) for r in quality.collect()] == [("A", "X")]
    top_in = R.top_in_degree(P.player_centrality(profiles), 3).collect()
    assert [(r.id, r.inDegree) for r in top_in] == [("X", 3), ("X", 3), ("Y", 3)]


def test_reports_and_network_links(spark, deliveries, tmp_path):
    paths = reports.write_reports(spark, deliveries, str(tmp_path / "reports"), str(tmp_path / "work"))
    files = io.read_report_folder(spark, paths.folder)
    view = presentation.network_view(files)
    links = {(r.source, r.target): r.width for r in view.links.collect()}
    assert len(links) == 6
    assert links[("A", "X")] == pytest.approx(0.6)
    assert all(w == pytest.approx(0.5) for k, w in links.items() if k != ("A", "X"))
    metrics = io.read_object_report(spark, paths.path("metrics.json"), schemas.METRICS_REPORT_DDL).first()
    assert (metrics.total_players, metrics.total_interactions, metrics.total_deliveries_analyzed) == (7, 6, 158)
    assert [(e.player, e.bowlers_faced) for e in metrics.most_active_batters[:3]] == [("X", 3), ("X", 3), ("Y", 3)]
    asym = reports.read_asymmetric_report(spark, paths).collect()
    assert [(r.position, r.batter, r.bowler, r.bowler_career_wickets) for r in asym] == [(0, "A", "X", 50)]


def test_null_runs_are_written_as_json_null(spark, tmp_path):
    # Made-up pair with 12 legal balls and no recorded runs.
    rows = [("m", "2024-01-01", "v", "c", "2024", "T", 0, "N", "Q", None, 0, 0, False, None, None, False, False)] * 12
    deliveries = spark.createDataFrame(rows, schemas.DELIVERIES_DDL)
    paths = reports.write_reports(spark, deliveries, str(tmp_path / "reports"), str(tmp_path / "work"))
    text = spark.read.text(paths.path("edges.json"), wholetext=True).first().value
    import json
    edges = json.loads(text)
    assert edges == [{"source": "N", "target": "Q", "runs": None, "balls": 12, "dismissals": 0, "dominance": None,
                      "strike_rate": None, "dot_balls": 0, "fours": 0, "sixes": 0}]
