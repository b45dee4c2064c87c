"""A table where one bowler bowls a third of all balls: results stay whole and exact."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, tables
from wicketgraph.operators import audit, matchups, players
from wicketgraph.plans import analysis

# A made-up bowler name given to every third ball.
HOT = "Z Hotspell"


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    table = pq.read_table(f"{tables('odd')}/deliveries.parquet")
    every_third = pa.array(np.arange(table.num_rows) % 3 == 0)
    bowler = pc.if_else(every_third, HOT, table["bowler"])
    table = table.set_column(table.schema.get_field_index("bowler"), "bowler", bowler)
    pq.write_table(table, str(folder / "deliveries.parquet"))
    return str(folder)


@pytest.mark.parametrize("name,sql", [
    ("matchup_edges", matchups.MATCHUP_EDGES_SQL),
    ("bowler_career_stats", matchups.BOWLER_CAREER_STATS_SQL),
    ("quality_matchups", matchups.QUALITY_MATCHUPS_SQL),
    ("player_centrality", players.PLAYER_CENTRALITY_SQL),
    ("graph_totals", players.GRAPH_TOTALS_SQL),
    ("deliveries_audit", audit.DELIVERIES_AUDIT_SQL),
])
def test_hot_bowler(spark, skewed, name, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW deliveries AS SELECT * FROM read_parquet('{skewed}/deliveries.parquet')")
    expected = con.execute(sql).fetchall()
    assert_same_rows(getattr(analysis, name)(spark, skewed).collect(), expected)


def test_hot_bowler_share(spark, skewed):
    df = spark.read.parquet(f"{skewed}/deliveries.parquet")
    share = df.filter(df.bowler == HOT).count() / df.count()
    assert 0.3 < share < 0.37
    reach = {r.id: r.est_batters for r in analysis.approx_bowler_reach(spark, skewed).collect()}
    exact = df.filter((df.bowler == HOT) & ~df.is_wide & ~df.is_noball & df.batter.isNotNull()).select(
        "batter").distinct().count()
    assert reach[HOT] == pytest.approx(exact, rel=0.05)
