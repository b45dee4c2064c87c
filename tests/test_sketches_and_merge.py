"""Approximate counts against exact ones; merging revised files against the full latest-version table."""

from datetime import datetime, timezone

import pytest

from helpers import assert_same_rows, tables
from wicketgraph.operators import matchups as M
from wicketgraph.plans import analysis
from wicketgraph.plans import merge
from wicketgraph.session import read_deliveries, read_match_docs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    legal = M.legal_deliveries(read_deliveries(spark, tables(scale))).select("season", "batter", "bowler").collect()
    per_season, reach = {}, {}
    for r in legal:
        names = per_season.setdefault(r.season, set())
        names.update(n for n in (r.batter, r.bowler) if n is not None)
        if r.bowler is not None:
            s = reach.setdefault(r.bowler, set())
            if r.batter is not None:
                s.add(r.batter)
    got = {r.season: r.est_players for r in analysis.approx_distinct_players(spark, tables(scale)).collect()}
    assert set(got) == set(per_season)
    for season, names in per_season.items():
        assert got[season] == pytest.approx(len(names), rel=0.05)
    got_reach = {r.id: r.est_batters for r in analysis.approx_bowler_reach(spark, tables(scale)).collect()}
    assert set(got_reach) == set(reach)
    for bowler, batters in reach.items():
        assert got_reach[bowler] == pytest.approx(len(batters), rel=0.05)


def test_strike_rate_quantiles_within_two_percent(spark):
    values = sorted(r.strike_rate for r in analysis.matchup_edges(spark, tables("sf0.01")).collect()
                    if r.strike_rate is not None)
    n = len(values)
    got = {r.q: r.value for r in analysis.approx_strike_rate_quantiles(spark, tables("sf0.01")).collect()}
    for q in [0.1, 0.25, 0.5, 0.75, 0.9]:
        exact = next(v for i, v in enumerate(values) if i + 1 >= q * n)
        assert got[q] == pytest.approx(exact, rel=0.02)


def test_merge_equals_latest_table_for_any_cutoff(spark):
    docs = read_match_docs(spark, tables("sf0.01"))
    full = merge.latest_table(docs).collect()
    arrivals = sorted(r.arrived for r in docs.select("arrived").collect())
    for cutoff in [arrivals[0], arrivals[len(arrivals) // 3], arrivals[-1], datetime(2100, 1, 1, tzinfo=timezone.utc)]:
        got = merge.merge_revised_matches(spark, tables("sf0.01"), cutoff)
        assert_same_rows(got.collect(), full)


def test_merge_ignores_updates_older_than_the_target(spark):
    from pyspark.sql import functions as F
    docs = read_match_docs(spark, tables("sf0.01"))
    arrivals = sorted(r.arrived for r in docs.select("arrived").collect())
    cutoff = arrivals[len(arrivals) // 2]
    late = docs.filter(F.col("arrived") >= F.lit(cutoff))
    early = docs.filter(F.col("arrived") < F.lit(cutoff))
    # The later files form the target; the earlier ones come in afterwards.
    target = merge.latest_table(late)
    got = merge.merge_by_source(target, early, late.select("source", "arrived", "doc_id"))
    assert_same_rows(got.collect(), merge.latest_table(docs).collect())
