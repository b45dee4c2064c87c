"""Repeated loads and adjusted ratings against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of, tables
from wicketgraph import schemas, session
from wicketgraph.operators import loads, ratings
from wicketgraph.plans import analysis


def _deliveries(spark, rows, columns):
    few = spark.createDataFrame(rows, columns)
    types = dict(c.split() for c in schemas.DELIVERIES_DDL.split(", "))
    return few.select(*(F.col(c) if c in few.columns else F.lit(None).cast(types[c]).alias(c) for c in schemas.DELIVERY_COLUMNS))


def _without_repeats(deliveries):
    possible = loads.possible_loads(deliveries)
    copies = loads.row_copies(deliveries, possible)
    found = loads.match_loads(possible, copies)
    return found, loads.one_load(deliveries, found, copies)


def test_matches_loaded_twice_and_more(spark):
    rows = ([("twice", None, 1)] * 4 + [("twice", None, 2)] * 2 + [("once", "x", 1)] * 4 + [("once", "x", None)] * 3
            + [(None, None, 1)] * 6 + [(None, None, None)] * 12 + [("twice", "x", 1)])
    deliveries = _deliveries(spark, rows, "match_id string, venue string, runs_batter bigint")
    found, kept = _without_repeats(deliveries)
    assert_same_rows(found.select("match_id", "venue", "times_loaded", "n_rows", "n_kept").collect(), [
        ("twice", None, 2, 6, 3), ("once", "x", 1, 7, 7), (None, None, 6, 18, 3), ("twice", "x", 1, 1, 1)])
    assert_same_rows(kept.select("match_id", "venue", "runs_batter").collect(), (
        [("twice", None, 1)] * 2 + [("twice", None, 2), ("twice", "x", 1)] + [("once", "x", 1)] * 4
        + [("once", "x", None)] * 3 + [(None, None, 1)] + [(None, None, None)] * 2))
    again, _ = _without_repeats(kept)
    assert again.filter("times_loaded > 1").isEmpty()


def test_no_deliveries_no_loads(spark):
    found, kept = _without_repeats(spark.createDataFrame([], schemas.DELIVERIES_DDL))
    assert found.isEmpty() and kept.isEmpty()


def test_loads_equal_sql(spark, duck):
    _, expected = duck(loads.MATCH_LOADS_SQL, "sf0.01")
    found = analysis.remove_repeated_loads(spark, tables("sf0.01"))
    assert_same_rows(rows_of(found), expected)
    assert not found.filter("times_loaded > 1").isEmpty()


def _solved(pairs, penalty):
    """The ratings from one dense system of equations."""
    total = sum(r.balls for r in pairs)
    mean = sum(r.runs for r in pairs) / total
    players = sorted({("batter", r.batter) for r in pairs} | {("bowler", r.bowler) for r in pairs})
    at = {p: i for i, p in enumerate(players)}
    matrix, above = np.eye(len(players)) * penalty, np.zeros(len(players))
    for r in pairs:
        ends = at["batter", r.batter], at["bowler", r.bowler]
        for i in ends:
            above[i] += r.runs - mean * r.balls
            for j in ends:
                matrix[i, j] += r.balls
    return dict(zip(players, mean + np.linalg.solve(matrix, above)))


@pytest.mark.parametrize("penalty", [100.0, 1.0])
def test_ratings_solve_the_equations(spark, penalty):
    run = session.run_dir(spark, "ratings-test")
    ratings.pair_runs(session.read_deliveries(spark, tables("sf0.01"))).write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    found = {(r.type, r.id): r.adjusted_runs_per_ball for r in ratings.adjusted_ratings(pairs, run, penalty).collect()}
    expected = _solved(pairs.collect(), penalty)
    assert found.keys() == expected.keys()
    assert all(found[p] == pytest.approx(expected[p], rel=1e-3) for p in expected)


def test_ratings_of_separate_groups_and_of_nobody(spark):
    # Two groups of players who never met, one of which never scored; "Cy" bats and bowls.
    pairs = spark.createDataFrame([("Ann", "Bo", 600, 900), ("Cy", "Bo", 6, 0), ("Di", "Cy", 300, 0)],
                                  "batter string, bowler string, balls bigint, runs bigint")
    found = {(r.type, r.id): r.adjusted_runs_per_ball
             for r in ratings.adjusted_ratings(pairs, session.run_dir(spark, "ratings-test")).collect()}
    assert found == pytest.approx(_solved(pairs.collect(), 100.0), rel=1e-3)
    assert ratings.adjusted_ratings(pairs.limit(0), session.run_dir(spark, "ratings-test")).isEmpty()
