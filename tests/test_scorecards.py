"""Scorecards, partnerships and phases on a small made-up match; forecasts on the test tables."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, tables
from wicketgraph import schemas
from wicketgraph.operators import forecast, ingest, names, scorecards
from wicketgraph.plans.scorecards import write_scorecards
from wicketgraph.session import read_deliveries, run_dir

# Invented for this test.
MATCH = {"info": {"dates": ["2024-05-01"], "teams": ["North", "South"], "match_type": "T20"}, "innings": [
    {"team": "North", "overs": [
        {"over": 5, "deliveries": [
            {"batter": "Ann", "non_striker": "Bo", "bowler": "Cy", "runs": {"batter": 4, "total": 4}},
            {"batter": "Ann", "non_striker": "Bo", "bowler": "Cy", "runs": {"extras": 1, "total": 1}, "extras": {"wides": 1}},
            {"batter": "Ann", "non_striker": "Bo", "bowler": "Cy", "runs": {"batter": 6, "extras": 1, "total": 7},
             "extras": {"noballs": 1}}]},
        {"over": 6, "deliveries": [
            {"batter": "Bo", "non_striker": "Ann", "bowler": "Di", "runs": {"batter": 1, "total": 1}},
            {"batter": "Ann", "non_striker": "Bo", "bowler": "Di", "wickets": [{"kind": "run out", "player_out": "Bo"}]},
            {"batter": "Ann", "non_striker": "Eve", "bowler": "Di", "wickets": [{"kind": "run out", "player_out": "Eve"}]},
            {"batter": None, "non_striker": "Ann", "bowler": "Di", "runs": {"batter": 2, "total": 2}}]}]},
    {"team": "South", "overs": [{"over": 20, "deliveries": [{"batter": "Cy", "non_striker": "Cy", "bowler": "Ann"}]}]}]}


@pytest.fixture(scope="module")
def docs(spark):
    old = {**MATCH, "innings": []}
    rows = [(1, "a", datetime(2024, 5, 1), json.dumps(old)), (2, "a", datetime(2024, 5, 2), json.dumps(MATCH)),
            (3, "b", datetime(2024, 5, 2), "[]")]
    return spark.createDataFrame(rows, schemas.MATCH_DOCS_DDL)


@pytest.fixture(scope="module")
def balls(docs):
    return ingest.extract_detailed_deliveries(ingest.parse_matches(docs, detail=True), ["source"])


def test_partnerships(balls):
    assert_same_rows(scorecards.partnerships(balls).collect(), [("Ann", "Bo", 1, 13, 3), ("Ann", "Eve", 1, 0, 1)])


def test_phases(balls):
    got = scorecards.phase_matchup_edges(balls, min_balls=1).select("phase", "src", "dst", "balls_faced", "runs_scored")
    assert_same_rows(got.collect(), [
        ("powerplay", "Ann", "Cy", 1, 4), ("middle", "Ann", "Di", 2, 0), ("middle", "Bo", "Di", 1, 1), ("middle", None, "Di", 1, 2)])


def test_scorecards(spark, docs):
    out = run_dir(spark, "scorecards-test")
    write_scorecards(docs, out)
    cards = spark.read.parquet(f"{out}/batting").select("innings", "batter", "runs", "balls", "fours", "sixes", "how_out")
    assert_same_rows(cards.collect(), [
        (1, "Ann", 10, 4, 1, 1, None), (1, "Bo", 1, 1, 0, 0, "run out"), (1, "Eve", 0, 0, 0, 0, "run out"),
        (1, None, 2, 1, 0, 0, None), (2, "Cy", 0, 1, 0, 0, None)])
    figures = spark.read.parquet(f"{out}/bowling").select("innings", "bowler", "balls", "runs", "wickets")
    assert_same_rows(figures.collect(), [(1, "Cy", 1, 12, 0), (1, "Di", 4, 3, 0), (2, "Ann", 1, 0, 0)])
    totals = spark.read.parquet(f"{out}/innings").select("innings", "batting_team", "runs", "wickets")
    assert_same_rows(totals.collect(), [(1, "North", 15, 2), (2, "South", 0, 0)])
    assert [r.source for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["b"]


def test_one_name_per_player(spark):
    rows = [("Ann Lee", "Bo", "ann  lee"), ("Ann Lee", "bo", None), (None, "Bo", None)]
    few = spark.createDataFrame(rows, "batter string, bowler string, player_out string")
    few = few.select(*(F.col(c) if c in few.columns else F.lit(None).alias(c) for c in schemas.DELIVERY_COLUMNS))
    found = names.with_one_name(few, names.name_variants(few)).select("batter", "bowler", "player_out")
    assert_same_rows(found.collect(), [("Ann Lee", "Bo", "Ann Lee"), ("Ann Lee", "Bo", None), (None, "Bo", None)])


def test_forecast_is_no_worse_than_the_mean(spark):
    balls = forecast.usable_deliveries(read_deliveries(spark, tables("sf0.01")))
    split = "2020-01-01"
    model = forecast.fit_run_rates(balls.filter(F.col("match_date") < split)).cache()
    found = forecast.forecast(model, balls.filter(F.col("match_date") >= split))
    error = forecast.forecast_error(model, found).first()
    assert found.filter("expected_runs_per_ball is null").isEmpty()
    assert error.forecast_error <= error.mean_error * 1.02


def test_forecast_learned_from_nothing_is_empty(spark):
    balls = forecast.usable_deliveries(read_deliveries(spark, tables("sf0.01")))
    assert forecast.forecast(forecast.fit_run_rates(balls.limit(0)), balls).isEmpty()
