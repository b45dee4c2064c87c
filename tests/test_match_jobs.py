"""Run values, chase forecasts and edge changes from received match files."""

import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of, tables
from wicketgraph import schemas, session
from wicketgraph.operators import changes, chases, ingest, matchups
from wicketgraph.plans import merge, scorecards


# Players and matches are invented for these tests.
def _ball(batter="Ann", bowler="Bo", runs=0, out=False):
    return {"batter": batter, "bowler": bowler, "runs": {"batter": runs, "total": runs}} | (
        {"wickets": [{"kind": "bowled", "player_out": batter}]} if out else {})


def _match(first, second=None, **info):
    innings = [{"overs": [{"over": i, "deliveries": balls} for i, balls in enumerate(side)]} for side in (first, second) if side is not None]
    return json.dumps({"info": {"dates": ["2020-01-01"], "match_type": "T20"} | info, "innings": innings})


def _docs(spark, bodies):
    return spark.createDataFrame([(i, f"file-{i}", datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)], schemas.MATCH_DOCS_DDL)


def _expected_values(balls, role):
    """Values by plain loops over each file's first innings."""
    files = defaultdict(list)
    for b in sorted(balls, key=lambda b: b.ball):
        if b.innings == 1:
            files[b.doc_id].append(b)
    positions, to_come = {}, defaultdict(list)
    for doc_id, innings in files.items():
        fallen = 0
        for i, b in enumerate(innings):
            positions[doc_id, i] = (b.match_type, b.over, fallen)
            to_come[positions[doc_id, i]].append(sum(x.runs_total or 0 for x in innings[i:]))
            fallen += b.is_wicket
    expected = {p: sum(v) / len(v) for p, v in to_come.items()}
    found = defaultdict(lambda: [0, 0, 0.0])
    for doc_id, innings in files.items():
        for i, b in enumerate(innings):
            after = expected[positions[doc_id, i + 1]] if i + 1 < len(innings) else 0
            row = found[b[role]]
            row[0] += 1
            row[1] += b.runs_batter or 0
            row[2] += (b.runs_total or 0) + after - expected[positions[doc_id, i]]
    return {k: pytest.approx(v, abs=1e-6) for k, v in found.items()}


def test_run_values_equal_plain_loops(spark):
    odd = _match([[_ball(runs=4), _ball(None, None, None), _ball(out=True)], [], [_ball("Cy", runs=1)]], [[_ball(runs=6)]], match_type=None)
    docs = session.read_match_docs(spark, tables("sf0.001")).union(
        _docs(spark, [odd, odd, _match([])]).withColumn("doc_id", -1 - F.col("doc_id")))
    balls = ingest.extract_detailed_deliveries(ingest.parse_matches(docs, detail=True), ["doc_id"])
    out = session.run_dir(spark, "run-value-test")
    scorecards.write_run_values(balls, out)
    rows = balls.collect()
    for role in ("batter", "bowler"):
        found = {r[role]: [r.balls, r.runs, r.run_value] for r in spark.read.parquet(f"{out}/{role}s").collect()}
        assert found == _expected_values(rows, role)


def test_state_of_a_chase_after_each_over(spark):
    first = [[_ball(runs=4), _ball(runs=3)]]
    second = [[_ball(runs=2), _ball(out=True)], [], [_ball(runs=None), _ball(runs=6)]]
    docs = _docs(spark, [_match(first, second), _match(first, second, match_type="Test"), _match(first),
                         _match([], [[_ball()]]), _match(first, second, dates=None), _match(first, [])])
    found = chases.chase_overs(ingest.parse_matches(docs, detail=True)).select(
        "source", "over_no", "runs_needed", "wickets_lost", "chase_won")
    assert_same_rows(found.collect(), [
        ("file-0", 1, 6, 1, True), ("file-0", 2, 6, 1, True), ("file-0", 3, 0, 1, True), ("file-3", 1, 1, 0, False)])


def test_chase_forecasts_beat_even_odds(spark):
    docs = session.read_match_docs(spark, tables("sf0.1"))
    out = session.run_dir(spark, "chases-test")
    ingest.keep_latest(chases.chase_overs(ingest.parse_matches(docs.repartition(8), detail=True)), docs).write.parquet(out)
    overs = spark.read.parquet(out)
    later = overs.filter("match_date >= '2024-01-01'")
    model = chases.fit_chases(overs.filter("match_date < '2024-01-01'"))
    model.save(f"{out}-model")
    forecasts = chases.forecast_chases(PipelineModel.load(f"{out}-model"), later)
    assert forecasts.count() == later.filter("runs_needed > 0").count()
    assert forecasts.filter("win_probability is null or win_probability not between 0 and 1").isEmpty()
    error = chases.forecast_error(forecasts).first()
    assert error.forecast_error <= 0.8 * error.constant_error
    assert chases.forecast_chases(chases.fit_chases(overs.limit(0)), later).isEmpty()


def test_forecasts_are_the_models_own_without_functions_in_the_plan(spark):
    rows = [("T20", n % 18 + 1, 20 + n * 7 % 90, n % 9, n % 3 > 0) for n in range(60)]
    overs = spark.createDataFrame(rows, "match_type string, over_no long, runs_needed long, wickets_lost long, chase_won boolean").withColumn(
        "source", F.concat(F.lit("file-"), F.col("runs_needed").cast("string")))
    model = chases.fit_chases(overs)
    found = chases.forecast_chases(model, overs)
    expected = [r.probability[1] for r in model.transform(chases.with_features(overs)).collect()]
    assert [r.win_probability for r in found.collect()] == pytest.approx(expected, rel=1e-12)
    assert "UDF" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("published", [datetime(2000, 1, 1), datetime(2018, 6, 1), datetime(2024, 1, 1), datetime(2100, 1, 1)])
def test_changes_equal_the_difference_of_both_edge_lists(spark, published):
    docs = session.read_match_docs(spark, tables("sf0.01"))
    published = published.replace(tzinfo=timezone.utc)

    def edges(some):
        found = matchups.matchup_edges(matchups.pair_totals(matchups.legal_deliveries(merge.latest_table(some)))).collect()
        return {(e.src, e.dst): e for e in found}

    old, new = edges(docs.filter(F.col("arrived") < F.lit(published))), edges(docs)
    expected = []
    for pair in old.keys() | new.keys():
        a, b = old.get(pair), new.get(pair)
        if a != b:
            both = [(a and a[c], b and b[c]) for c in ("balls_faced", "runs_scored", "dismissals", "dominance_score")]
            expected.append((*pair, "added" if a is None else "removed" if b is None else "changed", *sum(both, ())))
    assert_same_rows(rows_of(scorecards.matchup_changes(spark, tables("sf0.01"), published)), expected)


def test_a_file_that_loses_its_match_removes_edges(spark):
    many = _match([[_ball(runs=1)] * 12])
    rows = [(1, "a", datetime(2024, 1, 1), many), (2, "b", datetime(2024, 1, 1), many), (3, "a", datetime(2024, 2, 1), "null"),
            (4, "b", datetime(2024, 2, 1), many)]
    docs = spark.createDataFrame(rows, schemas.MATCH_DOCS_DDL)
    deliveries = ingest.extract_deliveries(ingest.parse_matches(docs), ["doc_id"])
    versions = changes.file_versions(docs, datetime(2024, 1, 15, tzinfo=timezone.utc))
    assert_same_rows(changes.edge_changes(deliveries, versions).collect(), [("Ann", "Bo", "changed", 24, 12, 24, 12, 0, 0, 1.0, 1.0)])
    alone = docs.filter("source = 'a'")
    gone = changes.edge_changes(deliveries, changes.file_versions(alone, datetime(2024, 1, 15, tzinfo=timezone.utc)))
    assert_same_rows(gone.collect(), [("Ann", "Bo", "removed", 12, None, 12, None, 0, None, 1.0, None)])
