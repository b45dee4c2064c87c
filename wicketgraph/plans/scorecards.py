"""Jobs over received match files that need more than the flat delivery table keeps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wicketgraph import session
from wicketgraph.operators import changes as C
from wicketgraph.operators import chases as CH
from wicketgraph.operators import ingest as I
from wicketgraph.operators import run_value as V
from wicketgraph.operators import scorecards as S
from wicketgraph.plans.ingest import spread


def _latest_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = session.read_match_docs(spark, tables_dir)
    parsed = I.parse_matches(spread(docs), detail=True)
    return I.keep_latest(I.extract_detailed_deliveries(parsed, ["doc_id", "source"]), docs)


def phase_matchup_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup edges within the powerplay, the middle and the death overs of T20 and one-day matches."""
    return S.phase_matchup_edges(_latest_balls(spark, tables_dir))


def partnership_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who bats with whom: innings together, runs added and balls of each pair."""
    return S.partnerships(_latest_balls(spark, tables_dir))


def write_scorecards(docs: DataFrame, out_dir: str) -> None:
    """Write the scorecards of each source's latest file under ``out_dir``.

    Writes ``parsed`` (every file, parsed once; all other results read it),
    ``quarantine`` (rejected files with date and reason), ``batting``,
    ``bowling`` and ``innings``.
    """
    spark = docs.sparkSession
    I.parse_matches(spread(docs), detail=True).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    rejected = I.keep_latest(I.rejected_matches(parsed, ["doc_id", "source"]), docs)
    rejected.select("source", "match_date", "reason").write.parquet(f"{out_dir}/quarantine")
    balls = I.keep_latest(I.extract_detailed_deliveries(parsed, ["doc_id", "source"]), docs)
    S.batting_cards(balls).write.parquet(f"{out_dir}/batting")
    S.bowling_figures(balls).write.parquet(f"{out_dir}/bowling")
    S.innings_totals(balls).write.parquet(f"{out_dir}/innings")


def match_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scorecard job over the received files; returns the batting cards."""
    out = session.run_dir(spark, "scorecards")
    write_scorecards(session.read_match_docs(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/batting").select(
        "source", "innings", "match_id", "batting_team", "batter", "runs", "balls", "fours", "sixes", "how_out")


def write_run_values(balls: DataFrame, out_dir: str) -> None:
    """Value every first-innings delivery of detailed deliveries, and write the results under ``out_dir``.

    Writes ``expected`` (runs still to come from every position), ``batters`` and ``bowlers``, besides the
    work tables ``positions`` and ``pairs``.
    """
    spark = balls.sparkSession
    V.innings_positions(balls).write.parquet(f"{out_dir}/positions")
    positions = spark.read.parquet(f"{out_dir}/positions")
    V.expected_runs(positions).write.parquet(f"{out_dir}/expected")
    V.pair_values(positions, spark.read.parquet(f"{out_dir}/expected")).write.parquet(f"{out_dir}/pairs")
    for role in ("batter", "bowler"):
        V.player_values(spark.read.parquet(f"{out_dir}/pairs"), role).write.parquet(f"{out_dir}/{role}s")


def run_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs each batter adds beyond an average innings in the same position."""
    out = session.run_dir(spark, "run-value")
    write_run_values(_latest_balls(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/batters")


def chase_forecast(spark: SparkSession, tables_dir: str, split_date: str = "2024-01-01") -> DataFrame:
    """How likely each side batting second is to win, after every over of matches from ``split_date`` on.

    Learns from the matches before. Writes the model, and its error beside that of a constant 0.5.
    """
    out = session.run_dir(spark, "chases")
    docs = session.read_match_docs(spark, tables_dir)
    I.keep_latest(CH.chase_overs(I.parse_matches(spread(docs), detail=True)), docs).write.parquet(f"{out}/overs")
    overs = spark.read.parquet(f"{out}/overs")
    model = CH.fit_chases(overs.filter(overs["match_date"] < split_date))
    if model is not None:
        model.save(f"{out}/model")
    CH.forecast_chases(model, overs.filter(overs["match_date"] >= split_date)).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    CH.forecast_error(forecasts).write.parquet(f"{out}/error")
    return forecasts


def matchup_changes(spark: SparkSession, tables_dir: str,
                    published: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Matchup edges that files received since ``published`` have added, removed or changed."""
    docs = session.read_match_docs(spark, tables_dir)
    deliveries = I.extract_deliveries(I.parse_matches(spread(docs)), ["doc_id"])
    return C.edge_changes(deliveries, C.file_versions(docs, published))
