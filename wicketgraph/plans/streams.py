"""Streaming jobs over a tables folder, each run until the input is consumed.

Each job streams one table of the folder (``match_docs`` or ``deliveries``)
with ``availableNow``, into a fresh folder under the session's checkpoint
folder, and returns the final table. The same ``start_*`` functions run
continuously when given ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketgraph import session
from wicketgraph.streaming import ingest as SI
from wicketgraph.streaming import matchups as SM


def _run(spark: SparkSession, label: str) -> tuple[str, str]:
    run = session.run_dir(spark, label)
    return f"{run}/out", f"{run}/checkpoint"


def _table(tables_dir: str, name: str) -> str:
    """Path of a table that may be a file or a folder; written as a pattern, as a stream takes a plain path for a folder."""
    return f"{session.table_path(tables_dir, name)[:-1]}[t]"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SI.match_doc_stream(spark, _table(tables_dir, "match_docs"))


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.delivery_stream(spark, _table(tables_dir, "deliveries"))


def incremental_match_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the received files, then write and return the current delivery table."""
    out, ckpt = _run(spark, "ingest-stream")
    SI.start_incremental_ingest(_docs(spark, tables_dir), out, ckpt).awaitTermination()
    SI.compact_deliveries(spark, out)
    return SI.read_snapshot(spark, out)


def streaming_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rejects and re-deliveries per arrival day, from the received files as a stream."""
    out, ckpt = _run(spark, "reject-stream")
    SI.start_reject_counts(_docs(spark, tables_dir), out, ckpt).awaitTermination()
    return SI.reject_counts(spark, out)


def streaming_daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources, deliveries, legal balls and runs per match date over the latest versions, streamed."""
    out, ckpt = _run(spark, "daily-stream")
    SI.start_daily_ingest(_docs(spark, tables_dir), out, ckpt).awaitTermination()
    return SI.daily_ingest(spark, out)


def _pairs_run(spark: SparkSession, tables_dir: str) -> str:
    out, ckpt = _run(spark, "pair-stream")
    SM.start_pair_totals(_deliveries(spark, tables_dir), out, ckpt).awaitTermination()
    return out


def streaming_matchup_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup edges kept current from running pair totals over the delivery stream."""
    return SM.current_edges(spark, _pairs_run(spark, tables_dir))


def streaming_bowler_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bowler career totals kept current from the running pair totals."""
    return SM.current_bowler_totals(spark, _pairs_run(spark, tables_dir))


def streaming_quality_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality matchups (no limit) kept current; pairs that stop qualifying drop out."""
    return SM.current_quality_matchups(spark, _pairs_run(spark, tables_dir))
