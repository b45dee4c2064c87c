"""Structured Streaming over deliveries: matchup and bowler totals kept current.

One streaming aggregation keeps the running pair totals (the same additive
measures as :func:`wicketgraph.operators.matchups.pair_totals`) in Spark's
state store, one entry per (batter, bowler). In update mode each micro-batch
emits only the pairs it changed; they are written to a folder named by the
batch id, so a replayed batch overwrites its own output. The current pair
table is the newest row of each pair across batches, and edges, bowler
careers and quality matchups are computed from it exactly as in batch, so a
pair that crosses a threshold appears, and one that stops qualifying is
withdrawn. :func:`compact_pairs` writes the current table as a snapshot;
later reads start from the newest snapshot and read only the batches after
it, so the change log never has to be read whole again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wicketgraph import schemas
from wicketgraph.operators import matchups as M
from wicketgraph.streaming.ingest import batch_folder, latest_snapshot, read_batches

PAIR_LOG_DDL = schemas.PAIR_TOTALS_DDL + ", batch bigint"
_MEASURES = ["runs_scored", "runs_counted", "balls_faced", "dismissals", "wicket_balls", "dot_balls", "fours", "sixes"]


def delivery_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream from Parquet files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(schemas.DELIVERIES_DDL).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_pair_totals(deliveries: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running pair totals over legal deliveries; write each batch's changed pairs."""
    totals = M.pair_totals(M.legal_deliveries(deliveries))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/log", batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _newest(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("src", "dst").agg(F.max_by(F.struct(*_MEASURES), F.col("batch")).alias("t"))
    return newest.select("src", "dst", *[F.col(f"t.{m}").alias(m) for m in _MEASURES])


def current_pairs(spark: SparkSession, out_dir: str, up_to: int | None = None) -> DataFrame:
    """The newest totals of every pair: the latest snapshot plus the batches after it.

    ``up_to`` limits the batches read to those with an id at most ``up_to``.
    """
    log = read_batches(spark, f"{out_dir}/log", PAIR_LOG_DDL)
    if up_to is not None:
        log = log.filter(F.col("batch") <= F.lit(up_to))
    as_of = latest_snapshot(spark, out_dir)
    if as_of is None:
        return _newest(log)
    snapshot = spark.read.schema(schemas.PAIR_TOTALS_DDL).parquet(f"{out_dir}/snapshots/{as_of:012d}")
    rows = snapshot.withColumn("batch", F.lit(as_of).cast("bigint")).unionByName(
        log.filter(F.col("batch") > F.lit(as_of)))
    return _newest(rows)


def compact_pairs(spark: SparkSession, out_dir: str) -> int | None:
    """Write the pair table as of the newest written batch as a snapshot; returns its batch id.

    Run it between triggers or from a scheduled job. It only adds files (the
    index entry last), so a failed compaction leaves the earlier state
    readable, and reads never see a half-written snapshot.
    """
    log = read_batches(spark, f"{out_dir}/log", PAIR_LOG_DDL)
    as_of = log.agg(F.max("batch")).first()[0]
    if as_of is None:
        return None
    current_pairs(spark, out_dir, up_to=as_of).write.mode("overwrite").parquet(
        f"{out_dir}/snapshots/{as_of:012d}")
    spark.range(1).select(F.lit(as_of).cast("bigint").alias("as_of")).write.mode("overwrite").parquet(
        batch_folder(f"{out_dir}/snapshot_index", as_of))
    return as_of


def current_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Matchup edges from the current pair totals."""
    return M.matchup_edges(current_pairs(spark, out_dir))


def current_bowler_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bowler career totals from the current pair totals."""
    return M.bowler_career_stats(current_pairs(spark, out_dir))


def current_quality_matchups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quality matchups (no limit) from the current pair totals."""
    return M.quality_matchups(current_pairs(spark, out_dir))
