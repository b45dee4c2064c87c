"""Upserting late and revised match files into a delivery table keyed by source.

The table holds, for each source, the deliveries of its latest version
(greatest arrived, then doc_id). A merge replaces a source's rows by those of
its newest incoming version, or removes them when that version is rejected.
Plain Parquet has no in-place update, so the merged table is written as a new
table: the unchanged rows (an anti-join on source) plus the new versions'
rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas, session
from wicketgraph.operators import ingest as I
from wicketgraph.plans.ingest import spread

TABLE_COLUMNS = ["source", "doc_id", *schemas.DELIVERY_COLUMNS]


def latest_table(docs: DataFrame) -> DataFrame:
    """Deliveries of each source's latest version, when that version is accepted.

    Every document is parsed where it is read; only the extracted deliveries
    of the latest versions are kept, so no document text moves.
    """
    parsed = I.parse_matches(spread(docs))
    return I.keep_latest(I.extract_deliveries(parsed, ["source", "doc_id"]), docs).select(*TABLE_COLUMNS)


def merge_by_source(target: DataFrame, updates: DataFrame, target_versions: DataFrame | None = None) -> DataFrame:
    """``target`` with every source in ``updates`` replaced by its newest update version.

    A source whose newest update is rejected loses its rows. With
    ``target_versions`` (source, arrived, doc_id of the files behind the
    target), a source is replaced only when its newest update is newer than
    its newest target version, so older or repeated files change nothing;
    without it, every update is taken to be newer.
    """
    newest = updates.groupBy("source").agg(F.max(F.struct("arrived", "doc_id")).alias("u"))
    if target_versions is not None:
        current = target_versions.groupBy("source").agg(F.max(F.struct("arrived", "doc_id")).alias("t"))
        newest = newest.join(current, "source", "left").filter(F.col("t").isNull() | (F.col("u") > F.col("t")))
    touched = newest.select("source").hint("shuffle_hash")
    kept = target.join(touched, "source", "left_anti")
    fresh = latest_table(updates).join(touched, "source", "left_semi")
    return kept.select(*TABLE_COLUMNS).unionByName(fresh.select(*TABLE_COLUMNS))


def median_arrival(docs: DataFrame) -> datetime:
    """The approximate median ``arrived`` (a bounded quantile sketch, not a sort); the epoch when there is none."""
    micros = docs.agg(F.percentile_approx(F.unix_micros("arrived"), 0.5, 10_000).alias("m")).first()["m"]
    return datetime.fromtimestamp((micros or 0) / 1_000_000, tz=timezone.utc)


def merge_revised_matches(spark: SparkSession, tables_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Build the table from files received before ``cutoff``, then merge the later ones.

    The result equals the latest-version table over all files, whatever the cutoff.
    """
    docs = session.read_match_docs(spark, tables_dir)
    cutoff = cutoff or median_arrival(docs)
    run = session.run_dir(spark, "merge")
    before = docs.filter(F.col("arrived") < F.lit(cutoff))
    after = docs.filter(F.col("arrived") >= F.lit(cutoff))
    latest_table(before).write.mode("overwrite").parquet(f"{run}/target")
    target = spark.read.parquet(f"{run}/target")
    versions = before.select("source", "arrived", "doc_id")
    merge_by_source(target, after, versions).write.mode("overwrite").parquet(f"{run}/merged")
    return spark.read.parquet(f"{run}/merged")
