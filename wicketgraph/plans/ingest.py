"""Extraction jobs: raw match files to the flat delivery table.

``extract_match_files`` and ``extract_match_archive`` are whole jobs over
files; the functions taking ``(spark, tables_dir)`` run the same operators
over the received-files table ``match_docs`` (one row per received file,
re-deliveries included) and return one result each.

A job parses each document once. The parsed documents feed two writes (the
deliveries and the quarantine), so they are persisted for the job's duration;
a lost executor only recomputes its own partitions from the input files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas, session
from wicketgraph.operators import audit as A
from wicketgraph.operators import ingest as I
from wicketgraph.sources import deliveries as D
from wicketgraph.sources import match_files as MF
from wicketgraph.sources.archives import scan_match_archives


#: Partitions of documents for each split of an input; a compressed split holds up to ten times its size in text.
PARTS_PER_SPLIT = 8


def spread(df: DataFrame, parts_per_split: int = PARTS_PER_SPLIT) -> DataFrame:
    """Deal documents evenly over the cores, in partitions much smaller than the input's splits.

    A table of a few large documents may arrive as one split, and large splits differ in size, which would
    leave cores idle during parsing. Documents are dealt by a hash, as dealing them in turn would sort each split first.

    With one part a split, documents stay where they are read. This suits whole files: Spark packs them by size
    into splits for all cores, so dealing them again only shuffles their text and leaves many tasks with no file.
    """
    if parts_per_split == 1:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, parts_per_split * df.rdd.getNumPartitions()), *df.columns)


def run_counts(parsed: DataFrame) -> list:
    """Aggregate columns counting one extraction run over parsed documents."""
    illegal = F.size(F.filter(F.col("deliveries"), lambda d: d["is_wide"] | d["is_noball"]))
    accepted = F.col("reason").isNull()
    return [
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(~accepted).alias("n_rejected"),
        F.coalesce(F.sum(F.when(accepted, F.size("deliveries"))), F.lit(0)).cast("bigint").alias("n_deliveries"),
        F.coalesce(F.sum(F.when(accepted, illegal)), F.lit(0)).cast("bigint").alias("n_illegal"),
    ]


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """One row: files read, accepted and rejected, deliveries extracted and the illegal ones."""
    return parsed.agg(*run_counts(parsed))


@dataclass
class ExtractResult:
    deliveries_path: str
    quarantine_path: str
    counts: dict

    @property
    def n_deliveries(self) -> int:
        return int(self.counts["n_deliveries"])


def _extract_parsed(parsed: DataFrame, out_dir: str, reject_keys: list[str]) -> ExtractResult:
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen = Observation("extract")
        observed = parsed.observe(seen, *run_counts(parsed))
        deliveries_path, quarantine_path = f"{out_dir}/deliveries", f"{out_dir}/quarantine"
        D.write_deliveries(I.extract_deliveries(observed), deliveries_path)
        I.rejected_matches(parsed, reject_keys).write.mode("overwrite").parquet(quarantine_path)
        return ExtractResult(deliveries_path, quarantine_path, dict(seen.get))
    finally:
        parsed.unpersist()


def extract_match_files(spark: SparkSession, folder: str, out_dir: str) -> ExtractResult:
    """Read a folder of match files, quarantine malformed ones, write the delivery table.

    Writes ``out_dir/deliveries`` (17 columns, replacing earlier output) and
    ``out_dir/quarantine`` (source, match_date, reason), and reports the run's
    counts. A rejected file contributes no deliveries at all; a bad file never
    stops the job.
    """
    files = spread(MF.scan_match_files(spark, folder), parts_per_split=1)
    parsed = I.parse_matches(files.select(F.col("path").alias("source"), F.col("text").alias("body")))
    return _extract_parsed(parsed, out_dir, ["source"])


def extract_match_archive(spark: SparkSession, folder: str, out_dir: str, suffix: str = ".json") -> ExtractResult:
    """Extract from archive files, each one JSON array of matches.

    A file that is not one JSON array is quarantined whole (null position);
    otherwise every element is checked on its own and a rejected element is
    quarantined with its position while the rest of the file still counts.
    """
    elements = spread(scan_match_archives(spark, folder, suffix))
    parsed = I.parse_matches(elements.select(F.col("path").alias("source"), "position", F.col("element").alias("body")))
    parsed = parsed.withColumn("reason", F.when(F.col("position").isNull(), F.lit("not one JSON array"))
                               .otherwise(F.col("reason")))
    return _extract_parsed(parsed, out_dir, ["source", "position"])


def extract_match_lines(spark: SparkSession, path: str, out_dir: str) -> ExtractResult:
    """Extract from a line-per-match dataset (see ``compact_match_files``).

    Unlike whole files, these files split at line boundaries, so any volume
    spreads over the cluster; each line is one match, quarantined with its
    file path and, as ``line``, its whole text.
    """
    lines = MF.scan_match_lines(spark, path).select(F.col("path").alias("source"), F.col("text").alias("line"), "text")
    parsed = I.parse_matches(lines, "text").withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return _extract_parsed(parsed, out_dir, ["source", "line"])


def read_extracted(spark: SparkSession, result: ExtractResult) -> DataFrame:
    return D.read_deliveries(spark, result.deliveries_path)


def read_quarantine(spark: SparkSession, result: ExtractResult) -> DataFrame:
    return spark.read.parquet(result.quarantine_path)


# Queries over the received-files table.

def _parsed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parse_matches(spread(session.read_match_docs(spark, tables_dir)))


def reject_malformed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received file that extraction sets aside whole, with its first date and a reason."""
    return I.rejected_matches(_parsed_docs(spark, tables_dir), ["doc_id", "source"])


def extract_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery of every accepted received file, with the file's ``doc_id``."""
    return I.extract_deliveries(_parsed_docs(spark, tables_dir), ["doc_id"])


def match_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted received file with its match id, attributes and sizes."""
    return I.match_catalog(_parsed_docs(spark, tables_dir), ["doc_id", "source", "arrived"])


def duplicate_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids that two or more sources produce, over each source's latest accepted version."""
    docs = session.read_match_docs(spark, tables_dir)
    catalog = I.match_catalog(I.parse_matches(spread(docs)), ["doc_id", "source"])
    return A.duplicate_match_ids(I.keep_latest(catalog, docs))


def append_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery table and the deliveries extracted from the received files, duplicates kept."""
    extracted = I.extract_deliveries(_parsed_docs(spark, tables_dir))
    return append(session.read_deliveries(spark, tables_dir), extracted)


def append(*runs: DataFrame) -> DataFrame:
    """Multiset union of delivery tables by column name (UNION ALL); nothing is deduplicated."""
    out = runs[0].select(*schemas.DELIVERY_COLUMNS)
    for r in runs[1:]:
        out = out.unionByName(r.select(*schemas.DELIVERY_COLUMNS))
    return out
