"""Structured Streaming over received match files.

The received-files stream carries (doc_id, source, arrived, body). Three
streaming jobs read it:

* :func:`start_incremental_ingest` keeps the delivery table of the latest
  version of each source. Every micro-batch writes its parsed deliveries, its
  version records and its quarantine rows to folders named by the batch id,
  so a replayed batch overwrites its own output and a restart from the
  checkpoint neither loses nor repeats a file. The current table is the
  delivery log restricted to each source's latest accepted version
  (:func:`current_deliveries`); :func:`compact_deliveries` writes it as a
  snapshot from which later reads start.
* :func:`start_reject_counts` counts files, rejects and re-deliveries per
  arrival day.
* :func:`start_daily_ingest` keeps per-match-date totals over the latest
  version of each source.

The last two keep their state in Spark's state store through
``applyInPandasWithState``: per source (or per source and body) only a few
numbers are kept, never the documents, and each batch emits signed deltas
that are summed per day. Results do not depend on how the stream is cut into
batches, on arrival order, or on where it is stopped and restarted.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wicketgraph import schemas
from wicketgraph.operators import ingest as I
from wicketgraph.plans.ingest import spread

LOG_DDL = "source string, doc_id bigint, arrived timestamp, " + schemas.DELIVERIES_DDL + ", batch bigint"
TABLE_DDL = "source string, doc_id bigint, " + schemas.DELIVERIES_DDL
VERSIONS_DDL = "source string, doc_id bigint, arrived timestamp, accepted boolean, batch bigint"
QUARANTINE_DDL = "doc_id bigint, source string, match_date string, reason string"


def match_doc_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Received files as a stream from Parquet files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(schemas.MATCH_DOCS_DDL).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    """The folder one micro-batch writes under ``root``; a replay of the batch overwrites it."""
    return f"{root}/{batch_id:012d}"


def read_batches(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """All per-batch folders under ``root`` with a declared schema (empty when none yet)."""
    found = try_read_batches(spark, root, ddl)
    return found if found is not None else spark.createDataFrame([], ddl)


def try_read_batches(spark: SparkSession, root: str, ddl: str) -> DataFrame | None:
    """All per-batch folders under ``root``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(ddl).parquet(f"{root}/*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _start(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Latest version of each source.

def start_incremental_ingest(docs: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Stream received files into the delivery log, version records and quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_matches(spread(batch)).persist()
        try:
            I.extract_deliveries(parsed, ["source", "doc_id", "arrived"]).withColumn(
                "batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                batch_folder(f"{out_dir}/log", batch_id))
            I.rejected_matches(parsed, ["doc_id", "source"]).write.mode("overwrite").parquet(
                batch_folder(f"{out_dir}/quarantine", batch_id))
            # Last, as a batch counts as complete once its version records are there.
            parsed.select("source", "doc_id", "arrived", F.col("reason").isNull().alias("accepted"),
                          F.lit(batch_id).cast("bigint").alias("batch")).write.mode(
                "overwrite").parquet(batch_folder(f"{out_dir}/versions", batch_id))
        finally:
            parsed.unpersist()

    return _start(docs, handle, checkpoint, available_now=available_now)


def latest_accepted(versions: DataFrame) -> DataFrame:
    """``doc_id`` of each source's latest version (arrived, then doc_id) when it is accepted."""
    latest = versions.groupBy("source").agg(F.max(F.struct("arrived", "doc_id", "accepted")).alias("v"))
    return latest.filter(F.col("v.accepted")).select(F.col("v.doc_id").alias("doc_id"))


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """Batch id of the newest snapshot under ``out_dir``, or None."""
    index = try_read_batches(spark, f"{out_dir}/snapshot_index", "as_of bigint")
    return None if index is None else index.agg(F.max("as_of")).first()[0]


def current_deliveries(spark: SparkSession, out_dir: str, up_to: int | None = None) -> DataFrame:
    """The delivery table now: rows of each source's latest version, if that version is accepted.

    Rows come from the newest snapshot (see :func:`compact_deliveries`) and
    from the delivery log of the batches after it; a semi-join on the latest
    accepted ``doc_id`` per source keeps only current versions. ``up_to``
    limits the batches read to those with an id at most ``up_to``.
    """
    log = read_batches(spark, f"{out_dir}/log", LOG_DDL)
    versions = read_batches(spark, f"{out_dir}/versions", VERSIONS_DDL)
    if up_to is not None:
        log = log.filter(F.col("batch") <= F.lit(up_to))
        versions = versions.filter(F.col("batch") <= F.lit(up_to))
    keep = latest_accepted(versions)
    as_of = latest_snapshot(spark, out_dir)
    rows = log.select("source", "doc_id", *schemas.DELIVERY_COLUMNS) if as_of is None else (
        spark.read.schema(TABLE_DDL).parquet(f"{out_dir}/snapshots/{as_of:012d}").unionByName(
            log.filter(F.col("batch") > F.lit(as_of)).select("source", "doc_id", *schemas.DELIVERY_COLUMNS)))
    return rows.join(keep.hint("shuffle_hash"), "doc_id", "left_semi").select("source", "doc_id", *schemas.DELIVERY_COLUMNS)


def current_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file the stream set aside, with its date and reason."""
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_DDL)


def compact_deliveries(spark: SparkSession, out_dir: str) -> int | None:
    """Write the delivery table as of the newest written batch as a snapshot; returns its batch id.

    Later reads start from it, so old versions in the log are never read
    again. It only adds files (the index entry last), so a failed compaction
    leaves the earlier state readable.
    """
    versions = read_batches(spark, f"{out_dir}/versions", VERSIONS_DDL)
    as_of = versions.agg(F.max("batch")).first()[0]
    if as_of is None:
        return None
    current_deliveries(spark, out_dir, up_to=as_of).write.mode("overwrite").parquet(
        f"{out_dir}/snapshots/{as_of:012d}")
    spark.range(1).select(F.lit(as_of).cast("bigint").alias("as_of")).write.mode("overwrite").parquet(
        batch_folder(f"{out_dir}/snapshot_index", as_of))
    return as_of


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by :func:`compact_deliveries` (the live view when none yet)."""
    as_of = latest_snapshot(spark, out_dir)
    if as_of is None:
        return current_deliveries(spark, out_dir)
    return spark.read.schema(TABLE_DDL).parquet(f"{out_dir}/snapshots/{as_of:012d}")


# Files, rejects and re-deliveries per arrival day.

_COPY_EVENTS_DDL = "arrival_date date, files bigint, rejected bigint, firsts bigint"
_COPY_STATE_DDL = "first_us bigint, first_doc bigint, first_day date"


def _day(us: int) -> date:
    return datetime.fromtimestamp(us / 1_000_000, tz=timezone.utc).date()


def _copy_events(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (source, body): count files and rejects per arrival day, and track the earliest copy.

    The earliest copy (arrived, then doc_id) is the one first delivery; every
    other copy is a re-delivery. When an earlier copy turns up late, the
    former first copy's day gains a re-delivery: emitted as firsts -1 there
    and +1 on the new first copy's day. Input chunks are folded one at a time
    and the output has one row per day touched, so a source re-sent very many
    times costs little memory.
    """
    per_day: dict = {}
    best = None
    for pdf in pdfs:
        days = pd.to_datetime(pdf["arrived_us"], unit="us", utc=True).dt.date
        counts = pd.DataFrame({"d": days, "f": 1, "r": pdf["rejected"].astype("int64")}).groupby("d").sum()
        for day, row in counts.iterrows():
            f, r = per_day.get(day, (0, 0))
            per_day[day] = (f + int(row["f"]), r + int(row["r"]))
        first = pdf.sort_values(["arrived_us", "doc_id"]).iloc[0]
        cand = (int(first["arrived_us"]), int(first["doc_id"]))
        best = cand if best is None or cand < best else best
    firsts: dict = {}
    if state.exists:
        first_us, first_doc, first_day = state.get
        if best < (first_us, first_doc):
            firsts[first_day] = firsts.get(first_day, 0) - 1
            firsts[_day(best[0])] = firsts.get(_day(best[0]), 0) + 1
            state.update((best[0], best[1], _day(best[0])))
    else:
        firsts[_day(best[0])] = 1
        state.update((best[0], best[1], _day(best[0])))
    days = sorted(set(per_day) | set(firsts))
    yield pd.DataFrame({
        "arrival_date": days,
        "files": [per_day.get(d, (0, 0))[0] for d in days],
        "rejected": [per_day.get(d, (0, 0))[1] for d in days],
        "firsts": [firsts.get(d, 0) for d in days],
    }).astype({"files": "int64", "rejected": "int64", "firsts": "int64"})


def start_reject_counts(docs: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream per-arrival-day deltas of files, rejects and first copies to ``out_dir``."""
    summary = I.parse_matches(docs.withColumn("body_sha", F.sha2(F.col("body"), 256))).select(
        "source", "body_sha", "doc_id", F.unix_micros("arrived").alias("arrived_us"),
        F.col("reason").isNotNull().alias("rejected"))
    events = summary.groupBy("source", "body_sha").applyInPandasWithState(
        _copy_events, _COPY_EVENTS_DDL, _COPY_STATE_DDL, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("arrival_date").agg(*[F.sum(c).alias(c) for c in ["files", "rejected", "firsts"]]).write.mode(
            "overwrite").parquet(batch_folder(out_dir, batch_id))

    return _start(events, handle, checkpoint, available_now=available_now)


def reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival day: files received, files rejected, and re-deliveries of an earlier copy."""
    deltas = read_batches(spark, out_dir, _COPY_EVENTS_DDL)
    totals = deltas.groupBy("arrival_date").agg(*[F.sum(c).alias(c) for c in ["files", "rejected", "firsts"]])
    return totals.filter(F.col("files") > 0).select(
        "arrival_date", F.col("files").cast("bigint").alias("n_files"),
        F.col("rejected").cast("bigint").alias("n_rejected"),
        (F.col("files") - F.col("firsts")).cast("bigint").alias("n_redelivered"))


# Matches and deliveries per match date over each source's latest version.

_DAILY_EVENTS_DDL = "match_date string, sources bigint, deliveries bigint, legal bigint, runs bigint, runs_n bigint"
_DAILY_STATE_DDL = ("arrived_us bigint, doc_id bigint, accepted boolean, match_date string, "
                    "deliveries bigint, legal bigint, runs bigint, runs_n bigint")
_MEASURES = ["deliveries", "legal", "runs", "runs_n"]


def _daily_events(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per source: when a newer version arrives, retract the old one's counts and add the new one's.

    Only the newest version of the batch matters, so chunks are folded to
    their newest row one at a time.
    """
    new = None
    for pdf in pdfs:
        top = pdf.sort_values(["arrived_us", "doc_id"]).iloc[-1]
        if new is None or (int(top["arrived_us"]), int(top["doc_id"])) > (int(new["arrived_us"]), int(new["doc_id"])):
            new = top
    cand = (int(new["arrived_us"]), int(new["doc_id"]))
    old = state.get if state.exists else None
    if old is not None and cand <= (old[0], old[1]):
        return
    out = []

    def contribution(sign: int, accepted, match_date, values):
        if accepted and int(values[0]) > 0:
            out.append({"match_date": match_date, "sources": sign,
                        **{m: sign * int(v) for m, v in zip(_MEASURES, values)}})

    if old is not None:
        contribution(-1, old[2], old[3], old[4:])
    contribution(1, bool(new["accepted"]), new["match_date"], [new[m] for m in _MEASURES])
    state.update((cand[0], cand[1], bool(new["accepted"]), new["match_date"],
                  *[int(new[m]) for m in _MEASURES]))
    if out:
        yield pd.DataFrame(out, columns=["match_date", "sources", *_MEASURES])


def start_daily_ingest(docs: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Stream per-match-date deltas over the latest version of each source to ``out_dir``."""
    parsed = I.parse_matches(docs)
    balls = F.col("deliveries")
    summary = parsed.select(
        "source", "doc_id", F.unix_micros("arrived").alias("arrived_us"),
        F.col("reason").isNull().alias("accepted"), "match_date",
        F.coalesce(F.size(balls), F.lit(0)).cast("bigint").alias("deliveries"),
        F.size(F.filter(balls, lambda d: ~d["is_wide"] & ~d["is_noball"])).cast("bigint").alias("legal"),
        F.aggregate(balls, F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(d["runs_total"], F.lit(0))
                    ).alias("runs"),
        F.size(F.filter(balls, lambda d: d["runs_total"].isNotNull())).cast("bigint").alias("runs_n"),
    )
    events = summary.groupBy("source").applyInPandasWithState(
        _daily_events, _DAILY_EVENTS_DDL, _DAILY_STATE_DDL, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("match_date").agg(*[F.sum(c).alias(c) for c in ["sources", *_MEASURES]]).write.mode(
            "overwrite").parquet(batch_folder(out_dir, batch_id))

    return _start(events, handle, checkpoint, available_now=available_now)


def daily_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per match date: distinct sources, deliveries, legal balls and runs of the current table."""
    deltas = read_batches(spark, out_dir, _DAILY_EVENTS_DDL)
    totals = deltas.groupBy("match_date").agg(*[F.sum(c).alias(c) for c in ["sources", *_MEASURES]])
    return totals.filter(F.col("sources") > 0).select(
        "match_date", F.col("sources").cast("bigint").alias("n_sources"),
        F.col("deliveries").cast("bigint").alias("n_deliveries"), F.col("legal").cast("bigint").alias("n_legal"),
        F.when(F.col("runs_n") > 0, F.col("runs")).cast("bigint").alias("runs"))
