"""Web archives: write pages as WARC records and read archives back in parallel.

Reading cuts files at every place that looks like the start of a record. Some of these
lie inside payloads. Each candidate names its successor: the place
where the next record must start by its own length. Only candidates that the first
record of the file leads to are records. Candidates that follow each other
without a gap form one run, and pointer jumping over runs finds those that are reached
in few rounds, however long the file is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketgraph.llm.common import sized, stored
from wicketgraph.session import run_dir

_MAGIC, _END = "WARC/1.1\r\n", "\r\n\r\n"
#: Equal payloads are stored once from this many bytes on.
REVISIT_BYTES = 1000
_RECORD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _header(name: str, value: Column) -> Column:
    """One header line; none for a null value. Line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in the folder ``path``.

    A null html is an empty payload. Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the largest page_id is stored (with its repeated rows); the others become revisit records that
    refer to it. Pages without an id are always stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"n": F.octet_length("html"), "digest": F.sha1("html")})
    first = rows.filter(F.col("n") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("digest", "holder")
    rows = rows.join(sized(stored(first, "payloads")), "digest", "left").withColumn(
        "refers", F.when((F.col("n") >= revisit_bytes) & (F.col("page_id") < F.col("holder")), F.col("holder")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit(_END))
    block = F.when(F.col("refers").isNull(), F.concat(http, "html")).otherwise(http)
    record = F.concat(
        F.lit(_MAGIC), F.when(F.col("refers").isNull(), "WARC-Type: response\r\n").otherwise("WARC-Type: revisit\r\n"),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers", F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(_END), "block")
    rows.withColumn("block", block).select(record).write.option("lineSep", _END).text(path)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block as far as it is there, and length of a record up to its successor; ``data`` follows the magic."""
    head, gap, block = data.partition(_END.encode())
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    length = headers.get("Content-Length", "")
    if not gap or not (length.isascii() and length.isdigit()):
        return None
    return headers, block[: int(length)], len(_MAGIC) + len(head) + int(length) + 2 * len(_END)


def _record(headers: dict[str, str], block: bytes) -> tuple[str | None, str | None, str | None, int, str]:
    """Record id, type, reference, payload bytes and SHA-1; a revisit has the last two from its headers."""
    http, _, payload = block.partition(_END.encode())
    kind = headers.get("WARC-Type")
    size, digest = len(payload), sha1(payload).hexdigest()
    if kind == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0] or 0)
        digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    return headers.get("WARC-Record-ID"), kind, headers.get("WARC-Refers-To"), size, digest


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files' text between magics, with file and split, in the order of the files."""
    return spark.read.option("lineSep", _MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with its place in the split, successor and run; and the record if it is whole."""
    place, run, due, split = 0, 0, -1, None
    for batch in batches:
        rows = []
        for file, start, value in zip(batch["file"].to_pylist(), batch["split"].to_pylist(), batch["value"].cast(
                pa.large_binary()).to_pylist(), strict=True):
            if split != (file, start):
                place, run, due, split = 0, 0, -1, (file, start)
            found = parse_record(value)
            at = place - len(_MAGIC)
            if at != due:
                run = at
            due = at + found[2] if found else -1
            whole = found is not None and len(found[1]) == int(found[0]["Content-Length"])
            rows.append((file, start, at, len(value) + len(_MAGIC), run, due if found else None, whole,
                         *(_record(*found[:2]) if whole else (None,) * 5)))
            place += len(value) + len(_MAGIC)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


_TYPES = [pa.string(), *[pa.int64()] * 5, pa.bool_(), *[pa.string()] * 3, pa.int64(), pa.string()]
_NAMES = ["file", "split", "at", "size", "run", "next", "whole", *(c.split()[0] for c in _RECORD.split(", "))]


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, run, entry) of the runs that the start of each file leads to, and where they are entered."""
    ends = candidates.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    targets = candidates.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    links = stored(ends.join(targets, ["file", "next"]).select("file", "run", "to", F.col("next").alias("entry")), "runs")
    reached = stored(candidates.filter("at = 0").select("file", "run").distinct(), "reached")
    jumps, known, before = links.select("file", "run", "to"), reached.count(), 0
    while known > before:
        onward = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = stored(reached.union(onward).distinct(), "reached")
        jumps = stored(jumps.join(jumps.toDF("file", "to", "further"), ["file", "to"]).select(
            "file", "run", F.col("further").alias("to")), "jumps")
        before, known = known, reached.count()
    entered = links.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
    starts = candidates.filter("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    return entered.union(starts).groupBy("file", "run").agg(F.min("entry").alias("entry"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: file, at (byte offset), record_id, record_type, refers_to,
    payload_bytes and payload_digest (hexadecimal SHA-1).

    Files are uncompressed and hold UTF-8 text. Text inside a payload that looks like a record is not one. A file that
    does not start with a record has none, and a record that the end of the file cuts off is left out.
    """
    pieces = _pieces(spark, path)
    found = stored(pieces.mapInArrow(_candidates, (
        f"file string, split long, at long, size long, run long, next long, whole boolean, {_RECORD}")), "candidates")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.groupBy("file", "split").agg(F.sum("size").alias("size")).select(
        "file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    bases = sized(stored(bases, "splits"))
    placed = stored(found.join(bases, ["file", "split"]).withColumns(
        {c: F.col(c) + F.col("base") for c in ("at", "run", "next")}).filter("at >= 0"), "placed")
    real = F.col("next").isNotNull() & F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    judged = stored(placed.join(sized(_reached(placed.filter("next is not null"))), ["file", "run"], "left").withColumn(
        "real", real), "judged")
    fields = ["file", "at", *_NAMES[7:]]
    records = judged.filter("real and whole").select(*fields)
    if judged.filter("real and not whole").isEmpty():
        return records

    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    parts = judged.filter("not (real and whole)").select("file", "split", (F.col("at") - F.col("base")).alias("local"), "at",
                                                         owner.alias("owner"))
    texts = pieces.mapInArrow(_located, "file string, split long, local long, value string").join(
        sized(stored(parts.filter("owner is not null"), "parts")), ["file", "split", "local"])
    joined = texts.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts")).select(
        "file", F.col("owner").alias("at"), F.array_join("parts.value", _MAGIC).alias("value"))
    return records.union(joined.mapInArrow(_rejoined, f"file string, at long, {_RECORD}"))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces again, each with its place in the split."""
    place, split = 0, None
    for batch in batches:
        places = []
        for key, size in zip(zip(batch["file"].to_pylist(), batch["split"].to_pylist(), strict=True), pa.compute.binary_length(
                batch["value"]).to_pylist(), strict=True):
            place, split = place if key == split else 0, key
            places.append(place - len(_MAGIC))
            place += size + len(_MAGIC)
        yield pa.RecordBatch.from_arrays([batch["file"], batch["split"], pa.array(places, pa.int64()), batch["value"]],
                                         ["file", "split", "local", "value"])


def _rejoined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file, at, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = parse_record(value.encode())
            if found and len(found[1]) == int(found[0]["Content-Length"]):
                rows.append((file, at, *_record(*found[:2])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [
                pa.string(), pa.int64(), *_TYPES[7:]], strict=True)], ["file", "at", *_NAMES[7:]])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and return what the records say."""
    path = run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)

    def number(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_warc(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                         number("refers_to").alias("refers_to"))
