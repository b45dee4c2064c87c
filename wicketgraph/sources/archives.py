"""Archive files that hold one JSON array of matches, split into elements by many tasks.

A file is read in byte ranges. What a comma or bracket means depends on all text before it: it may lie
within a string, or deep within an element. Each range is therefore first summed up by how it changes
both, and the states at the ranges' starts follow from these sums. A second reading then cuts each range at
the array's own commas. Only elements that cross a range's end are put together from pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketgraph import session
from wicketgraph.functions import variant as V

#: Where files are cut into rows. A valid array never ends with it, so no row has to tell whether it followed.
_CUT = b"}"
_ESCAPED = re.compile(rb"\\.", re.DOTALL)
_QUOTE = ord('"')
#: By how much a byte changes the depth, and which bytes matter at all.
_STEP = np.zeros(256, np.int8)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1
_MATTERS = _STEP != 0
_MATTERS[list(b'",')] = True
#: White space between JSON values.
_BLANK = " \t\r\n"


def _rows(spark: SparkSession, files: str) -> DataFrame:
    """The files' text between closing braces, with the file, the start of the byte range and the size of the file."""
    return spark.read.option("lineSep", _CUT.decode()).text(files).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"),
        F.col("_metadata.file_block_length").alias("range_bytes"), F.col("_metadata.file_size").alias("file_bytes"),
        F.col("value").cast("binary").alias("value"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes, int]]:
    """Consecutive text of one range, with the closing braces back in place, and the bytes that its rows stand for."""
    last = None
    for batch in batches:
        keys = zip(batch["path"].to_pylist(), batch["range"].to_pylist(), strict=True)
        values = iter(batch["value"].to_pylist())
        for key, same in groupby(keys):
            held = [next(values) for _ in same]
            first_of_file = key != last and key[1] == 0
            yield key, (b"" if first_of_file else _CUT) + _CUT.join(held), sum(map(len, held)) + len(held)
            last = key


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of quotes, commas and brackets, what they are, and whether each follows an odd number of quotes."""
    if b"\\" in text:
        text = _ESCAPED.sub(b"__", text)
    data = np.frombuffer(text, np.uint8)
    places = np.flatnonzero(_MATTERS[data])
    marks = data[places]
    return places, marks, np.bitwise_xor.accumulate(marks == _QUOTE) if len(marks) else np.zeros(0, bool)


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range, whether it has an odd number of quotes, and its change in depth if it starts outside or inside a string."""
    sums: dict[tuple[str, int], list[int]] = {}
    for key, text, _ in _chunks(batches):
        _, marks, odd = _marks(text)
        inside, *depths = sums.setdefault(key, [0, 0, 0])
        steps = _STEP[marks]
        within, outside = int(steps[odd].sum()), int(steps[~odd].sum())
        both = (within, outside) if inside else (outside, within)
        sums[key] = [inside ^ int(odd[-1]) if len(odd) else inside, depths[0] + both[0], depths[1] + both[1]]
    yield pa.RecordBatch.from_pylist(
        [{"path": p, "range": r, "odd": bool(o), "outside": a, "inside": b} for (p, r), (o, a, b) in sums.items()],
        pa.schema([("path", pa.string()), ("range", pa.int64()), ("odd", pa.bool_()), ("outside", pa.int64()), ("inside", pa.int64())]))


def _states(rows: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """Whether each range starts inside a string, and at what depth. Only ranges after a file's first one are listed, which
    are fewer than the tasks that read them."""
    changes = rows.filter("range_bytes < file_bytes").drop("range_bytes", "file_bytes").mapInArrow(
        _changes, "path string, range long, odd boolean, outside long, inside long")
    states = {}
    for path, ranges in groupby(changes.orderBy("path", "range").toLocalIterator(), lambda r: r["path"]):
        inside, depth = False, 0
        for r in ranges:
            if r["range"]:
                states[path, r["range"]] = inside, depth
            depth += r["inside"] if inside else r["outside"]
            inside ^= r["odd"]
    return states


def _segments(rows: DataFrame) -> DataFrame:
    """The files' text between the marks of the outermost array: path, range, nth (in the range), text, closer and bytes.

    ``closer`` is the mark behind the text, null at the end of a range. There, ``bytes`` is the size of the range's rows.
    """
    states = rows.sparkSession.sparkContext.broadcast(_states(rows))  # a few numbers for each task that reads
    schema = pa.schema([("path", pa.string()), ("range", pa.int64()), ("nth", pa.int64()), ("text", pa.string()),
                        ("closer", pa.string()), ("bytes", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, inside, depth, nth, size, pending = None, False, 0, 0, 0, []
        for key, text, n_bytes in _chunks(batches):
            found = []
            if key != current:
                if current:
                    found.append((*current, nth, b"".join(pending), None, size))
                current, nth, size, pending = key, 0, 0, []
                inside, depth = states.value.get(key, (False, 0))
            size += n_bytes
            places, marks, odd = _marks(text)
            steps = np.where(odd == inside, _STEP[marks], 0)
            depths = depth + np.cumsum(steps, dtype=np.int64)
            outermost = (odd == inside) & (marks != _QUOTE) & (depths <= np.where(steps < 0, 0, 1))
            start = 0
            for place in places[outermost].tolist():
                found.append((*key, nth, b"".join([*pending, text[start:place]]), text[place:place + 1], 0))
                start, nth, pending = place + 1, nth + 1, []
            pending.append(text[start:])
            if len(marks):
                inside, depth = inside ^ bool(odd[-1]), int(depths[-1])
            if found:
                yield _batch(found)
        if current:
            yield _batch([(*current, nth, b"".join(pending), None, size)])

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        columns[3:5] = [[v if v is None else v.decode(errors="replace") for v in c] for c in columns[3:5]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return rows.select("path", "range", "value").mapInArrow(
        cut, "path string, range long, nth long, text string, closer string, bytes long")


def _whole(segments: DataFrame) -> DataFrame:
    """The files' segments, numbered in the file and put together where a range ended within one: path, nth, text, closer, is_value."""
    ends = segments.filter("closer is null").select("path", "range", "nth")
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ends.select("path", "range", F.sum("nth").over(before).alias("base")).filter("range > 0")
    piece = F.col("closer").isNull() | ((F.col("range") > 0) & (F.col("nth") == 0))
    # Few files are larger than a range, and ranges are as few as the tasks that read them.
    numbered = segments.withColumn("piece", piece).join(F.broadcast(bases), ["path", "range"], "left").withColumn(
        "nth", F.col("nth") + F.coalesce("base", F.lit(0)))
    joined = numbered.filter("piece").groupBy("path", "nth").agg(
        F.array_sort(F.collect_list(F.struct("range", "text"))).alias("pieces"), F.max("closer").alias("closer")).withColumn(
        "text", F.array_join("pieces.text", ""))
    columns = ["path", "nth", "text", "closer"]
    return numbered.filter("not piece").select(*columns, "is_value").union(joined.select(*columns, V.is_one_value(F.col("text"))))


def _is_array() -> Column:
    """Whether the segments of a file make up one JSON array: nothing before and after it, and a value at each place."""
    blank = F.btrim("text", F.lit(_BLANK)) == ""
    closer, nth, n = F.col("closer"), F.col("nth"), F.count(F.lit(1))
    within = (nth > 0) & closer.isNotNull()
    return ((F.count_if((closer == "[") & (nth == 0) & blank) == 1) & (F.count_if(closer == "]") == 1) & (F.count_if(closer == ",") == n - 3)
            & (F.max(F.when(closer == "]", nth)) == n - 2) & (F.count_if(closer.isNull() & blank) == 1)
            & ((F.count_if(within & ~F.col("is_value")) == 0) | (n == 3) & (F.count_if(within & blank) == 1)))


def scan_match_archives(spark: SparkSession, folder: str, suffix: str = ".json") -> DataFrame:
    """One row per element of the arrays in the files directly in ``folder``: path, file_name, position (from 0) and element.

    An element is its exact text without the white space around it, so a string keeps its quotes and null is ``null``; a key that an
    object repeats spoils nothing. A file that is not exactly one JSON array gives one row with null position and element;
    an empty array gives none, nor does a file of no bytes. The elements are written to the session's shared folder first.
    """
    files = f"{folder.rstrip('/')}/*{suffix}"
    rows = _rows(spark, files)
    path = session.run_dir(spark, "archive-elements")
    _segments(rows).withColumn("is_value", V.is_one_value(F.col("text"))).write.parquet(path)
    segments = spark.read.parquet(path)
    whole = _whole(segments)
    sizes = segments.groupBy("path").agg(F.sum("bytes").alias("bytes"))
    listed = spark.read.format("binaryFile").load(files).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("size"))
    # Each row stands for one byte more than its text. If the last one has no brace behind it, that is one more than the file has.
    judged = listed.join(sizes, "path", "left").join(whole.groupBy("path").agg(_is_array().alias("is_array")), "path", "left").select(
        "path", "file_name", F.coalesce(F.col("is_array") & ~(F.col("size") - F.col("bytes")).isin(0, 3), F.lit(False)).alias("is_array"))
    elements = whole.filter("nth > 0 and closer is not null and is_value").select(
        "path", (F.col("nth") - 1).alias("position"), F.btrim("text", F.lit(_BLANK)).alias("element"))
    found = judged.filter("is_array").join(elements, "path").select("path", "file_name", "position", "element")
    nothing = F.lit(None)
    return found.union(judged.filter("not is_array").select("path", "file_name", nothing.cast("long"), nothing.cast("string")))
