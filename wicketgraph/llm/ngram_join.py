"""Exact similarity join of documents by the Jaccard index of their word shingles.

Each document's shingles are ordered from rare to frequent. Two sets that
reach the threshold must then share a shingle among the first few of both
(their prefixes), so only documents that meet in a prefix shingle are
candidates; set sizes and the shingle's positions rule out most of those, and
the sets of the rest are compared once per pair.

Groups of copies stay linear. Equal sets count as one. Each prefix shingle
first offers one pair per set, with the set that has it foremost, and what
that links is one component. All candidate pairs that still lie across two
components are compared after that, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, sized, stored
from wicketgraph.llm.shingles import shingle_sets
from wicketgraph.operators.graph_algorithms import component_labels

#: Shingles are counted in this many classes by hash, so the counts that order them have a fixed size.
FREQUENCY_CLASSES = 1 << 20
_COUNT_BLOCKS = 256
#: Bits, by hash, that mark the shingles which several sets have: 16 MB. Where bits are shared, some shingles are sent in vain.
SHARED_BITS = 1 << 27
#: Parts by hash in which a set's shingles are counted for the suffix filter.
PARTS = 256
#: Texts whose shingles are handled together.
_TEXTS = 1_000
#: Blocks of bits that shared shingles are looked for in, and shingles that a task sends there at once.
_BIT_BLOCKS, _SENT = 1 << 10, 1_000_000


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts' shingle sets, one after another, and where each begins."""
    for start in range(0, batch.num_rows, _TEXTS):
        rows = batch.slice(start, _TEXTS)
        yield rows, *shingle_sets(rows.column("text").cast(pa.large_binary()).to_pylist(), size)


def _set_ids(shingles: np.ndarray, ends: np.ndarray) -> pa.Array:
    """64-bit names of sets; two different sets among a billion share one with odds of about 3 %."""
    data, ends = memoryview(shingles.tobytes()), (8 * ends).tolist()
    digests = b"".join(blake2b(data[a:b], digest_size=8).digest() for a, b in zip(ends, ends[1:]))
    return pa.array(np.frombuffer(digests, "<i8"))


def _class_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_CLASSES)).astype(np.int64)


def _class_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each class. Tasks send their counts as few packed blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_CLASSES, np.int64)
        for batch in batches:
            for _, shingles, _ in _shingle_sets(batch, size):
                counts += np.bincount(_class_of(shingles), minlength=FREQUENCY_CLASSES)
        blocks = counts.astype(np.uint32).reshape(_COUNT_BLOCKS, -1)
        found = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([blocks[i].tobytes() for i in found], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [v.tobytes() for v in sums.values()], pa.binary())], ["block", "counts"])

    layout = "block long, counts binary"
    rows = docs.select("text").mapInArrow(count, layout).repartition("block").mapInArrow(add, layout).toLocalIterator()
    counts = np.zeros((_COUNT_BLOCKS, FREQUENCY_CLASSES // _COUNT_BLOCKS), np.int64)
    for row in rows:
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def _part_sizes(shingles: np.ndarray, owner: np.ndarray, sets: int) -> pa.Array:
    """How many shingles of each set lie in each part, one byte each, at most 255."""
    parts = owner * PARTS + (shingles >> np.uint64(56)).astype(np.int64)
    sizes = np.minimum(np.bincount(parts, minlength=sets * PARTS), 255).astype(np.uint8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARTS), sets, [None, pa.py_buffer(sizes)]).cast(pa.binary())


def _rarest(shingles: np.ndarray, ends: np.ndarray, keep: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``keep`` shingles of each sorted set, from rare to frequent; equally frequent ones stay in order."""
    order = np.minimum(counts[_class_of(shingles)], (1 << 31) - 1) << 32 | np.arange(len(shingles))
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        order[a:b].sort()
    place = np.arange(len(shingles)) - np.repeat(ends[:-1], np.diff(ends))
    return shingles[order[place < np.repeat(keep, np.diff(ends))] & ((1 << 32) - 1)]


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id, part sizes and the shingles of its prefix, rarest first."""
    counts = docs.sparkSession.sparkContext.broadcast(_class_counts(docs, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, ends in _shingle_sets(batch, size):
                n = np.diff(ends)
                keep = np.where(n > 0, n + (-n * percent // 100) + 1, 0)
                prefix = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *keep]), pa.int32()), pa.array(
                    _rarest(shingles, ends, keep, counts.value).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n), _set_ids(shingles, ends), _part_sizes(
                        shingles, np.repeat(np.arange(len(n)), n), len(n)), prefix],
                    ["doc_id", "n_shingles", "set_id", "parts", "prefix"])

    return docs.mapInArrow(prefixes, "doc_id long, n_shingles long, set_id long, parts binary, prefix array<long>")


def _shared_shingles(sets: DataFrame) -> np.ndarray:
    """Bits of all prefix shingles that at least two rows have.

    Tasks send shingles packed by block of bits, 32 bits each: the place in the block, then other bits of the shingle.
    """
    block_bits = SHARED_BITS // _BIT_BLOCKS
    other_bits = 32 - (block_bits - 1).bit_length()

    def packed(tokens: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate([np.empty(0, np.uint64), *tokens])
        place, other = found % np.uint64(SHARED_BITS), found // np.uint64(SHARED_BITS) % np.uint64(1 << other_bits)
        found = np.sort(place << np.uint64(other_bits) | other)
        ends = np.searchsorted(found, np.arange(_BIT_BLOCKS + 1, dtype=np.uint64) << np.uint64(32))
        data = memoryview(found.astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(range(_BIT_BLOCKS), pa.int64()), pa.array(
            [data[4 * a: 4 * b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())], ["block", "data"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held = [], 0
        for batch in batches:
            tokens.append(batch.column("prefix").flatten().to_numpy().view(np.uint64))
            held += len(tokens[-1])
            if held >= _SENT:
                yield packed(tokens)
                tokens, held = [], 0
        if held:
            yield packed(tokens)

    def repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(table["data"].to_pylist()), np.uint32))
        bits = np.zeros(block_bits, np.uint8)
        bits[found[1:][found[1:] == found[:-1]] >> np.uint32(other_bits)] = 1
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "data": pa.array(
            [np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    layout = "block long, data binary"
    found = np.zeros((_BIT_BLOCKS, block_bits // 8), np.uint8)
    for row in sets.select("prefix").mapInArrow(send, layout).groupBy("block").applyInArrow(repeated, layout).toLocalIterator():
        found[row["block"]] = np.frombuffer(row["data"], np.uint8)
    return found.ravel()


def _meeting(sets: DataFrame) -> DataFrame:
    """Prefix shingles that different sets share: token, set_id, n (size of the set), pos (in the prefix), and the
    set that has the token foremost, as hub and hub_rank."""
    shared = sets.sparkSession.sparkContext.broadcast(_shared_shingles(sets))

    def keep(column: pa.Array) -> pa.Array:
        tokens = column.flatten().to_numpy()
        lengths = column.value_lengths().fill_null(0).to_numpy()
        place = tokens.view(np.uint64) % np.uint64(SHARED_BITS)
        kept = (shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        owner = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ends = np.cumsum([0, *np.bincount(owner[kept], minlength=len(lengths))])
        rows = pa.StructArray.from_arrays([pa.array(position[kept].astype(np.int32)), pa.array(tokens[kept])], ["pos", "token"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    kept = F.arrow_udf(keep, "array<struct<pos: int, token: long>>")("prefix")
    tokens = sets.select("set_id", F.col("n_shingles").alias("n"), F.explode(kept).alias("t")).groupBy("t.token", "set_id").agg(
        F.min("n").alias("n"), F.min("t.pos").alias("pos"))
    tokens = stored(tokens, "tokens")
    shared.unpersist()
    foremost = F.col("pos").cast("long") * (1 << 40) + F.least("n", F.lit((1 << 40) - 1))
    hubs = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.min_by("set_id", foremost).alias("hub"), F.min(
        foremost).alias("hub_rank")).filter("sets > 1").drop("sets"), "shared")
    return stored(tokens.join(sized(hubs), "token"), "meeting")


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two sets with a common shingle at position ``pos`` of each."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def _parts_may_reach(percent: int) -> Callable[..., Column]:
    """Suffix filter: the differences between the sizes of matching parts bound how much two sets differ."""

    def reach(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16) for c in (a, b))
        total = n.to_numpy() + m.to_numpy()
        common = (total - np.abs(x - y).sum(axis=1)) / 2
        return pa.array((100 + percent) * common >= percent * total)

    return F.arrow_udf(reach, "boolean")


def reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for two sets."""
    total = len(a) + len(b)
    common = total - len(np.union1d(a, b))
    return 100 * common >= percent * (total - common)


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) of set ids whose sets reach the threshold."""
    pairs = stored(pairs, "candidates")
    ends = sized(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    parts = stored(sets.join(ends, "set_id", "left_semi").select(
        "set_id", "n_shingles", "parts").distinct(), "parts")
    both = pairs.join(parts.toDF("a", "n_a", "parts_a"), "a").join(parts.toDF("b", "n_b", "parts_b"), "b")
    pairs = stored(both.filter(_parts_may_reach(percent)("parts_a", "parts_b", "n_a", "n_b")).select("a", "b"), "similar")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    owners = sets.join(sized(wanted), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("owner"))
    owners = stored(owners, "owners").select("owner").distinct()
    texts = docs.join(sized(owners), F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, ends in _shingle_sets(batch, size):
                yield pa.RecordBatch.from_arrays([_set_ids(found, ends), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))], ["set_id", "shingles"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[s.values.to_numpy().view(np.uint64) for s in batch.column(c)] for c in ("in_a", "in_b")]
            keep = pa.array([reaches(x, y, percent) for x, y in zip(*sides, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    by_id = texts.mapInArrow(shingles, "set_id long, shingles array<long>")
    both = pairs.join(by_id.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a")), "a").join(
        by_id.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b")), "b")
    return stored(both.select("a", "b", "in_a", "in_b").mapInArrow(linked, "a long, b long"), "links").distinct()


def _pair(a: str, b: str) -> list[Column]:
    ids = F.col(f"{a}.set_id"), F.col(f"{b}.set_id")
    return [F.least(*ids).alias("a"), F.greatest(*ids).alias("b")]


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    row of ``docs``: doc_id, n_shingles (size of its set) and component_id,
    the smallest doc_id that links lead to, its own included. Equal texts link.
    A null text, or one without words, has no shingles and links with nothing.
    A null doc_id takes part but never names a component that has another.
    Repeated rows are repeated in the result.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(_prefixes(docs, size, percent), "prefixes")
    meeting = _meeting(sets)

    hubs = meeting.select("token", "set_id", "n", "pos", F.struct(
        F.col("hub").alias("set_id"), (F.col("hub_rank") % (1 << 40)).alias("n"),
        F.floor(F.col("hub_rank") / (1 << 40)).alias("pos")).alias("h")).alias("m")
    near = hubs.filter((F.col("m.set_id") != F.col("h.set_id")) & _may_reach("m", "h", percent))
    links = _links(near.select(*_pair("m", "h")).distinct(), docs, sets, size, percent)
    first = component_labels(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), links)

    found = sized(first)
    labelled = meeting.join(found.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    hub_label = found.select(F.col("id").alias("hub"), F.col("label").alias("hub_label"))
    labelled = stored(labelled.join(hub_label, "hub", "left").withColumn(
        "hub_label", F.coalesce("hub_label", "hub")), "labelled")
    apart = labelled.filter("label != hub_label")
    rest = apart.alias("x").join(labelled.alias("y"), (F.col("x.token") == F.col("y.token"))
                                 & (F.col("x.label") != F.col("y.label")) & _may_reach("x", "y", percent))
    more = _links(rest.select(*_pair("x", "y")).distinct(), docs, sets, size, percent)
    links = links.union(more)
    labels = component_labels(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), links)

    owners = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    owners = owners.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    smallest = owners.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = stored(owners.join(smallest, "label").select("set_id", "component_id"), "components")
    return sets.join(sized(components), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with all columns of ``docs``: the one with the smallest doc_id.

    Rows that repeat both doc_id and text count as one. Rows without a doc_id cannot be
    told apart, so they stay; so do all texts without words.
    """
    found = similar_documents(docs, size, percent)
    ids = stored(found.groupBy("doc_id").agg(
        F.count_if(F.col("doc_id") != F.col("component_id")).alias("others"), F.count(F.lit(1)).alias("n")).filter(
        "doc_id is not null and (others > 0 or n > 1)"), "duplicates")
    gone, repeated = (sized(ids.filter(which).select("doc_id")) for which in ("others > 0", "n > 1"))
    kept = docs.join(gone, "doc_id", "left_anti")
    if ids.filter("n > 1").isEmpty():
        return kept.select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of texts that share at least 85 % of their 4-word shingles."""
    return similar_documents(documents(spark, tables_dir), size=4, percent=85)
