"""Trie of the turns that conversations share at their start, to train or serve shared prefixes once.

Each conversation gets a name for every prefix: a digest of the name before it and the next
turn. Identical conversations are then one sequence with a weight. Sequences that are not the
start of a longer one are the trie's leaves. All figures of a node are sums over the weighted
sequences that pass through it, so no node's members are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketgraph.llm.common import stored

#: Ids of identical conversations that are joined to one text before they are hashed: 2 to this power at most.
_IDS_AT_ONCE = 16
#: Characters that part words.
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_NAME_BYTES = 16
_ROOT = b"\0" * _NAME_BYTES


def _words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, _WHITE_SPACE), "")).cast("long")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation: conv_id, depth, name, parent, words of its last turn, and whether it is all of it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"),
                                                      _words(text).alias("words"))
    if conversations is not None:
        # A row without content stands for a conversation that may have no turns.
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the prefix that waits for the next row to tell whether it is the whole conversation
        names = ["conv_id", "depth", "name", "parent", "words", "whole"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for incoming in batches:
            found = []
            for conv_id, content, words in zip(*(incoming[c].to_pylist() for c in ("conv_id", "content", "words")), strict=True):
                if last is None or last[0] != conv_id:
                    if last:
                        found.append((*last, True))
                    last = (conv_id, 0, _ROOT, None, 0)
                if content is not None:
                    found.append((*last, False))
                    name = blake2b(last[2] + content, digest_size=_NAME_BYTES).digest()
                    last = (conv_id, last[1] + 1, name, last[2], words)
            yield batch(found)
        if last:
            yield batch([(*last, True)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("content").isNotNull(), F.asc_nulls_first("turn"), "content")
    return ordered.select("conv_id", "content", "words").mapInArrow(
        follow, "conv_id long, depth long, name binary, parent binary, words long, whole boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas: (name, ends_sha256).

    Ids are joined in ranges of bounded size; one pass over the ranges of a node then hashes them without holding them.
    """
    ranges = ends.groupBy("name", F.shiftright("conv_id", _IDS_AT_ONCE).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"], strict=True):
                if name == current:
                    state.update(b",")
                else:
                    if state:
                        names.append(current)
                        digests.append(state.hexdigest())
                    current, state = name, sha256()
                state.update(ids.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["name", "ends_sha256"])

    return ranges.repartition("name").sortWithinPartitions("name", "part").select("name", "ids").mapInArrow(
        digest, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different start that conversations have, from the empty one on.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn``, null first, and by content where it is equal; a null role or text is empty. Turns without a conv_id belong to no
    conversation. ``conversations`` may name all conv_ids, so that conversations without turns count too.
    Returns conv_id (the smallest that starts this way), depth (number of turns), parent_conv_id (that of the node one
    turn shorter), n_convs (conversations that start this way), n_children, n_leaves (nodes without children at or below this
    one), saved_tokens (words of last turns at or below this node that need not be processed again, as conversations share
    them) and ends_sha256 (digest of the ids of conversations that end here). No rows if there are no conversations.
    """
    paths = stored(_paths(turns, conversations), "paths")
    whole = paths.filter("whole")
    sequences = whole.groupBy("name").agg(F.min("conv_id").alias("sequence"), F.count(F.lit(1)).alias("weight"))
    weighted = stored(paths.join(sequences.select(F.col("sequence").alias("conv_id"), "weight"), "conv_id"), "sequences")
    inner = weighted.filter("not whole").select("name").distinct()
    leaves = weighted.filter("whole").join(inner, "name", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = stored(weighted.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("weight").alias("n_convs"),
        F.min("words").alias("words"), F.min("parent").alias("parent")), "nodes")

    # A node belongs to the sequence of its smallest member. What lies below a node is then, for each sequence
    # through it, the nodes further on that belong to this sequence.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(1).alias("own"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    passed = weighted.select("conv_id", "depth", "name").join(own, ["conv_id", "depth"], "left").join(leaves, "conv_id", "left").select(
        "name", "leaf", F.sum("saved").over(below).alias("saved"), F.lag("own").over(below).alias("child"))
    sums = passed.groupBy("name").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in (
        ("child", "n_children"), ("leaf", "n_leaves"), ("saved", "saved_tokens"))))

    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "name").join(_end_digests(whole.select("name", "conv_id")), "name", "left").join(
        parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
