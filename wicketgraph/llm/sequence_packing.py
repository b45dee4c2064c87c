"""Packing of tokenised documents into sequences, by the histogram of their lengths.

Documents are cut into pieces that fit a sequence. Only the number of pieces of each
length decides how sequences are made up: lengths are placed longest first, always in
the sequences with the most room, and equal sequences are kept as one pattern with a
count. There are at most a few thousand patterns however many documents there are.
Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, sized, stored

#: Tokens of a full sequence.
SEQUENCE_TOKENS = 2048
#: Id set after each document.
END_OF_DOCUMENT = 1
#: How the tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text that the tokenizer reads as one token, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Tokens sent from a Python task to Spark at once.
_BATCH_TOKENS = 1_000_000
#: More than there are pieces of any length, so that length and rank make one number.
_MOST_RANKS = 1 << 44

_PIECE_COLUMNS = "doc_id long, start long, length int, doc_tokens long, ids array<int>, task int, nth long"


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    """The byte-level tokenizer whose ranks are given as text, once per worker process."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


def default_ranks() -> str:
    """Content of the 50k byte-level rank file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


def tokenised_pieces(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, cut after each ``capacity`` tokens: one row per piece.

    ``task`` and ``nth`` number the pieces of one length: those that a task made before have smaller ``nth``.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, made = _encoding(known.value), TaskContext.get().partitionId(), defaultdict(int)
        rows, ids = [], array("i")

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            doc_ids, starts, lengths, totals, nths = (pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True))
            ends = pa.array(np.cumsum([0, *columns[2]]), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.array(ids, np.int32)))
            return pa.RecordBatch.from_arrays(
                [doc_ids, starts, lengths, totals, tokens, pa.array([task] * len(rows), pa.int32()), nths],
                ["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"])

        for incoming in batches:
            for doc_id, text in zip(incoming["doc_id"], incoming["text"], strict=True):
                found = encoding.encode(text.as_py() or "", allowed_special="all")
                found.append(END_OF_DOCUMENT)
                ids.extend(found)
                for start in range(0, len(found), capacity):
                    length = min(capacity, len(found) - start)
                    rows.append((doc_id.as_py(), start, length, len(found), made[length]))
                    made[length] += 1
                if len(ids) >= _BATCH_TOKENS:
                    yield batch()
                    rows, ids = [], array("i")
        yield batch()

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE_COLUMNS)


@dataclass
class Places:
    """Where the pieces of each length go, as runs of ranks; sorted by length, then by first rank.

    A run's pieces fill ``sequences`` sequences from ``sequence`` on, one each, then one more each behind it.
    """

    lengths: np.ndarray
    ranks: np.ndarray
    sequence: np.ndarray
    sequences: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and ranks."""
        run = np.searchsorted(self.lengths * _MOST_RANKS + self.ranks, length * _MOST_RANKS + rank, side="right") - 1
        behind, beside = np.divmod(rank - self.ranks[run], self.sequences[run])
        return self.sequence[run] + beside, self.offset[run] + behind * length


def shortest_pack_first(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Places:
    """Make up sequences from the number of pieces of each length.

    Lengths are taken longest first. Each piece goes to the sequence that holds least so far, or to a new one if it
    fits in none. Equal sequences are handled together, so the work depends on ``capacity`` and not on the counts.
    """
    patterns: list[tuple[int, list[tuple[int, int]]]] = []  # number of sequences, runs of (length, pieces)
    room: list[tuple[int, int]] = []  # (minus free tokens, pattern)

    def add(free: int, sequences: int, runs: list[tuple[int, int]]) -> None:
        heapq.heappush(room, (-free, len(patterns)))
        patterns.append((sequences, runs))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and room and -room[0][0] >= length:
            free, pattern = heapq.heappop(room)
            sequences, runs = patterns[pattern]
            taken = min(left, sequences)
            if taken < sequences:
                patterns[pattern] = (sequences - taken, runs)
                heapq.heappush(room, (free, pattern))
            else:
                patterns[pattern] = (0, [])
            same = runs[-1][1] if runs[-1][0] == length else 0
            add(-free - length, taken, [*(runs[:-1] if same else runs), (length, same + 1)])
            left -= taken
        each = capacity // length
        for sequences, pieces in ((left // each, each), (1, left % each)):
            if sequences and pieces:
                add(capacity - pieces * length, sequences, [(length, pieces)])

    runs, used, first = [], defaultdict(int), 0
    for sequences, held in patterns:
        offset = 0
        for length, pieces in held:
            runs.append((length, used[length], first, sequences, offset))
            used[length] += sequences * pieces
            offset += length * pieces
        first += sequences
    return Places(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def pack_sequences(docs: DataFrame, ranks: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of all documents, laid out in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. ``ranks`` is the content of a tokenizer's
    rank file. Returns one row per piece: sequence_id, offset in the sequence, doc_id, start in the document, length,
    doc_tokens (of the whole document, its end mark included) and ids.
    A null or empty text is one end mark. Repeated rows are packed one by one, and a null doc_id is kept.
    """
    pieces = stored(tokenised_pieces(docs, ranks or default_ranks(), capacity), "pieces")
    made = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = docs.sparkSession.sparkContext.broadcast(shortest_pack_first(counts, capacity))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = places.value.of(length.to_numpy().astype(np.int64), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = pieces.join(sized(before), ["length", "task"]).withColumn(
        "place", F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("nth") + F.col("before")))
    return placed.select("place.sequence_id", "place.offset", "doc_id", "start", F.col("length").cast("long").alias("length"),
                         "doc_tokens", "ids")


def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids, written as unsigned 32-bit numbers, low byte first."""
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences, with a checksum of its token ids."""
    pieces = pack_sequences(documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.arrow_udf(ids_crc32, "long")("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
