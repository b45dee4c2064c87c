"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Anchors are compared with all rows, block by block. What can matter for a result is sent on
under the key (anchor, descending score, id). Sorted by that key, one pass over an anchor's
rows is enough: each positive opens a window, and the negatives that follow fall into the open
windows until these are full. Nothing of an anchor is held but its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketgraph.llm.common import stored

#: Rows and anchors that are scored against each other at once.
BLOCK_ROWS, BLOCK_ANCHORS = 4_096, 1_024
#: Anchor vectors that every executor can hold; more are joined by partitions.
_BROADCAST_BYTES = 64 << 20
_BLOCK = "ids binary, rows binary, labels binary, vectors binary"
_FIELDS = ("ids", "rows", "labels", "vectors")
_EXACT = float(1 << 53)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of up to ``size``, each ordered by label, id and row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                labels, ids, numbers = (part[c].to_numpy() for c in ("label", "vec_id", "row"))
                lengths = part["vector"].value_lengths().to_numpy()
                vectors = np.zeros((len(part), lengths.max()), np.int64)
                vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = part["vector"].flatten().to_numpy()
                order = np.lexsort((numbers, ids, labels))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a[order].tobytes()], pa.binary()) for a in (ids, numbers, labels, vectors)], list(_FIELDS))

    return rows.mapInArrow(pack, _BLOCK)


def _unpacked(block: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, numbers, labels, vectors = (np.frombuffer(block[c], np.int64) for c in _FIELDS)
    return ids, numbers, labels, vectors.reshape(len(ids), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; missing components count as zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scoring of the places ``among``; the earlier one wins a tie."""
    if len(among) > most:
        among = among[scores[among] >= np.partition(scores[among], -most)[-most]]
    return among[np.argsort(-scores[among], kind="stable")][:most]


def _candidates(scores: np.ndarray, ids: np.ndarray, same: np.ndarray, other: np.ndarray, positives: int, negatives: int,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a block of the rows that can be positives or negatives of an anchor.

    The anchor's positives score at least as high as the last of this block's first ``positives``, which bounds the
    negatives from below. Of negatives with equal scores only the first few by id can be taken.
    """
    good = _first(scores, same, positives)
    if len(good) == positives:
        other = other[100 * scores[other] >= percent * scores[good[-1]]]
    other = other[np.lexsort((ids[other], -scores[other]))]
    level = scores[other]
    nth = np.arange(len(other)) - np.searchsorted(-level, -level)
    return good, other[nth < negatives]


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """The first negatives for each of an anchor's first positives.

    ``embeddings`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding`` (an array of numbers); other columns
    are ignored. A score is the inner product of two vectors whose components are rounded down to multiples of
    1/``scale``, times the square of ``scale``; it is exact if it fits a long. Higher scores come first, and
    the smaller vec_id wins a tie. An anchor's positives are its first ``positives`` other rows of the same label. The
    negatives of a positive are the first ``negatives`` rows of other labels that score at most as high as it, but at least
    ``percent`` per cent of that.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Repeated rows are rows of
    their own; missing components of shorter vectors count as zero.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than infinity here
    rows = stored(embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    queries = stored(_blocks(rows.filter("is_anchor"), BLOCK_ANCHORS).select(F.struct(*_FIELDS).alias("anchors")), "anchors")
    size = queries.agg(F.sum(F.length("anchors.vectors"))).first()[0] or 0
    dealt = rows.repartition(max(1, round(rows.count() / BLOCK_ROWS)), "row")
    # Whole blocks meet here, not rows: every anchor has to be scored against every row.
    meetings = _blocks(dealt, BLOCK_ROWS).select(F.struct(*_FIELDS).alias("others")).crossJoin(
        F.broadcast(queries) if size <= _BROADCAST_BYTES else queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                ids, numbers, labels, vectors = _unpacked(batch["others"][pair].as_py())
                anchor_ids, anchor_rows, anchor_labels, anchors = _unpacked(batch["anchors"][pair].as_py())
                places = np.arange(len(ids))
                found = []
                for i, scores in enumerate(_scores(anchors, vectors)):
                    start, end = np.searchsorted(labels, anchor_labels[i]), np.searchsorted(labels, anchor_labels[i], side="right")
                    same = places[start:end][numbers[start:end] != anchor_rows[i]]
                    good, bad = _candidates(scores, ids, same, np.concatenate([places[:start], places[end:]]), positives,
                                            negatives, percent)
                    kept = np.concatenate([good, bad])
                    found.append((np.full(len(kept), anchor_rows[i]), np.full(len(kept), anchor_ids[i]), scores[kept], ids[kept],
                                  numbers[kept], np.arange(len(kept)) < len(good)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["anchor", "anchor_id", "score", "vec_id", "row", "positive"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen, windows, level, level_score = None, 0, [], [], None
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        for batch in batches:
            found = []

            def take(window: list[int], negative: int, score: int, anchor_id: int) -> None:
                if window[2] < negatives and percent * window[1] <= 100 * score:
                    window[2] += 1
                    found.append((anchor_id, window[0], window[2], negative, window[1], score))

            columns = (batch[c].to_numpy(zero_copy_only=False).tolist() for c in ("anchor", "anchor_id", "score", "vec_id", "positive"))
            for number, anchor_id, score, vec_id, positive in zip(*columns, strict=True):
                if number != anchor:
                    anchor, seen, windows, level_score = number, 0, [], None
                if score != level_score:  # negatives as high as a positive count for it even if they come first
                    level, level_score = [], score
                if not positive:
                    if len(level) < negatives:
                        level.append(vec_id)
                    for window in windows:
                        take(window, vec_id, score, anchor_id)
                elif seen < positives:
                    seen += 1
                    windows.append([vec_id, score, 0])
                    for negative in level:
                        take(windows[-1], negative, score, anchor_id)
            columns = list(zip(*found, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    scored = meetings.mapInArrow(score, "anchor long, anchor_id long, score long, vec_id long, row long, positive boolean")
    ordered = scored.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "vec_id", "row")
    return ordered.mapInArrow(mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                    "negative_score long")
