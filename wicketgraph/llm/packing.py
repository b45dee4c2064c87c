"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents are dealt into shards of bounded size, and each shard is packed on
its own, longest document first. A shard keeps its open sequences ordered by
free space. A document goes to the one with the least space that holds it and
does not conflict; the search moves on from too small to larger ones until it
is found. Conflicts are bits: a sequence takes one document of each
duplicate cluster, and none of a source that already fills its share.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, stored
from wicketgraph.llm.ngram_join import similar_documents
from wicketgraph.llm.token_count import default_vocabulary, token_count

#: Tokens that one sequence holds.
SEQUENCE_TOKENS = 2048
#: Documents per shard, on average. A shard leaves at most a few sequences less full than one large packing would.
SHARD_DOCUMENTS = 2_000


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, source_tokens: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each document of at most ``capacity`` tokens; sources and clusters are numbered from 0."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    shared = np.bincount(clusters, minlength=1)[clusters] > 1
    open_bins: list[tuple[int, int]] = []  # (free tokens, bin), ascending
    full_sources: list[int] = []
    held_clusters: list[int] = []
    filled: list[dict[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, source = int(lengths[i]), int(sources[i])
        source_bit, cluster_bit = 1 << source, 1 << int(clusters[i]) if shared[i] else 0
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and (full_sources[b := open_bins[at][1]] & source_bit or held_clusters[b] & cluster_bit):
            at += 1
        if at < len(open_bins):
            free, chosen = open_bins.pop(at)
        else:
            free, chosen = capacity, len(filled)
            full_sources.append(0)
            held_clusters.append(0)
            filled.append({})
        bins[i], offsets[i] = chosen, capacity - free
        held_clusters[chosen] |= cluster_bit
        filled[chosen][source] = filled[chosen].get(source, 0) + length
        if filled[chosen][source] >= source_tokens:
            full_sources[chosen] |= source_bit
        if free > length:
            insort(open_bins, (free - length, chosen))
    return bins, offsets


def pack(docs: DataFrame, tokens: Column, cluster: Column, capacity: int = SEQUENCE_TOKENS, source_share: float = 0.5,
         shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Place every token of every document in a sequence of ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``source``; ``tokens`` counts a document's tokens and ``cluster`` names its group of
    duplicates (null: a group of its own). Returns one row per piece: sequence_id, offset (where the piece starts in
    the sequence), doc_id, first_token (where it starts in the document) and n_tokens.
    A document longer than a sequence fills whole sequences first, and its rest is packed like a short
    one. Once a source has ``source_share`` of a sequence, no more of its documents
    go there. Documents without tokens get one row without a sequence, so none is lost. A null source is a source
    like any other; repeated rows are packed one by one.
    """
    rows = docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("long").alias("length"), F.xxhash64("source").alias("source"),
                       cluster.alias("cluster"))
    shards = max(1, round(rows.count() / shard_documents))
    key = F.pmod(F.xxhash64("doc_id", "length", "cluster"), F.lit(shards))
    rest = rows.filter("length > 0").select("doc_id", "length", "source", "cluster", key.alias("shard"))

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "cluster"], ascending=[False, True, True], ignore_index=True)
        whole = shard["length"].to_numpy() // capacity
        left = shard["length"].to_numpy() % capacity
        alone = shard["cluster"].isna()
        clusters = np.where(alone, -1 - np.arange(len(shard)), pd.factorize(shard["cluster"])[0])
        short = np.flatnonzero(left)
        bins, offsets = best_fit(left[short], pd.factorize(shard["source"])[0][short], np.unique(
            clusters[short], return_inverse=True)[1], capacity, max(1, int(capacity * source_share)))
        long = np.repeat(np.arange(len(shard)), whole)
        piece = np.arange(len(long)) - np.repeat(np.cumsum(whole) - whole, whole)
        first_free = bins.max(initial=-1) + 1
        index = np.concatenate([short, long])
        return pd.DataFrame({
            "sequence_id": shard["shard"].iloc[0] * (1 << 32) + np.concatenate([bins, first_free + np.arange(len(long))]),
            "offset": np.concatenate([offsets, np.zeros(len(long), np.int64)]),
            "doc_id": shard["doc_id"].astype("Int64").to_numpy()[index],
            "first_token": np.concatenate([(whole * capacity)[short], piece * capacity]),
            "n_tokens": np.concatenate([left[short], np.full(len(long), capacity)])})

    packed = rest.groupBy("shard").applyInPandas(
        pack_shard, "sequence_id long, offset long, doc_id long, first_token long, n_tokens long")
    nowhere = F.lit(None).cast("long")
    return packed.union(rows.filter("length = 0").select(
        nowhere, nowhere, "doc_id", F.lit(0).cast("long"), F.col("length")))


def text_cluster(text: Column) -> Column:
    """Names texts that are equal but for case."""
    return F.xxhash64(F.lower(text))


def with_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, source, n_tokens and text_cluster of each document, stored so that tokens are counted once."""
    return stored(docs.select("doc_id", "source", token_count(spark, default_vocabulary(), F.col("text")).alias("n_tokens"),
                              text_cluster(F.col("text")).alias("text_cluster")), "tokens")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences; texts that share 80 % of their five-word shingles never share one."""
    docs = documents(spark, tables_dir)
    alike = similar_documents(docs, size=5, percent=80).filter("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"))
    counted = with_tokens(spark, docs).join(alike, "doc_id", "left")
    return pack(counted, F.col("n_tokens"), F.coalesce("component_id", "text_cluster"))
