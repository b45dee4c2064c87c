"""Benchmark decontamination: which words of which documents repeat benchmark text.

An item's windows are its runs of ten words (the whole item if it has fewer).
Winnowing names each run of words by the smallest hash among its shorter
k-grams. Equal runs have equal names wherever they stand, and neighbouring
runs mostly share one, so a document is put down by few distinct names.
Documents that share a name with an item are then compared with its windows
word by word, which finds every shared window and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, sized, stored

WINDOW = 10
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; ``lower`` does the same for pure ASCII and is faster."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _over(rows: DataFrame, span: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each element of ``names`` by ``combine`` over it and the ``span - 1`` after it, by doubling."""

    def with_next(step: int) -> Column:
        return F.transform("names", lambda h, i: combine(h, F.get("names", i + step)))

    done = 1
    while done < span:
        step = min(done, span - done)
        rows = rows.withColumn("names", with_next(step))
        done += step
    return rows


def _named(texts: DataFrame, length: int) -> DataFrame:
    """Add ``names``: for each word, the name of the run of ``length`` words that it starts.

    Open the array with the outer form of explode: the plain form adds a filter
    on its size, into which Spark would copy these nested expressions.
    """
    k = (length + 1) // 2
    hashed = texts.withColumn("names", F.transform("words", lambda w: F.xxhash64(w)))
    return _over(_over(hashed, k, F.xxhash64), length - k + 1, F.least)


def _run(start: Column, length: int) -> Column:
    return F.concat_ws(" ", *(F.get("words", start + j) for j in range(length)))


def _hits(texts: DataFrame, named: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Every place in ``texts`` where an item's window of ``length`` words stands: key, start, length, item_id."""
    starts = _named(items, length).select("item_id", "words", F.posexplode_outer("names").alias("at", "name")).filter(
        F.col("at") <= F.size("words") - length)
    windows = stored(starts.select("item_id", "name", _run(F.col("at"), length).alias("window")).distinct(), "windows")
    keys = named.select("doc_id", "text_hash", F.explode(f"names_{length}").alias("name")).join(
        sized(windows.select("name").distinct()), "name", "left_semi").select(
        F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash")).distinct()
    keys = stored(keys, "keys")
    same = F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("text_hash") == F.col("key_hash"))
    places = _named(texts.join(sized(keys), same, "left_semi"), length).select(
        "doc_id", "text_hash", "words", F.posexplode_outer("names").alias("start", "name"))
    places = places.join(sized(windows.select("name").distinct()), "name", "left_semi").select(
        "doc_id", "text_hash", "start", _run(F.col("start"), length).alias("window"))
    return places.join(sized(windows.select("window", "item_id").distinct()), "window").select(
        "doc_id", "text_hash", "start", F.lit(length).alias("length"), "item_id")


def _covered(spans: Column) -> Column:
    """Number of positions that the (start, length) spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far each document repeats windows of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, text_hash (``xxhash64(text)``, which tells apart rows with one
    doc_id or none), n_words, n_hit (its words inside any window), item_ids (the items that these come from,
    sorted as strings) and copied (whether it repeats ten words in a row, or one shorter item makes up most of it). Null and empty texts have no words and match nothing; an item without an id marks words but
    is not listed.
    """
    items = stored(benchmark.select("item_id", _words(F.col("text")).alias("words")), "items").filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(
        _words(F.col("text")), F.array().cast("array<string>")).alias("words"))
    named = texts
    for n in lengths:
        named = _named(named, n).withColumn(f"names_{n}", F.array_distinct("names")).drop("names")
    named = stored(named.withColumn("n_words", F.size("words").cast("long")).drop("words"), "names")
    if not lengths:
        return named.withColumns({"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>"), "copied": F.lit(False)})
    hits = reduce(DataFrame.union, [_hits(texts, named, items.filter(length == n), n) for n in lengths])
    by_item = hits.groupBy("doc_id", "text_hash", "item_id", "length").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    found = stored(by_item.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"), F.collect_set("item_id").alias("items"),
        F.max("length").alias("longest"), F.max(_covered(F.col("spans"))).alias("most")).select(
        "longest", "most",
        F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash"), _covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("item_ids")), "overlap")
    same = F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("text_hash") == F.col("key_hash"))
    return named.join(sized(found), same, "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce((F.col("longest") == WINDOW) | (2 * F.col("most") > F.col("n_words")), F.lit(False)).alias("copied"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not copied from benchmark items.

    An item of fewer than ten words, such as a one-word answer, stands in many texts by chance, so it only counts against a
    document that it makes up most of.
    """
    found = stored(benchmark_overlap(docs, benchmark).filter("copied").select("doc_id", "text_hash"), "contaminated")
    found = sized(found).alias("found")
    same = docs["doc_id"].eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(docs["text"]) == F.col("found.text_hash"))
    return docs.join(found, same, "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, those that repeat benchmark text, and a digest of the items found."""
    found = benchmark_overlap(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
