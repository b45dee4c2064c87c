"""Raw documents to packed training sequences, in stages.

Each stage gets all rows that the one before kept, and is written as Parquet
before the next one starts. Run it with ``run(spark, tables_dir)``, where the
folder holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, stored
from wicketgraph.llm.decontaminate import without_benchmark_text
from wicketgraph.llm.language import fit_languages, language_of
from wicketgraph.llm.ngram_join import without_near_duplicates
from wicketgraph.llm.packing import pack, with_tokens
from wicketgraph.llm.quality import THRESHOLD, learned_quality, quality_score


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    score = quality_score(spark, learned_quality(docs, tables_dir))
    return docs.filter(score(F.col("text")) >= THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents teach: those that score low in all of them."""
    model = fit_languages(docs)
    return docs.filter(language_of(spark, model)(F.col("text"))["score"] > model.threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs, size=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item, or are mostly one shorter item."""
    return without_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences, by its number of tokens."""
    return pack(with_tokens(spark, docs), F.col("n_tokens"), F.col("text_cluster"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return their places in sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
