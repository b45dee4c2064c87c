"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (of 1 to 4 bytes) that
occur in both: the blended-spectrum presence kernel, scaled to 1 for equal
texts. A Nyström approximation compares each text with a fixed number of
landmark texts only, and kernel ridge regression learns one language against
the rest for each language. As the kernel is a product of 0/1 vectors, the
landmarks and their learned weights fold into one matrix, and texts are scored by
matrix products in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents, stored
from wicketgraph.llm.ngrams import NgramPresence, utf8

NGRAMS = NgramPresence(longest=4, bits=15)
UNDETERMINED = "und"
#: Labelled texts learned from, and landmarks among them, for each language.
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 50
#: One in so many of these texts is held out to set the threshold: this share of the score that all but 0.5 % of them reach.
HELD_OUT, SHARE_OF_LOW_SCORE = 5, 0.8
_RIDGE = 1e-2
_LETTER = r"\p{L}"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram position x language
    bias: np.ndarray
    #: Score that nearly all texts in a learned language reach, told from texts that were not learned from.
    threshold: float = 0.0


def _prepared(text: Column) -> Column:
    """Lower-case text whose runs of other characters than letters and their marks are one space; null without a letter."""
    return F.when(text.rlike(_LETTER), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def _unit_rows(positions: list[np.ndarray]) -> np.ndarray:
    rows = np.zeros((len(positions), NGRAMS.size), np.float32)
    for row, found in zip(rows, positions, strict=True):
        row[found] = 1 / np.sqrt(max(1, len(found)))
    return rows


def _fit(langs: np.ndarray, texts: list[np.ndarray]) -> LanguageModel:
    """Learn from the languages and n-gram positions of texts, which are in order of language."""
    languages = sorted(set(langs.tolist()))
    places = [np.flatnonzero(langs == lang) for lang in languages]
    chosen = np.concatenate([p[np.linspace(0, len(p) - 1, min(len(p), LANDMARKS_PER_LANGUAGE)).astype(int)] for p in places])
    landmarks = _unit_rows([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    similar = np.stack([landmarks[:, found].sum(axis=1) / np.sqrt(max(1, len(found))) for found in texts])
    mapped = similar @ to_features
    centre = mapped.mean(axis=0)
    targets = np.where(langs[:, None] == np.array(languages), 1.0, 0.0)
    weight = np.sqrt(1 / np.array([(langs == lang).sum() for lang in langs]))[:, None]
    scaled = (mapped - centre) * weight
    learned = np.linalg.solve(scaled.T @ scaled + _RIDGE * np.eye(scaled.shape[1]),
                              scaled.T @ ((targets - 1 / len(languages)) * weight))
    return LanguageModel(languages, landmarks.T @ (to_features @ learned), 1 / len(languages) - centre @ learned)


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``per_language`` different texts of each language, or all if it has fewer.

    The texts with the smallest hashes are taken, and copies count once. Rows without a language or without a letter are
    left out. Only n-gram positions of the texts taken reach the driver.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((NGRAMS.size, 0)), np.zeros(0))
    # Hashes are even, so twice as many and some more hold the smallest ones for certain.
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * per_language + 100) / max(1, n)))))
    near = stored(labelled.filter(F.pmod("hash", F.lit(1 << 40)) <= shares[F.col("lang")] * (1 << 40)).groupBy("lang", "hash").agg(
        F.first("text").alias("text")), "labelled")
    order = F.pmod("hash", F.lit(1 << 40))
    last = near.groupBy("lang").agg(F.element_at(F.slice(F.sort_array(F.collect_list(order)), 1, per_language), -1).alias("last"))
    picked = near.join(F.broadcast(last), "lang").filter(order <= F.col("last"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(NGRAMS.positions(utf8(batch.column("text")))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("hash"), found], ["lang", "hash", "positions"])

    rows = picked.select(_prepared(F.col("text")).alias("text"), "lang", "hash").mapInArrow(
        features, "lang string, hash long, positions array<int>").toArrow().sort_by([("lang", "ascending"), ("hash", "ascending")])
    langs = np.array(rows["lang"].to_pylist())
    texts = [p.values.to_numpy() for p in rows["positions"]]
    held_out = np.concatenate([np.arange(n) % HELD_OUT == HELD_OUT - 1 for n in np.unique(langs, return_counts=True)[1]])
    trial = _fit(langs[~held_out], [texts[i] for i in np.flatnonzero(~held_out)])
    scores = [(trial.weights[texts[i]].sum(axis=0) / np.sqrt(max(1, len(texts[i]))) + trial.bias).max() for i in np.flatnonzero(held_out)]
    model = _fit(langs, texts)
    model.threshold = float(np.clip(SHARE_OF_LOW_SCORE * np.quantile(scores, 0.005), 0, 1)) if scores else 0.0
    return model


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """Function from a text column to a struct of lang_pred and score (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no language was learned.
    """
    known = spark.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        model = known.value
        texts = utf8(column)
        products, ones = NGRAMS.products(texts, model.weights)
        scores = np.clip(products / np.sqrt(np.maximum(ones, 1))[:, None] + model.bias, 0, 1)
        told = np.array([bool(t.strip()) and bool(model.languages) for t in texts], bool)
        names = np.array([*model.languages, UNDETERMINED], object)
        best = np.where(told, scores.argmax(axis=1) if model.languages else 0, len(model.languages))
        top = np.where(told, scores.max(axis=1, initial=0), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(top)], ["lang_pred", "score"])

    run = F.arrow_udf(predict, "lang_pred string, score double")
    return lambda text: run(_prepared(text))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = documents(spark, tables_dir)
    language = language_of(spark, fit_languages(docs.filter(~_held_out())))
    return docs.select("doc_id", _held_out().alias("held_out"), language(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
