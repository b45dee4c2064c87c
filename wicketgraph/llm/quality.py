"""Text quality classifier: naive Bayes features with a support vector machine.

A text is a 0/1 vector of the byte n-grams that occur in it, with marks for repeated words. Each n-gram is
scaled by its log-count ratio between good and bad labelled texts, and dual
coordinate descent fits a linear model with hinge loss on the scaled vectors.
A logistic curve fitted on texts that the model did not see turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents
from wicketgraph.llm.ngrams import NgramPresence, utf8

NGRAMS = NgramPresence(longest=4, bits=16)
#: Labelled texts learned from at most, picked by the hash of their id.
LABELLED_TEXTS = 2_000
#: Score from which a text counts as good.
THRESHOLD = 0.3
_PENALTY, _PASSES = 1.0, 20
_MARKS = bytes(range(14, 30))


def _marked(texts: list[bytes]) -> list[bytes]:
    """Append control characters, more of them the more often a word follows itself.

    Their n-grams stand for the word bigrams of two equal words, whichever word it is.
    """
    marked = []
    for text in texts:
        words = text.split()
        repeats = sum(map(eq, words, words[1:]))
        marked.append(text + _MARKS[: min(len(_MARKS), 32 * repeats // max(1, len(words)))])
    return marked


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, products: np.ndarray, ones: np.ndarray) -> np.ndarray:
        margins = products / np.sqrt(np.maximum(ones, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, NGRAMS.size))
    for found, label in zip(texts, good, strict=True):
        counts[int(label), found] += 1
    shares = counts / (2 + np.array([[(~good).sum()], [good.sum()]]))
    return np.log(shares[1] / shares[0])


def _hinge_weights(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear model with hinge loss; the last weight is the bias."""
    sides = np.where(good, 1.0, -1.0)
    costs = _PENALTY * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    rows = [(ratios[found] / np.sqrt(max(1, len(found)))).astype(np.float32) for found in texts]
    norms = np.array([1 + row @ row for row in rows])
    weights, bias, duals = np.zeros(NGRAMS.size), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(7)
    for _ in range(_PASSES):
        for i in order.permutation(len(texts)):
            gradient = sides[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), costs[i])
            if new != duals[i]:
                step = (new - duals[i]) * sides[i]
                weights[texts[i]] += step * rows[i]
                bias += step
                duals[i] = new
    return weights * ratios, bias


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to labels, by Newton steps on smoothed targets."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(hessian, x.T @ (p - targets) + 1e-3 * (fit - [1.0, 0.0])), -2, 2)
    return max(float(fit[0]), 1e-3), float(fit[1])


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> QualityModel:
    """Learn from up to ``most`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) and their texts in ``docs``.

    Rows without an id or a label are left out. With labels of one kind only,
    every text scores as that kind. Only n-gram positions reach the driver.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    picked = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(NGRAMS.positions(_marked(utf8(batch.column("text"))))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()), found],
                                             ["doc_id", "quality", "positions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "quality", "text").mapInArrow(
        features, f"doc_id {kind}, quality int, positions array<int>").toArrow().sort_by("doc_id")
    good = found["quality"].to_numpy().astype(bool)
    texts = [p.values.to_numpy() for p in found["positions"]]
    if good.all() or not good.any():
        return QualityModel(np.zeros(NGRAMS.size), 0.0, 1.0, 0.0 if not len(good) else 5.0 if good[0] else -5.0)
    margins = np.zeros(len(good))
    fold = np.arange(len(good)) % 3
    for k in range(3):
        rest = [t for t, f in zip(texts, fold, strict=True) if f != k]
        ratios = _log_count_ratios(rest, good[fold != k])
        weights, bias = _hinge_weights(rest, good[fold != k], ratios)
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[texts[i]].sum() / np.sqrt(max(1, len(texts[i]))) + bias
    slope, shift = _logistic(margins, good)
    weights, bias = _hinge_weights(texts, good, _log_count_ratios(texts, good))
    return QualityModel(weights, bias, slope, shift)


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """Function from a text column to a quality score from 0 to 1; a null text scores like an empty one."""
    known = spark.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        products, ones = NGRAMS.products(_marked(utf8(column)), known.value.weights[:, None])
        return pa.array(known.value.scores(products[:, 0], ones))

    return F.arrow_udf(score, "double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learned_quality(docs: DataFrame, tables_dir: str) -> QualityModel:
    """Model learned from the labels of four fifths of the documents."""
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_quality(docs, labels.filter(~_held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and 1 if it reaches the threshold."""
    docs = documents(spark, tables_dir)
    score = quality_score(spark, learned_quality(docs, tables_dir))
    return docs.select("doc_id", _held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
