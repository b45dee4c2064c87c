"""Classifiers on made-up texts: accuracy on texts that were not learned from, and texts with nothing to go by."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from wicketgraph.llm import language, quality

SYLLABLES = {"aa": ["tha", "ing", "er", "ow"], "bb": ["ción", "que", "ado", "ez"], "cc": ["sch", "ung", "ße", "ich"]}


def _text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(_text(rng, lang), lang) for lang in SYLLABLES for _ in range(40)]
    learned = spark.createDataFrame([*rows, (None, "aa"), ("x", None), ("123", "bb")], "text string, lang string")
    predict = language.language_of(spark, language.fit_languages(learned))
    new = [(_text(rng, lang), lang) for lang in SYLLABLES for _ in range(20)] + [
        (text, "und") for text in (None, "", "12 %!", "❤️ 100", "1️⃣ 2️⃣", "\u0301", "🏏")]
    found = spark.createDataFrame(new, "text string, lang string").select("lang", predict(F.col("text")).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in found)
    nothing = language.language_of(spark, language.fit_languages(learned.limit(0)))
    assert learned.limit(3).select(nothing(F.col("text"))["lang_pred"]).distinct().collect()[0][0] == "und"


def test_texts_in_no_learned_language_are_dropped(spark):
    rng = random.Random(7)
    known = [(_text(rng, lang), lang) for lang in SYLLABLES for _ in range(60)]
    # Made-up texts in a language without labels, and letters in no order.
    other = [" ".join("".join(rng.choices(["kko", "ly", "vää", "num"], k=2)) for _ in range(40)), "qxz jvkw pfq " * 20, "Жил был старый король", "123", "❤️ 100"]
    docs = spark.createDataFrame([*known, *((text, None) for text in other)], "text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(text for text, _ in known)


def test_a_language_of_many_copies_is_learned_from_few_rows(spark):
    rng = random.Random(8)
    one, two = (spark.createDataFrame([(_text(rng, lang), lang)], "text string, lang string") for lang in ("aa", "bb"))
    copies = one.crossJoin(spark.range(5000)).union(two.crossJoin(spark.range(5000))).select("text", "lang")
    rest = spark.createDataFrame([(_text(rng, "cc"), "cc") for _ in range(300)], "text string, lang string")
    model = language.fit_languages(copies.union(rest), per_language=20)
    assert model.languages == ["aa", "bb", "cc"]


def test_quality(spark):
    rng = random.Random(2)
    good = [_text(rng, "aa") for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in _text(rng, "aa").split()) for _ in range(40)] + ["tha tha tha er er er " * 9] * 10
    texts = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([*texts, (None, None, None)], "doc_id long, text string, quality int")
    score = quality.quality_score(spark, quality.fit_quality(docs, docs.select("doc_id", "quality").filter("doc_id % 3 > 0")))
    held_out = docs.filter("doc_id % 3 = 0").select("quality", score(F.col("text")).alias("score")).collect()
    assert all((r.score >= quality.THRESHOLD) == bool(r.quality) for r in held_out)
    assert 0 <= docs.filter("text is null").select(score(F.col("text"))).first()[0] <= 1


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_score(spark, model)(F.col("text"))).first()[0] == 0.5
