"""Licence notices in texts, by the Dice coefficient of word bigrams.

A text is lower-cased and cut into words, whatever its line breaks. A run of words and a template are alike if twice
their common bigrams reach a share of all their bigrams, so notices are found when wrapped, edited or
within other text. Where a licence is
named, one wrong word would still leave most bigrams, so a notice must also have the telling words of its template and no others:
the licence's name, terms and version. A run that reaches the share holds most of a template's bigrams, hence one of any few of them: only the
surroundings of such marks are searched. The best run ends where common bigrams end, so few runs are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.llm.common import documents

_GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_NO_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
    "is furnished to do so, subject to the following conditions:")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:")
_BSD_2 = _BSD + (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = _BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
    "License.")

#: Notices as they are commonly written, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", _MIT[:_MIT.index(", including")]),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            f"of the Software. {_NO_WARRANTY}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"{_APACHE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
                   "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    *((name, text) for name, kind, version in _GNU for text in (
        f"GNU {kind} Public License, version {version}",
        f"This work is licensed under the GNU {kind} Public License, version {version}.",
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License version "
        f"{version} as published by the Free Software Foundation.")),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{code}-{version}", text) for code, title in _CREATIVE_COMMONS for version, area, no_changes in (
        ("4.0", "International", "NoDerivatives"), ("3.0", "Unported", "NoDerivs"))
      for text in (f"This work is licensed under a Creative Commons {title.replace('NoDerivatives', no_changes)} {version} {area} License.",
                   f"Licensed under CC {code} {version}.")),
]
#: Words that name a licence or one of its terms. A notice has the same ones as its template.
TELLING_WORDS = ["mit", "isc", "apache", "bsd", "gnu", "lesser", "affero", "mozilla", "eclipse", "boost", "attribution", "sharealike",
                 "noncommercial", "noderivatives", "noderivs", "cc", "sa", "nc", "nd"]
#: Numbers that tell a licence's versions apart; they count only for licences whose name has a version.
_VERSIONS = ["1", "2", "3", "4"]
#: Dice coefficient, in percent, from which a run of words counts as a notice.
PERCENT = 80


def _words(text: Column) -> Column:
    """Lower-cased words of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_bigrams(rows: DataFrame) -> DataFrame:
    """Add ``bigrams``, which start at each of the ``words``; the last word forms a bigram with nothing."""
    return rows.withColumn("bigrams", F.transform(
        "words", lambda w, i: F.xxhash64(w, F.coalesce(F.get("words", i + 1), F.lit("")))))


def _known(spark: SparkSession, templates: list[tuple[str, str]], percent: int) -> DataFrame:
    """Templates with their distinct bigrams, the most words of a run like them, and marks, of which such a run has one.

    A run of s bigrams with c in common has s >= c, so c is at least percent / (200 - percent) of the template's. Marks
    are one more than a run may lack; long bigrams are taken, as they are rare in other text.
    """
    rows = spark.createDataFrame([(name, text) for name, text in templates], "licence string, notice string")
    rows = _with_bigrams(rows.withColumn("words", _words(F.col("notice"))))
    by_length = F.array_distinct(F.transform(F.sort_array(F.transform("bigrams", lambda b, i: F.struct(
        F.length(F.get("words", i)) + F.coalesce(F.length(F.get("words", i + 1)), F.lit(-99)), b.alias("b"))), asc=False), lambda x: x["b"]))
    distinct = F.array_distinct("bigrams")
    least = F.ceil(F.size(distinct) * percent / (200 - percent)).cast("int")
    watched = F.when(F.col("licence").rlike(r"-\d\.\d$"), F.array(*map(F.lit, TELLING_WORDS + _VERSIONS))).otherwise(
        F.array(*map(F.lit, TELLING_WORDS)))
    single = lambda words: F.transform(words, lambda w: F.xxhash64(w, F.lit("")))
    return rows.select(
        single(watched).alias("watched"), single(F.array_intersect("words", watched)).alias("telling"),
        "licence", distinct.alias("notice"), least.alias("least"), F.slice(by_length, 1, F.size(distinct) - least + 1).alias("marks"),
        F.ceil(F.size("words") * (200 - percent) / percent).cast("int").alias("reach")).filter("size(notice) > 0")


def _best_runs(percent: int) -> tuple[Column, Column]:
    """Where runs may end in an area, and for each start in its first ``reach`` words the run most like the template, if alike enough."""
    hit = lambda i: F.array_contains("notice", F.get("area.bigrams", i))
    ends_notice = lambda i: F.array_contains("notice", F.get("area.lasts", i))
    places = F.sequence(F.lit(0), F.size("area.bigrams") - 1)
    starts = F.filter(places, lambda i: (i < F.col("reach")) & hit(i) & (
        (i == 0) | ~F.coalesce(hit(i - 1), F.lit(False)) | (F.get("area.bigrams", i) == F.get("notice", F.lit(0)))))
    ends = F.filter(places, lambda i: ends_notice(i) | (i > 0) & F.coalesce(hit(i - 1), F.lit(False)) & ~hit(i))

    def run(i: Column, end: Column) -> Column:
        own = F.array_union(F.slice("area.bigrams", i + 1, end - i), F.array(F.get("area.lasts", end)))
        common = F.size(F.array_intersect(own, "notice"))
        words = F.slice("area.lasts", i + 1, end - i + 1)
        told = F.array_intersect(words, "watched")
        same = (F.size(told) == F.size("telling")) & (F.size(F.array_except("telling", told)) == 0)
        return F.when(same, F.struct((2 * common / (F.size(own) + F.size("notice"))).alias("dice"), common.alias("common"), (-end).alias("minus_end"), i.alias("start")))

    best = F.transform(starts, lambda i: F.array_max(F.transform(F.filter(
        F.col("ends"), lambda e: (e - i + 1 >= F.col("least")) & (e - i < F.col("reach"))), lambda e: run(i, e))))
    return ends, F.filter(best, lambda r: r["dice"] * 100 >= percent)


def _apart(runs: Column) -> Column:
    """Of overlapping runs the best one, taken greedily from the best run of all."""
    none = F.filter(runs, lambda r: F.lit(False))
    return F.aggregate(runs, none, lambda kept, r: F.when(F.exists(
        kept, lambda k: (k["start"] <= r["end"]) & (r["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(r))))


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, percent: int = PERCENT) -> DataFrame:
    """Licence notices in documents, on one line or several.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, line (where the notice starts, numbered
    from 0), licence and dice. Where templates match overlapping words, the one with the most common bigrams, weighted by
    dice, is taken; of equal ones, the first by name. Null and empty texts have no notices. Repeated rows have repeated results.
    """
    known = _known(docs.sparkSession, templates or TEMPLATES, percent)
    marks = F.lit(np.array(sorted({m for r in known.select("marks").collect() for m in r[0]}), np.int64))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.transform(
        F.split("text", r"\r?\n"), _words).alias("lines")).withColumn("words", F.flatten("lines"))
    texts = _with_bigrams(texts).withColumn("found", F.array_intersect("bigrams", marks))
    # Coalesced, as Spark would copy the expressions above into a filter on their being not null.
    near = texts.join(F.broadcast(known), F.coalesce(F.arrays_overlap("found", "marks"), F.lit(False)))
    own = F.array_intersect("found", "marks")
    tiles = F.array_distinct(F.flatten(F.filter(F.transform("bigrams", lambda b, i: F.when(F.array_contains("own", b), F.array(
        F.greatest(F.floor(i / F.col("reach")) - 1, F.lit(0)), F.floor(i / F.col("reach"))))), lambda t: t.isNotNull())))
    part = lambda values, tile: F.slice(values, (tile * F.col("reach") + 1).cast("int"), 2 * F.col("reach"))
    areas = near.withColumn("own", own).withColumn("line_of", F.flatten(F.transform("lines", lambda w, i: F.array_repeat(i, F.size(w))))).select(
        "row", "doc_id", "licence", "notice", "watched", "telling", "least", "reach", F.explode_outer(F.transform(tiles, lambda t: F.struct(
            (t * F.col("reach")).alias("first"), part("bigrams", t).alias("bigrams"), part("line_of", t).alias("lines"),
            F.transform(part("words", t), lambda w: F.xxhash64(w, F.lit(""))).alias("lasts")))).alias("area"))
    ends, best = _best_runs(percent)
    runs = areas.withColumn("ends", ends).select("row", "doc_id", "licence", "area.first", "area.lines", F.explode_outer(best).alias("run")).filter(
        "run is not null")
    notices = runs.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("run.common") * F.col("run.dice")).alias("rank"), "licence", (F.col("first") + F.col("run.start")).alias("start"),
        (F.col("first") - F.col("run.minus_end")).alias("end"), F.get("lines", F.col("run.start")).alias("line"), F.col("run.dice").alias("dice")))).alias("runs"))
    return notices.select("doc_id", F.explode_outer(_apart(F.col("runs"))).alias("n")).select("doc_id", "n.line", "n.licence", "n.dice")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(documents(spark, tables_dir))
