"""Near duplicates and benchmark overlap against plain comparison of all pairs and windows."""

import hashlib
import random
import re
import textwrap

import pytest

from wicketgraph.llm import decontaminate, licences, ngram_join, shingles

DOCS = "doc_id long, text string, label string, pos int"


def _words(rng, n):
    return [rng.choice("red green blue gold grey pink teal lime").upper() + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies with changed words, short, empty and null texts, and repeated rows."""
    rng = random.Random(3)
    rows = [None, "", "  \t", "one", "One two", "one two", "ÀB c", "àb c"]
    for _ in range(12):
        base = _words(rng, rng.randrange(30, 90))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(1000))
            rows.append("  ".join(copy))
    rows += ["same words again " * 2000, "same words again " * 1999]
    numbered = [(i, t, "x", 1) for i, t in enumerate(rows)]
    return [*numbered, numbered[9], (None, rows[9], "x", 1), (None, None, None, None)]


def _expected_components(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {g: min((r[0] for r, x in zip(rows, label) if x == g and r[0] is not None), default=None) for g in label}
    return [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, label)]


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 60)])
def test_components_equal_those_of_all_pairs(spark, texts, size, percent):
    found = ngram_join.similar_documents(spark.createDataFrame(texts, DOCS), size, percent).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _expected_components(texts, size, percent)))


def test_one_document_of_each_component_stays_with_its_columns(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    kept = ngram_join.without_near_duplicates(docs, 4, 85)
    assert kept.columns == docs.columns
    heads = {i for i, _, component in _expected_components(texts, 4, 85) if i is not None and i == component or component is None}
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None} == heads - {None} | {0, 1, 2}
    assert ids.count(None) == 2 and len([i for i in ids if i is not None]) == len(set(ids) - {None})


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_documents(empty).count() == 0
    assert decontaminate.benchmark_overlap(empty, items).count() == 0
    assert licences.licence_notices(empty).count() == 0


def test_every_shared_window_is_found(spark):
    rng = random.Random(5)
    items = [(i, " ".join(_words(rng, n))) for i, n in enumerate([25, 14, 10, 9, 3, 1])] + [(6, None), (7, "..."), (8, "a " * 30)]
    docs = [(0, None), (1, ""), (2, "a " * 50), (3, "É é É " * 9), (None, items[2][1])]
    for i in range(4, 40):
        words = _words(rng, rng.randrange(60))
        source = rng.choice(items[:6])[1].split()
        cut = rng.randrange(len(source))
        at = rng.randrange(len(words) + 1)
        docs.append((i, ", ".join(words[:at] + source[cut // 2:] + words[at:])))
    docs.append(docs[-1])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for i in range(len(words)):
            for n in range(1, 11):
                if i + n <= len(words) and tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        expected.append((doc, len(words), len(hit), sorted(map(str, found))))
    overlap = decontaminate.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = [tuple(r) for r in overlap.select("doc_id", "n_words", "n_hit", "item_ids").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_licence_lines(spark):
    rows = [(1, "intro\nReleased under the MIT licence.\nReleased under the MIT License.", "x", 1), (2, None, None, None),
            (3, "Licensed under the Apache License, Version 2.0\r\nmore", "x", 1), (4, "the MIT", "x", 1), (5, "", "x", 1)]
    found = licences.licence_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(1, 2, "MIT"), (3, 0, "Apache-2.0")}
    assert all(r.dice == 1.0 for r in found)


def test_licence_notices_wrapped_edited_and_within_text(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and text.endswith("conditions:"))
    apache = max((text for name, text in licences.TEMPLATES if name == "Apache-2.0"), key=len)
    bsd = {name: max((t for n, t in licences.TEMPLATES if n == name), key=len) for name in ("BSD-2-Clause", "BSD-3-Clause")}
    other = "Rain fell on the roof of the old mill and nobody came to the door. " * 3
    texts = [
        (other + mit + other, [(0, "MIT")]), ("# A tool\n#\n" + textwrap.fill(mit, 60), [(2, "MIT")]),
        (other + "\n" + textwrap.fill(apache, 70, initial_indent=" * ", subsequent_indent=" * ") + "\n" + other, [(1, "Apache-2.0")]),
        (textwrap.fill(bsd["BSD-2-Clause"], 50), [(0, "BSD-2-Clause")]), (textwrap.fill(bsd["BSD-3-Clause"], 50), [(0, "BSD-3-Clause")]),
        ("Foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
         "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.", [(0, "GPL-3.0")]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", [(0, "LGPL-3.0")]),
        ("Released under the MIT License.\nDocs: licensed under CC BY-SA 4.0. " + other, [(0, "MIT"), (1, "CC-BY-SA-4.0")]), (other, [])]
    found = licences.licence_notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [(i, *n) for i, (_, notices) in enumerate(texts) for n in notices]


def _searched_everywhere(text):
    """Notices in a text, found by comparing every run of words with every template."""
    split = lambda t: re.findall(r"[^\W_]+", t.lower())
    lines = [n for n, line in enumerate(text.split("\n")) for _ in split(line)]
    words, runs = split(text), []
    pairs = lambda w: set(zip(w, [*w[1:], ""], strict=True))
    for name, notice in licences.TEMPLATES:
        known, watched = pairs(split(notice)), set(licences.TELLING_WORDS) | (set("1234") if re.search(r"-\d\.\d$", name) else set())
        for start in range(len(words)):
            for end in range(start + len(known) * 2 // 3, min(len(words), start + len(known) * 3 // 2 + 2)):
                own = pairs(words[start:end + 1])
                dice = 2 * len(own & known) / (len(own) + len(known))
                if dice >= 0.8 and watched & set(words[start:end + 1]) == watched & set(split(notice)):
                    runs.append((-len(own & known) * dice, name, start, end))
    kept = []
    for _, name, start, end in sorted(runs):
        if all(end < s or e < start for _, s, e in kept):
            kept.append((name, start, end))
    return sorted((lines[start], name) for name, start, _ in kept)


def test_only_licences_that_a_text_grants_are_named(spark):
    terms = "This project is licensed under the terms of the {} license."
    shared = "This work is licensed under a Creative Commons {} License."
    texts = {
        terms.format("BSD"): [], terms.format("Apache"): [], terms.format("proprietary"): [], terms.format("MIT"): ["MIT"],
        shared.format("Attribution-NoDerivs 3.0 Unported"): ["CC-BY-ND-3.0"],
        shared.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"): ["CC-BY-NC-ND-3.0"],
        shared.format("Attribution-ShareAlike 4.0 International"): ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 1.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Some words first.\nIt is licensed under the GNU Affero General\nPublic License, version 3, and more words follow.": ["AGPL-3.0"],
        "Docs: licensed under CC BY-NC 4.0. Code: released under the MIT License.": ["CC-BY-NC-4.0", "MIT"],
        "Licensed under the Apache License, Version 1.1": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[] for _ in texts]
    for r in licences.licence_notices(docs).collect():
        found[r.doc_id].append((r.line, r.licence))
    assert [sorted(n for _, n in f) for f in found] == list(texts.values())
    assert [sorted(f) for f in found] == [_searched_everywhere(t) for t in texts]


def test_short_items_only_remove_documents_that_they_make_up(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    items = spark.createDataFrame([(1, "Paris"), (2, "the"), (3, passage), (4, "is"), (5, "big")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the city of Paris is big"), (2, "Paris."), (3, f"Before it all {passage} and after"), (4, "no"), (5, None)],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.without_benchmark_text(docs, items).collect()) == [1, 4, 5]


def test_sets_of_many_texts_equal_those_of_single_texts(texts):
    many = [text.encode() if text is not None else None for _, text, *_ in texts] + [b" a b\t\n", b"long text " * 20_000, b"x"]
    for size in (1, 4):
        found, ends = shingles.shingle_sets(many, size)
        assert [found[a:b].tolist() for a, b in zip(ends, ends[1:])] == [shingles.shingle_set(t, size).tolist() for t in many]
