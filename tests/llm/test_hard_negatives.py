"""Mined negatives equal those found by looking at all rows of each anchor."""

import math

import numpy as np
from pyspark.sql import functions as F

from wicketgraph.llm import hard_negatives


def all_rows_looked_at(rows, is_anchor, positives, negatives, percent, scale):
    rows = [(i, label, [math.floor(x * scale) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, label, vector) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for n, (i, other, v) in enumerate(rows) if n != at)
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            window = [s for s in scored if not s[2] and percent * -minus <= 100 * -s[0] <= 100 * -minus][:negatives]
            found += [(anchor, positive, n + 1, s[1], -minus, -s[0]) for n, s in enumerate(window)]
    return sorted(found)


def check(spark, rows, **settings):
    settings = {"positives": 5, "negatives": 5, "percent": 80, "scale": 256} | settings
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, label int, embedding array<double>, score double")
    found = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 4 == 0, **settings).collect()
    expected = all_rows_looked_at(rows, lambda i: i % 4 == 0, *settings.values())
    assert sorted(map(tuple, found)) == expected
    return expected


def test_negatives_near_a_positive(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(4)), v) for i, v in enumerate((rng.normal(size=(300, 6)) + 0.5).round(1).tolist())]
    assert check(spark, rows)
    assert check(spark, rows, positives=2, negatives=9, percent=50, scale=4)


def test_ties_copies_and_unusable_rows(spark):
    same = [(i, i % 3, [1.0, 0.5]) for i in range(60)]
    odd = [(100, None, [1.0, 1.0]), (104, 1, None), (108, 1, [math.nan, 1.0]), (112, 1, [None, 1.0]), (116, 1, [math.inf, 0.0]),
           (120, 1, [0.0, 0.0]), (124, 2, [-1.0, -1.0]), (128, 77, [9.0, 9.0]), (132, 1, [3e6, 1e6]), (None, 1, [1.0, 1.0]), (7, 1, [1.0, 0.5])]
    assert check(spark, same + odd)
    assert check(spark, []) == []


def test_anchors_too_many_to_send_everywhere(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    assert check(spark, [(i, i % 2, [i / 7, 1.0]) for i in range(80)])
