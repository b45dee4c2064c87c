"""The most similar batters equal those found by comparing every two of them."""

import random
from collections import defaultdict

import pytest

from helpers import tables
from wicketgraph.operators.similarity import dominated_bowlers, most_similar
from wicketgraph.plans import analysis, graph


def compared_with_all(edges, k):
    sets = defaultdict(set)
    for batter, bowler, dominance in edges:
        if batter is not None and bowler is not None and dominance is not None and dominance > 0.5:
            sets[batter].add(bowler)
    rows = []
    for a, own in sets.items():
        others = sorted((-len(own & s) / len(own | s), b, len(own & s)) for b, s in sets.items() if b != a and own & s)
        rows += [(a, b, rank + 1, n, -s) for rank, (s, b, n) in enumerate(others[:k])]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_made_up_batters(spark, k):
    choose = random.Random(k)
    edges = {(f"b{i}", f"w{min(choose.randrange(30), choose.randrange(30))}") for i in range(60) for _ in range(choose.randrange(1, 12))}
    edges = [(a, b, 1.0) for a, b in edges] + [("b1", "w99", 0.5), ("b2", None, 2.0), (None, "w1", 2.0), ("lone", "nobody", 1.0), ("b3", "w98", None)]
    edges += [(f"copy{i}", f"w{j}", 0.6) for i in range(15) for j in (1, 2, 3)]
    table = spark.createDataFrame(edges, "src string, dst string, dominance_score double")
    assert sorted(map(tuple, most_similar(dominated_bowlers(table), k).collect())) == compared_with_all(edges, k)


def test_batters_of_the_delivery_table(spark):
    edges = analysis.matchup_edges(spark, tables("sf0.01")).select("src", "dst", "dominance_score").collect()
    found = graph.similar_batters(spark, tables("sf0.01")).collect()
    assert found and sorted(map(tuple, found)) == compared_with_all(edges, 10)
