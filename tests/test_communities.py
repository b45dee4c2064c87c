"""Modularity of the groups found, beside the best of all groupings and a graph with known groups."""

from collections import Counter

import pytest

from wicketgraph.operators.communities import communities
from wicketgraph.operators.graph_algorithms import matchup_graph

EDGES = "src string, dst string, balls_faced bigint"


def modularity(edges, group):
    edges = [e for e in edges if e[0] != e[1]]
    total = sum(w for *_, w in edges)
    ends = Counter()
    for a, b, w in edges:
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(w for a, b, w in edges if group[a] == group[b]) / total - sum((n / (2 * total)) ** 2 for n in ends.values())


def groupings(items):
    if not items:
        yield {}
        return
    for rest in groupings(items[1:]):
        for g in {*rest.values(), items[0]}:
            yield {**rest, items[0]: g}


@pytest.mark.parametrize("edges", [
    # Made-up players: two trios that met once, and everyone against everyone.
    [("a", "b", 20), ("b", "c", 15), ("c", "a", 30), ("d", "e", 20), ("e", "f", 25), ("f", "d", 12), ("c", "d", 12), ("a", "a", 99), ("b", "a", 3)],
    [(a, b, 12) for a in "abcde" for b in "abcde" if a < b],
])
def test_groups_are_nearly_the_best_ones(spark, edges):
    found = {r.id: r.community for r in communities(matchup_graph(spark.createDataFrame(edges, EDGES))).collect()}
    players = sorted({p for a, b, _ in edges for p in (a, b)})
    assert sorted(found) == players
    assert all(min(p for p in players if found[p] == g) == g for g in found.values())
    best = max(modularity(edges, g) for g in groupings(players))
    assert modularity(edges, found) >= 0.8 * best - 1e-9


def test_leagues_are_told_apart(spark):
    league = lambda name: [(f"{name}{i}", f"{name}{j}", 12 + (i * j) % 9) for i in range(8) for j in range(8, 16)]
    edges = [*league("a"), *league("b"), *league("c"), ("a1", "b9", 12), ("b1", "c9", 12), (None, "a1", 50), ("z", "z", 40)]
    found = communities(matchup_graph(spark.createDataFrame(edges, EDGES))).collect()
    assert {r.community for r in found if r.id[0] == "a"} == {"a0"}
    assert len(found) == 48 and len({r.community for r in found}) == 3


def test_no_players(spark):
    assert communities(matchup_graph(spark.createDataFrame([("a", "a", 12)], EDGES))).collect() == []
