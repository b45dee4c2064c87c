"""PageRank, components and separation against plain-Python versions on the same edges."""

from collections import defaultdict, deque

import pytest

from helpers import tables
from wicketgraph.operators import graph_algorithms as G
from wicketgraph.plans import graph as jobs
from wicketgraph.plans.analysis import matchup_edges


@pytest.fixture(scope="module")
def links(spark):
    rows = matchup_edges(spark, tables("sf0.01")).select("src", "dst", "balls_faced").collect()
    return [(r.src, r.dst, r.balls_faced) for r in rows if r.src is not None and r.dst is not None]


def _pagerank(links, weighted, d=0.85, rounds=1000):
    nodes = sorted({a for a, _, _ in links} | {b for _, b, _ in links})
    n = len(nodes)
    out = defaultdict(list)
    for a, b, w in links:
        out[a].append((b, float(w) if weighted else 1.0))
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(pr[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, targets in out.items():
            total = sum(w for _, w in targets)
            for b, w in targets:
                new[b] += d * pr[a] * w / total
        pr = new
    return pr


@pytest.mark.parametrize("weighted", [False, True])
def test_pagerank_within_a_thousandth(spark, links, weighted):
    expected = _pagerank(links, weighted)
    job = jobs.weighted_matchup_pagerank if weighted else jobs.matchup_pagerank
    got = {r.id: r.pagerank for r in job(spark, tables("sf0.01")).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for v, p in expected.items():
        assert got[v] == pytest.approx(p, rel=1e-3)


def _neighbours(links):
    nb = defaultdict(set)
    for a, b, _ in links:
        nb[a].add(b)
        nb[b].add(a)
    return nb


def test_components(spark, links):
    nb = _neighbours(links)
    expected, seen = {}, set()
    for v in sorted(nb):
        if v in seen:
            continue
        comp, queue = [], deque([v])
        seen.add(v)
        while queue:
            x = queue.popleft()
            comp.append(x)
            for y in nb[x]:
                if y not in seen:
                    seen.add(y)
                    queue.append(y)
        smallest = min(comp, key=lambda s: s.encode("utf-8"))
        for x in comp:
            expected[x] = (smallest, len(comp))
    got = {r.id: (r.component, r.component_size) for r in jobs.player_components(spark, tables("sf0.01")).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # Made-up names forming a path and a separate pair.
    rows = [("e", "d", 12), ("d", "c", 12), ("c", "b", 12), ("b", "a", 12), ("x", "y", 12)]
    edges = spark.createDataFrame(rows, "src string, dst string, balls_faced bigint")
    got = {r.id: (r.component, r.component_size) for r in G.connected_components(G.matchup_graph(edges)).collect()}
    assert got == {**{v: ("a", 5) for v in "abcde"}, "x": ("x", 2), "y": ("x", 2)}


def test_separation(spark, links):
    nb = _neighbours(links)
    source = "Q Marrabeck-Tolvane"
    hops, queue = {source: 0}, deque([source])
    while queue:
        x = queue.popleft()
        for y in nb[x]:
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    got = {r.id: r.hops for r in jobs.separation_from_player(spark, tables("sf0.01")).collect()}
    assert got == hops
    assert G.hops_from(G.matchup_graph(matchup_edges(spark, tables("sf0.01"))), "nobody").count() == 0
