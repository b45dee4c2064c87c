"""Iterative graph algorithms on the matchup graph, as rounds of joins and aggregations.

The graph: vertices are the distinct non-null names at either end of a
matchup edge (a name in both roles is one vertex); links are the edges with
both ends known. Each round is a join of the current vertex values with the
links and an aggregation by target, so the work is spread by vertex and link
partitions. After each round the vertex values are checkpointed to the
session's reliable checkpoint folder, which cuts the lineage (plans stay
small) and means a lost executor costs at most one round. The only values
brought to the driver are one or two numbers per round (a convergence
measure, a count), never vertices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


@dataclass
class Graph:
    vertices: DataFrame   # id
    links: DataFrame      # src, dst, balls_faced


def matchup_graph(edges: DataFrame) -> Graph:
    links = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst", "balls_faced")
    vertices = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    return Graph(vertices, links)


def _undirected(links: DataFrame) -> DataFrame:
    forward = links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return forward.union(forward.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter(
        F.col("a") != F.col("b")).distinct()


def pagerank(graph: Graph, weight: Column | None = None, damping: float = DAMPING,
             tol: float = 1e-7) -> DataFrame:
    """PageRank with dangling vertices spreading their rank evenly over all vertices.

    ``weight`` (a column of the links) divides a vertex's rank among its
    out-links in proportion to it; by default each out-link gets an equal
    share. Rounds continue until no vertex value changes by more than ``tol``
    relative; the scores sum to 1. Returns (id, pagerank).
    """
    links = graph.links.withColumn("w", (weight if weight is not None else F.lit(1.0)).cast("double"))
    out_total = links.groupBy("src").agg(F.sum("w").alias("w_total"))
    shares = links.join(out_total, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("share"))
    shares = shares.checkpoint()
    vertices = graph.vertices.join(out_total.select(F.col("src").alias("id"), F.lit(False).alias("dangling")),
                                   "id", "left").select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    vertices = vertices.checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("pagerank"))
    ranks = vertices.select("id", "dangling", F.lit(1.0 / n).alias("pr")).checkpoint()
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("pr")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    delta = math.inf
    while delta >= tol:
        contrib = ranks.join(shares, ranks["id"] == shares["src"]).groupBy("dst").agg(
            F.sum(F.col("pr") * F.col("share")).alias("c"))
        spread = damping * dangling_mass / n
        new = ranks.join(contrib, ranks["id"] == contrib["dst"], "left").select(
            "id", "dangling", F.col("pr").alias("old"),
            (F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("pr"))
        new = new.checkpoint()
        stats = new.agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("pr"))).alias("dangling")).first()
        ranks = new.select("id", "dangling", "pr")
        dangling_mass = stats["dangling"] or 0.0
        delta = stats["delta"]
    return ranks.select("id", F.col("pr").alias("pagerank"))


def component_labels(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest id reachable from each vertex: (id, label).

    ``vertices`` has a column ``id`` of any orderable type; ``links`` has two
    such columns, whose directions do not matter. Each round every vertex takes the
    smallest label among itself and its neighbours, then jumps to the label of
    its label (pointer jumping), so labels travel along long chains in about
    logarithmically many rounds rather than one link per round. Labels only
    ever decrease and always name a vertex of the same component; the rounds
    go on until no label changes.
    """
    ends = [F.col(c) for c in links.columns]
    both = F.array(F.struct(ends[0].alias("a"), ends[1].alias("b")), F.struct(ends[1].alias("a"), ends[0].alias("b")))
    links = links.select(F.explode(both).alias("l")).select("l.a", "l.b").filter(
        F.col("a") != F.col("b")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    moved = 1
    while moved:
        offered = links.join(labels, links["a"] == labels["id"]).select(F.col("b").alias("id"), "label")
        best = offered.groupBy("id").agg(F.min("label").alias("offer"))
        hooked = labels.join(best, "id", "left").select(
            "id", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("hook"))
        parent = labels.select(F.col("id").alias("hook"), F.col("label").alias("parent_label"))
        jumped = hooked.join(parent, "hook", "left").select(
            "id", F.least(F.col("hook"), F.coalesce(F.col("parent_label"), F.col("hook"))).alias("label"),
            F.col("old"))
        new = jumped.select("id", "label", (F.col("label") < F.col("old")).alias("moved")).checkpoint()
        moved = new.agg(F.count_if(F.col("moved"))).first()[0]
        labels = new.select("id", "label")
    return labels


def connected_components(graph: Graph) -> DataFrame:
    """Component of each vertex, links taken both ways: (id, component, component_size).

    ``component`` is the smallest id in the component (Spark orders strings by
    UTF-8 bytes, which is Unicode code-point order).
    """
    labels = component_labels(graph.vertices, graph.links.select("src", "dst"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "component_size")


def hops_from(graph: Graph, source: str) -> DataFrame:
    """Fewest links from ``source`` to every reachable vertex, links taken both ways: (id, hops).

    A breadth-first search: each round expands the frontier by one link and
    keeps only vertices not reached before, until none is new. Vertices next
    to the frontier were reached in this round or in the one before it, so a
    round looks back at two frontiers only and writes only its new vertices.
    """
    links = _undirected(graph.links).checkpoint()
    before = graph.vertices.filter(F.col("id") == F.lit(source)).select("id", F.lit(0).cast("bigint").alias("hops"))
    frontier = before.checkpoint()
    rounds = [frontier]
    recent = frontier
    while not frontier.isEmpty():
        step = frontier.join(links, frontier["id"] == links["a"]).select(F.col("b").alias("id")).distinct()
        fresh = step.join(recent, "id", "left_anti").select("id", F.lit(len(rounds)).cast("bigint").alias("hops")).checkpoint()
        recent = frontier.union(fresh)
        frontier = fresh
        rounds.append(fresh)
    return reduce(DataFrame.union, rounds)
