"""Groups of players who mostly meet each other, by optimising modularity.

Every player starts alone. In each round the players look at the groups of those they met and
join the one that raises modularity most. When no more is gained, each group becomes one vertex
and the rounds start again with the merged graph, so whole groups can join. At last single
players may move once more. Players decide all at once, so a group either takes in players or lets them go in a
round, and a move must still gain when better moves from and to the same groups have partly spoilt it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketgraph import session
from wicketgraph.operators.graph_algorithms import Graph

#: Rounds and merges go on while they raise modularity by more than this share of it.
LEAST_GAIN = 0.02
#: Gains below this share of a player's weight are taken for rounding.
_ROUNDING = 1e-9
#: How much of the weight of players who move to or from the same group counts against a move. They mostly also meet the
#: player who moves, which makes up for the rest.
_CROWDING = 0.25
#: Rounds without much gain after which players are settled, as not all groups are open in each.
_QUIET_ROUNDS = 2


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written and read back. A checkpoint would keep what the optimizer knows of its columns, which piles up over the rounds."""
    path = session.run_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _settled(vertices: DataFrame, links: DataFrame, groups: DataFrame, total: float, least_gain: float) -> tuple[DataFrame, float]:
    """Groups in which hardly any vertex gains by moving: (id, degree, loop, group), and their modularity.

    ``vertices`` has id, degree (the weight of a vertex's link ends) and loop (that of its links to itself), and ``links``
    has a, b and weight in both directions. ``groups`` (id, group) is where they start, and ``total`` is the sum of all degrees.
    """
    members, history, turn = vertices.join(groups, "id"), [], 0
    while True:
        takes_in = lambda group, turn=turn: F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(2)) == 0
        sizes = members.groupBy("group").agg(F.sum("degree").alias("size"))
        met = links.join(members.select(F.col("id").alias("b"), "group"), "b").select(F.col("a").alias("id"), "group", "weight")
        own = members.select("id", "group", F.lit(0.0).alias("weight"))
        stays = F.col("group") == F.col("old")
        shared = met.union(own).groupBy("id", "group").agg(F.sum("weight").alias("shared")).join(sizes, "group").join(
            members.withColumnRenamed("group", "old"), "id").withColumn("value", F.col("shared") - F.col("degree") * (
                F.col("size") - F.when(stays, F.col("degree")).otherwise(0.0)) / total)
        open_groups = F.when(~stays & takes_in(F.col("group")) & ~takes_in(F.col("old")), F.struct("value", "group"))
        choices = shared.groupBy("id", "degree", "loop", "old").agg(
            F.max(open_groups).alias("best"), F.max("value").alias("highest"), F.max(F.when(stays, F.col("value"))).alias("value"),
            F.sum(F.when(stays, F.col("shared") + F.col("loop") - F.col("degree") * F.col("size") / total)).alias("part"))
        least = F.col("degree") * _ROUNDING
        gain = F.coalesce(F.col("best.value") - F.col("value"), F.lit(0.0))
        choices = choices.withColumn("gain", gain).withColumn("alone", F.when(F.col("gain") <= least, F.col("id")))

        def moved_before(group: str | Column) -> Column:
            # Players who stay are partitions of their own, so that large groups are not gathered.
            better = Window.partitionBy(group, "alone").orderBy(F.desc("gain"), "id").rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum("degree").over(better), F.lit(0.0))

        sure = F.col("gain") - _CROWDING * F.col("degree") * (moved_before("best.group") + moved_before("old")) / total
        moved = choices.withColumn("group", F.when(F.col("alone").isNull() & (sure > least), F.col("best.group")).otherwise(
            F.col("old"))).select("id", "degree", "loop", "old", "group", "part", (F.col("highest") - F.col("value") > least).alias(
                "restless"))
        moved = _stored(moved)
        found = moved.agg(F.sum("part").alias("part"), F.count_if("restless").alias("restless"),
                          F.count_if(F.col("group") != F.col("old")).alias("moves")).first()
        turn += 1
        if found["restless"] and not found["moves"]:  # those who want to move are in, or want to join, the wrong half of the groups
            continue
        history.append(found["part"] / total)  # of the groups before this round's moves
        if history[-1] == max(history):
            best = moved.select("id", "degree", "loop", F.col("old").alias("group"))
        earlier = max(history[:-_QUIET_ROUNDS], default=float("-inf"))
        if not found["restless"] or max(history) - earlier <= least_gain * abs(max(history)):
            return best, max(history)
        members = moved.select("id", "degree", "loop", "group")


def communities(graph: Graph, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Group of every player with a link to another one: (id, community).

    Links are taken both ways and weigh as many balls as the two players met for. ``community`` is the smallest id of the
    group. Players whom no path of links joins never share one.
    """
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    links = graph.links.filter("src != dst").select(F.explode(ends).alias("l"), F.col("balls_faced").cast("double").alias("weight")).groupBy(
        "l.a", "l.b").agg(F.sum("weight").alias("weight")).checkpoint()
    vertices = links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("degree")).withColumn("loop", F.lit(0.0)).checkpoint()
    total = vertices.agg(F.sum("degree")).first()[0]
    players, meetings = vertices, links
    alone = lambda those: those.select("id", F.col("id").alias("group"))
    groups, highest = alone(vertices), float("-inf")
    while total:
        members, modularity = _settled(vertices, links, alone(vertices), total, least_gain)
        if modularity - highest <= least_gain * abs(modularity):
            break
        highest = modularity
        level = members.select(F.col("id").alias("group"), F.col("group").alias("merged"))
        groups = groups.join(level, "group").select("id", F.col("merged").alias("group")).checkpoint()
        merged = _stored(links.join(level.toDF("a", "x"), "a").join(level.toDF("b", "y"), "b").groupBy(
            F.col("x").alias("a"), F.col("y").alias("b")).agg(F.sum("weight").alias("weight")))
        within = F.col("a") == F.col("b")
        links = merged.filter(~within)
        loops = merged.groupBy(F.col("a").alias("group")).agg(F.sum(F.when(within, F.col("weight")).otherwise(0.0)).alias("within"))
        vertices = _stored(members.groupBy("group").agg(F.sum("degree").alias("degree"), F.sum("loop").alias("loop")).join(loops, "group").select(
            F.col("group").alias("id"), "degree", (F.col("loop") + F.col("within")).alias("loop")))
    if total:  # merged groups could only move as a whole, so single players may still gain
        groups = _settled(players, meetings, groups, total, least_gain)[0]
    names = groups.groupBy("group").agg(F.min("id").alias("community"))
    return groups.join(names, "group").select("id", "community")
