"""Leaderboards and bounded report lists.

Each is a sort followed by a limit, which Spark plans as one
``TakeOrderedAndProject``: every task keeps its own best ``k`` rows and only
those reach the final merge, so a top-k never sorts the whole table. Ties are
broken by name, nulls last, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketgraph.operators.matchups import EDGE_COLUMNS, by_dominance
from wicketgraph.operators.players import PLAYER_CENTRALITY_SQL


def _by_then_id(df: DataFrame, score: str, *extra) -> DataFrame:
    return df.orderBy(F.col(score).desc_nulls_last(), F.col("id").asc_nulls_last(), *extra)


def top_players(centrality: DataFrame, k: int = 100) -> DataFrame:
    """Vertex rows with the highest degree score: (id, pagerank)."""
    return _by_then_id(centrality.select("id", "pagerank"), "pagerank").limit(k)


def top_in_degree(centrality: DataFrame, k: int = 100) -> DataFrame:
    """Vertex rows with the highest in-degree: (id, inDegree)."""
    ranked = centrality.select("id", F.col("in_degree").alias("inDegree"))
    return _by_then_id(ranked, "inDegree").limit(k)


def top_out_degree(centrality: DataFrame, k: int = 100) -> DataFrame:
    """Vertex rows with the highest out-degree: (id, outDegree)."""
    ranked = centrality.select("id", F.col("out_degree").alias("outDegree"))
    return _by_then_id(ranked, "outDegree").limit(k)


def top_dominance(edges: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` edges with the highest dominance score."""
    return by_dominance(edges).limit(k).select(*EDGE_COLUMNS)


def top_edges(edges: DataFrame, k: int = 5000) -> DataFrame:
    """The ``k`` edges with the most legal balls: the edge set of the reports and network view."""
    return edges.orderBy(F.col("balls_faced").desc_nulls_last(), F.col("src").asc_nulls_last(),
                         F.col("dst").asc_nulls_last()).limit(k).select(*EDGE_COLUMNS)


def player_sample(centrality: DataFrame, k: int = 500) -> DataFrame:
    """The bounded players list, highest score first: id, pagerank, type, career_runs, wickets_taken."""
    ranked = _by_then_id(centrality, "pagerank", F.col("type").asc_nulls_last()).limit(k)
    return ranked.select("id", "pagerank", "type", "career_runs", "wickets_taken")


def ranked_list(df: DataFrame, order: list, k: int, fields: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` as one ordered array column ``items``.

    The limit bounds the list, so numbering the rows in one window and
    collecting them into a single row stays small whatever the input size.
    """
    top = df.orderBy(*order).limit(k).withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    collected = F.array_sort(F.collect_list(F.struct(F.col("_rank"), *[F.col(f) for f in fields])))
    return top.agg(F.transform(collected, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("items"))


# Reference SQL (DuckDB) over a view named ``deliveries``, stating what the
# leaderboards return; the centrality definition is shared.

TOP_PLAYERS_SQL = f"""
SELECT id, pagerank FROM ({PLAYER_CENTRALITY_SQL}) c ORDER BY pagerank DESC, id ASC NULLS LAST LIMIT 100
"""

TOP_IN_DEGREE_SQL = f"""
SELECT id, in_degree AS inDegree FROM ({PLAYER_CENTRALITY_SQL}) c ORDER BY in_degree DESC, id ASC NULLS LAST LIMIT 100
"""

TOP_OUT_DEGREE_SQL = f"""
SELECT id, out_degree AS outDegree FROM ({PLAYER_CENTRALITY_SQL}) c ORDER BY out_degree DESC, id ASC NULLS LAST LIMIT 100
"""

PLAYER_SAMPLE_SQL = f"""
SELECT id, pagerank, type, career_runs, wickets_taken FROM ({PLAYER_CENTRALITY_SQL}) c
ORDER BY pagerank DESC, id ASC NULLS LAST, type ASC LIMIT 500
"""
