"""Graph-algorithm jobs over a tables folder: PageRank, components, communities and separation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import session
from wicketgraph.operators import graph_algorithms as G
from wicketgraph.operators.communities import communities
from wicketgraph.operators.matchups import DEFAULT_BOWLER
from wicketgraph.operators.similarity import dominated_bowlers, most_similar
from wicketgraph.plans.analysis import matchup_edges


def _graph(spark: SparkSession, tables_dir: str) -> G.Graph:
    session.shared_dir(spark)  # rounds are checkpointed to the shared folder
    return G.matchup_graph(matchup_edges(spark, tables_dir))


def matchup_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iterated PageRank on the batter-to-bowler graph (d = 0.85), each edge one equal share."""
    return G.pagerank(_graph(spark, tables_dir))


def weighted_matchup_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank where a batter's rank flows to bowlers in proportion to balls faced."""
    return G.pagerank(_graph(spark, tables_dir), weight=F.col("balls_faced"))


def player_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of players linked by qualifying matchups, direction ignored."""
    return G.connected_components(_graph(spark, tables_dir))


def player_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of players who mostly meet each other, such as leagues or eras."""
    return communities(_graph(spark, tables_dir))


def separation_from_player(spark: SparkSession, tables_dir: str, source: str = DEFAULT_BOWLER) -> DataFrame:
    """Degrees of separation from one player through qualifying matchups."""
    return G.hops_from(_graph(spark, tables_dir), source)


def similar_batters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each batter, the ``k`` others who dominate most nearly the same bowlers, to find a replacement for a given attack."""
    session.shared_dir(spark)
    return most_similar(dominated_bowlers(matchup_edges(spark, tables_dir)), k)
