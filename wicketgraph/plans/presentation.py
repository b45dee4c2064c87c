"""Presentation jobs: the network view and the dashboard numbers from the reports.

The reports come either from a report folder written by the analysis job or
from a (name, body) table of report texts; :func:`load_reports` accepts both
shapes through :func:`wicketgraph.sources.reports.read_report_folder`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wicketgraph import schemas, session
from wicketgraph.operators import network as N
from wicketgraph.sources import reports as io

PLAYERS_SHOWN = 100
EDGES_SHOWN = 300


@dataclass
class NetworkView:
    nodes: DataFrame
    links: DataFrame
    leaderboards: DataFrame
    headline: DataFrame
    matchup_cards: DataFrame
    scores: DataFrame
    headline_detail: DataFrame


def load_reports(files: DataFrame) -> DataFrame:
    """Check that all four reports are present and well formed, failing as a whole if not.

    Returns ``files`` for the callers that go on to read the reports.
    """
    io.scan_reports(files)
    return files


def players(files: DataFrame) -> DataFrame:
    return N.report_elements(files, "players.json", schemas.PLAYERS_REPORT_DDL)


def edges(files: DataFrame) -> DataFrame:
    return N.report_elements(files, "edges.json", schemas.EDGES_REPORT_DDL)


def network_view(files: DataFrame, players_shown: int = PLAYERS_SHOWN, edges_shown: int = EDGES_SHOWN) -> NetworkView:
    """Build the subgraph, nodes, leaderboards and headline numbers from the four reports."""
    load_reports(files)
    chosen = N.network_top_players(players(files), players_shown)
    links = N.network_links(N.induced_subgraph(N.network_top_edges(edges(files), edges_shown), chosen))
    metrics = N.metrics_report(files)
    return NetworkView(
        nodes=N.network_nodes(chosen), links=links,
        leaderboards=N.leaderboard_ranks(metrics), headline=N.report_number_columns(metrics),
        matchup_cards=N.matchup_cards(N.report_elements(files, "asymmetric_matchups.json",
                                                        schemas.ASYMMETRIC_REPORT_DDL)),
        scores=N.score_texts(chosen),
        headline_detail=N.headline_detail(metrics),
    )


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_report_files(spark, tables_dir)


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report elements with their positions; fails as a whole if any report is bad."""
    return io.scan_reports(_files(spark, tables_dir))


def network_top_players(spark: SparkSession, tables_dir: str, k: int = PLAYERS_SHOWN) -> DataFrame:
    """The first ``k`` rows of the players report: the node set of the network view."""
    return N.network_top_players(players(_files(spark, tables_dir)), k)


def network_top_edges(spark: SparkSession, tables_dir: str, k: int = EDGES_SHOWN) -> DataFrame:
    """The first ``k`` rows of the edges report: the candidate links."""
    return N.network_top_edges(edges(_files(spark, tables_dir)), k)


def induced_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate links whose two ends are both among the chosen players."""
    files = _files(spark, tables_dir)
    return N.induced_subgraph(N.network_top_edges(edges(files), EDGES_SHOWN),
                              N.network_top_players(players(files), PLAYERS_SHOWN))


def network_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawn nodes: label, size, radius and hub colour of each chosen player."""
    return N.network_nodes(network_top_players(spark, tables_dir))


def network_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawn links: value and width of each kept edge."""
    return N.network_links(induced_subgraph(spark, tables_dir))


def leaderboard_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered dashboard leaderboards from the metrics report."""
    return N.leaderboard_ranks(N.metrics_report(_files(spark, tables_dir)))


def report_number_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard headline numbers as display text."""
    return N.report_number_columns(N.metrics_report(_files(spark, tables_dir)))


def network_view_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole presentation job over the report table; returns its links."""
    return network_view(_files(spark, tables_dir)).links
