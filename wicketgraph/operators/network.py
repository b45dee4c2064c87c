"""The network view: a subgraph of the reports, sized and coloured for drawing.

The view takes the first players of the players report and the first links of
the edges report, keeps links whose two ends are both chosen players, and
derives node sizes, hub colours and link widths. It also numbers the
leaderboards of the metrics report and formats its headline numbers.
All inputs are bounded report lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketgraph import schemas
from wicketgraph.functions.formatting import deliveries_in_millions, fixed, grouped_digits, millions

# Node size per unit of score, and the score above which a player is drawn as a hub.
NODE_SCALE = 500.0
HUB_SCORE = 0.15
HUB_COLOR = "#3B82F6"
NODE_COLOR = "#6B7280"
# Link width is the dominance over this divisor, but never thinner than the minimum.
LINK_DIVISOR = 5.0
MIN_LINK_WIDTH = 0.5


def report_body(files: DataFrame, name: str) -> DataFrame:
    return files.filter(F.col("name") == F.lit(name)).select("body")


def report_elements(files: DataFrame, name: str, ddl: str) -> DataFrame:
    """Elements of one array report with their 0-based ``position`` in file order."""
    parsed = report_body(files, name).select(
        F.posexplode(F.from_json(F.col("body"), f"array<struct<{ddl}>>")).alias("position", "e"))
    return parsed.select(F.col("position").cast("bigint").alias("position"), "e.*")


def metrics_report(files: DataFrame) -> DataFrame:
    """The metrics report as one row with the totals and the three lists."""
    return report_body(files, "metrics.json").select(
        F.from_json(F.col("body"), schemas.METRICS_REPORT_DDL).alias("m")).select("m.*")


def network_top_players(players: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` elements of the players report, as they stand in the file."""
    return players.filter(F.col("position") < k)


def network_top_edges(edges: DataFrame, k: int = 300) -> DataFrame:
    """The first ``k`` elements of the edges report: the candidate links."""
    return edges.filter(F.col("position") < k)


def induced_subgraph(links: DataFrame, players: DataFrame) -> DataFrame:
    """Candidate links whose source and target are both among the chosen players.

    Semi-joins keep each link once however often an id repeats among the
    players, and a null end matches nothing.
    """
    ids = players.select(F.col("id"))
    kept = links.join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
    kept = kept.join(ids.withColumnRenamed("id", "target"), "target", "left_semi")
    return kept.select(*links.columns)


def network_nodes(players: DataFrame, scale: float = NODE_SCALE, hub: float = HUB_SCORE) -> DataFrame:
    """One drawn node per chosen player row: label, size, radius and hub colour."""
    val = F.col("pagerank") * F.lit(float(scale))
    return players.select(
        "position", "id", F.col("id").alias("name"), val.alias("val"),
        (val / F.lit(50.0)).alias("radius"),
        F.when(F.col("pagerank") > F.lit(float(hub)), F.lit(HUB_COLOR)).otherwise(F.lit(NODE_COLOR)).alias("color"),
    )


def network_links(subgraph: DataFrame) -> DataFrame:
    """One drawn link per kept edge: value is the dominance, width at least the minimum."""
    value = F.col("dominance")
    return subgraph.select(
        "position", "source", "target", value.alias("value"),
        F.greatest(value / F.lit(LINK_DIVISOR), F.lit(MIN_LINK_WIDTH)).alias("width"),
    )


def leaderboard_ranks(metrics: DataFrame, score_k: int = 20, activity_k: int = 10) -> DataFrame:
    """Numbered dashboard boards: top ``score_k`` by score, top ``activity_k`` of each activity list."""
    boards = [
        ("score", "top_players_by_pagerank", "score", score_k),
        ("batters", "most_active_batters", "bowlers_faced", activity_k),
        ("bowlers", "most_active_bowlers", "batters_bowled_to", activity_k),
    ]
    parts = []
    for board, column, value, k in boards:
        rows = metrics.select(F.posexplode(F.col(column)).alias("pos", "e")).filter(F.col("pos") < k)
        parts.append(rows.select(
            F.lit(board).alias("board"), (F.col("pos") + 1).cast("bigint").alias("rank"),
            F.col("e.player").alias("player"), F.col(f"e.{value}").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matchup_cards(asymmetric: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` asymmetric matchups as display rows: dominance to 2 places, strike rate to 1."""
    return asymmetric.filter(F.col("position") < k).select(
        "position", "batter", "bowler", "runs", "balls", "dismissals",
        fixed(F.col("dominance"), 2).alias("dominance_text"),
        fixed(F.col("strike_rate"), 1).alias("strike_rate_text"),
        "bowler_career_wickets")


def score_texts(players: DataFrame) -> DataFrame:
    """Player scores as display text: 3 places on leaderboards, 4 places in node details."""
    return players.select("position", "id", fixed(F.col("pagerank"), 3).alias("score_text"),
                          fixed(F.col("pagerank"), 4).alias("detail_text"))


def report_number_columns(metrics: DataFrame) -> DataFrame:
    """Headline numbers as display text: grouped players and interactions, deliveries in millions."""
    return metrics.select(
        grouped_digits(F.col("total_players")).alias("players_text"),
        grouped_digits(F.col("total_interactions")).alias("interactions_text"),
        millions(F.col("total_deliveries_analyzed"), 1).alias("deliveries_text"),
    )


def headline_detail(metrics: DataFrame) -> DataFrame:
    """The deliveries analysed in millions to two places, as the overview card shows them."""
    return metrics.select(deliveries_in_millions(F.col("total_deliveries_analyzed")).alias("deliveries_millions"))
