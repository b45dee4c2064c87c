"""How the matchup edges changed between two states of the received match files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketgraph.operators import matchups as M

SIDES = ["old", "new"]


def file_versions(docs: DataFrame, published: datetime) -> DataFrame:
    """The files (``doc_id``) that count: ``in_old`` as their source's latest before ``published``, ``in_new`` as its latest of all.

    A file that was the latest then and still is counts in both.
    """
    version = F.struct("arrived", "doc_id")
    latest = docs.groupBy("source").agg(
        F.max(F.when(F.col("arrived") < F.lit(published), version))["doc_id"].alias("old"), F.max(version)["doc_id"].alias("new"))
    return latest.select(F.explode(F.array_distinct(F.array(*SIDES))).alias("doc_id"), *SIDES).filter(
        "doc_id is not null").select("doc_id", *(F.col("doc_id").eqNullSafe(F.col(s)).alias(f"in_{s}") for s in SIDES))


def edge_changes(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Edges that were added, removed or changed, with their old and new figures.

    ``deliveries`` carry the ``doc_id`` of their file. They are summed once per pair and kind of file;
    both states' edges follow from those sums.
    """
    pairs = M.pair_totals(M.legal_deliveries(deliveries.join(versions, "doc_id")), ["in_old", "in_new"])
    measures = [c for c in pairs.columns if c not in ("in_old", "in_new", "src", "dst")]
    both = pairs.groupBy("src", "dst").agg(*(
        F.struct(F.lit(side).alias("side"), *(F.sum(F.when(F.col(f"in_{side}"), F.col(c))).alias(c) for c in measures)).alias(side)
        for side in SIDES))
    edges = M.matchup_edges(both.select("src", "dst", F.inline(F.array(*SIDES))), keys=["side"])
    figures = F.struct(*(c for c in edges.columns if c not in ("side", "src", "dst")))
    beside = edges.groupBy("src", "dst").agg(*(F.max(F.when(F.col("side") == side, figures)).alias(side) for side in SIDES))
    old, new = F.col("old"), F.col("new")
    columns = {"balls": "balls_faced", "runs": "runs_scored", "dismissals": "dismissals", "dominance": "dominance_score"}
    return beside.filter(~old.eqNullSafe(new)).select(
        "src", "dst", F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        *(F.col(side)[column].alias(f"{side}_{name}") for name, column in columns.items() for side in SIDES))
