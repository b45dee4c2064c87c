"""One name per player where stored names differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketgraph import schemas

NAME_COLUMNS = ["batter", "bowler", "player_out"]


def name_variants(deliveries: DataFrame) -> DataFrame:
    """Every stored name with the most used name of its player (ties to the smallest) and its own uses."""
    uses = deliveries.select(F.explode(F.array(*NAME_COLUMNS)).alias("name")).filter("name is not null").groupBy(
        "name").agg(F.count(F.lit(1)).alias("n_uses"))
    plain = F.lower(F.trim(F.regexp_replace("name", r"(?U)\s+", " ")))
    best = F.min(F.struct(-F.col("n_uses"), "name")).over(Window.partitionBy(plain))
    return uses.select("name", best["name"].alias("player"), "n_uses")


def with_one_name(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """The deliveries with every name replaced by its player; ``names`` is from :func:`name_variants`.

    Only names that change are joined, so the many rows of a player whose name stays meet no row there.
    """
    changed = names.filter("name != player")
    for column in NAME_COLUMNS:
        new = changed.select(F.col("name").alias(column), F.col("player").alias("_player"))
        deliveries = deliveries.join(new, column, "left").withColumn(column, F.coalesce("_player", column)).drop("_player")
    return deliveries.select(*schemas.DELIVERY_COLUMNS)


# Reference SQL (DuckDB) over a view named ``deliveries``.
NAME_VARIANTS_SQL = r"""
WITH uses AS (
  SELECT name, COUNT(*) AS n_uses FROM (
    SELECT batter AS name FROM deliveries UNION ALL SELECT bowler FROM deliveries UNION ALL SELECT player_out FROM deliveries)
  WHERE name IS NOT NULL GROUP BY name
)
SELECT name, first_value(name) OVER (PARTITION BY lower(trim(regexp_replace(name, '\s+', ' ', 'g')))
                                     ORDER BY n_uses DESC, name) AS player, n_uses
FROM uses
"""
