"""Checks of the delivery table and per-match and per-source summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketgraph import schemas


def _stripped(name):
    """The name without leading and trailing white space of any kind."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def _legal_flag():
    return ~F.col("is_wide") & ~F.col("is_noball")


def row_hashes(columns: list[str]) -> list[Column]:
    """``hash`` and ``hash_2``, 64 bits each, of the columns with null as a value of its own."""
    # A hash passes over nulls, so (null, 1) and (1, null) would be equal.
    values = [*map(F.col, columns), F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))]
    return [F.xxhash64(*values).alias("hash"), F.xxhash64(*reversed(values)).alias("hash_2")]


def deliveries_audit(deliveries: DataFrame) -> DataFrame:
    """One row of counts of what later analysis silently drops, merges or misreads.

    Distinct rows (nulls equal) are told apart by 128 bits of hashes. Only these and
    one number for what else is checked are shuffled. Rows are dealt out before they
    are counted: most are distinct, and a task that counted a whole split would hold nearly all of it.
    """
    runs_known = F.col("runs_batter").isNotNull() & F.col("runs_extras").isNotNull() & F.col("runs_total").isNotNull()
    checks = {
        "n_legal": _legal_flag(),
        "n_null_batter": F.col("batter").isNull(),
        "n_null_bowler": F.col("bowler").isNull(),
        "n_unknown_date": F.col("match_date").isNull() | (F.col("match_date") == F.lit("unknown")),
        "n_total_mismatch": runs_known & (F.col("runs_total") != F.col("runs_batter") + F.col("runs_extras")),
        "n_untrimmed_names": (F.col("batter") != _stripped(F.col("batter"))) | (F.col("bowler") != _stripped(F.col("bowler"))),
    }
    bits = {name: 1 << k for k, name in enumerate(checks)}
    found = reduce(Column.__add__, (F.when(check, bits[name]).otherwise(0) for name, check in checks.items()))
    groups = deliveries.select(*row_hashes(schemas.DELIVERY_COLUMNS), found.alias("found")).repartition(
        "hash", "hash_2").groupBy("hash", "hash_2", "found").agg(F.count(F.lit(1)).alias("n"))

    def total(n):
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

    counts = {name: total(F.when(F.col("found").bitwiseAND(bit) > 0, F.col("n"))) for name, bit in bits.items()}
    counts |= {"n_rows": total(F.col("n")), "n_repeated": total(F.col("n") - 1)}
    return groups.agg(*(counts[name].alias(name) for name in (
        "n_rows", "n_legal", "n_null_batter", "n_null_bowler", "n_unknown_date", "n_total_mismatch", "n_repeated",
        "n_untrimmed_names")))


def match_delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Per match id: deliveries, legal balls, runs, wickets and distinct batting teams.

    Two aggregation levels (match and team, then match) replace a distinct
    count, so the first level combines map-side even for a very large match.
    """
    per_team = deliveries.groupBy("match_id", "batting_team").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_legal_flag()).alias("legal"),
        F.sum("runs_total").alias("runs"),
        F.count_if(F.col("is_wicket")).alias("wickets"),
    )
    return per_team.groupBy("match_id").agg(
        F.sum("n").cast("bigint").alias("n_deliveries"),
        F.sum("legal").cast("bigint").alias("n_legal"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"),
        F.count("batting_team").cast("bigint").alias("n_innings_teams"),
    )


def duplicate_match_ids(catalog: DataFrame) -> DataFrame:
    """Match ids produced by at least two distinct sources, from a one-row-per-source catalog."""
    return catalog.groupBy("match_id").agg(
        F.count_distinct("source").alias("n_sources"),
        F.min("source").alias("first_source"),
        F.max("source").alias("last_source"),
    ).filter(F.col("n_sources") >= 2)


# Reference SQL (DuckDB) over a view named ``deliveries``.
DELIVERIES_AUDIT_SQL = r"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS BIGINT) AS n_legal,
       CAST(COUNT(*) FILTER (WHERE batter IS NULL) AS BIGINT) AS n_null_batter,
       CAST(COUNT(*) FILTER (WHERE bowler IS NULL) AS BIGINT) AS n_null_bowler,
       CAST(COUNT(*) FILTER (WHERE match_date IS NULL OR match_date = 'unknown') AS BIGINT) AS n_unknown_date,
       CAST(COUNT(*) FILTER (WHERE runs_batter IS NOT NULL AND runs_extras IS NOT NULL AND runs_total IS NOT NULL
                               AND runs_total <> runs_batter + runs_extras) AS BIGINT) AS n_total_mismatch,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM deliveries) d) AS BIGINT) AS n_repeated,
       CAST(COUNT(*) FILTER (WHERE batter <> regexp_replace(batter, '^\s+|\s+$', '', 'g')
                               OR bowler <> regexp_replace(bowler, '^\s+|\s+$', '', 'g')) AS BIGINT) AS n_untrimmed_names
FROM deliveries
"""

MATCH_DELIVERY_COUNTS_SQL = """
SELECT match_id, CAST(COUNT(*) AS BIGINT) AS n_deliveries,
       CAST(COUNT(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS BIGINT) AS n_legal,
       CAST(COALESCE(SUM(runs_total), 0) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE is_wicket) AS BIGINT) AS wickets,
       CAST(COUNT(DISTINCT batting_team) AS BIGINT) AS n_innings_teams
FROM deliveries GROUP BY match_id
"""
