"""Matches that were loaded into the delivery table more than once.

A match loaded twice has every row an even number of times. Equal rows within
one load are real deliveries, so rows cannot simply be made distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketgraph import schemas
from wicketgraph.operators.audit import row_hashes

MATCH_COLUMNS = ["match_id", "match_date", "venue", "city", "season"]


def _same_match(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in MATCH_COLUMNS))


def _greatest_common_divisor(counts: Column) -> Column:
    """Greatest whole number that divides every element of an array of positive numbers.

    It divides the smallest element, so only that one's divisors are tried; they come in pairs around its root.
    """
    least = F.array_min(counts)
    small = F.filter(F.sequence(F.lit(1).cast("bigint"), F.floor(F.sqrt(least))), lambda d: least % d == 0)
    divisors = F.concat(small, F.transform(small, lambda d: (least / d).cast("bigint")))
    return F.array_max(F.filter(divisors, lambda d: F.forall(counts, lambda n: n % d == 0)))


def _loads(copies: DataFrame, keys: list[str]) -> DataFrame:
    return copies.groupBy(*keys).agg(
        _greatest_common_divisor(F.collect_set("copies")).alias("times_loaded"), F.sum("copies").alias("n_rows"))


def possible_loads(deliveries: DataFrame) -> DataFrame:
    """Per match, its rows and how often it was loaded at most, from a 64-bit hash of each row.

    Rows that share a hash are counted together. The true number of loads divides that sum too, so a
    match that comes out as loaded once was loaded once; the others need :func:`row_copies`.
    Only hashes are shuffled, 128 bits for the match, and dealt out before they are counted, as a task that
    counted a whole split would hold nearly all of it.
    """
    match = ["hash", "hash_2"]
    rows = deliveries.select(*row_hashes(MATCH_COLUMNS), row_hashes(schemas.DELIVERY_COLUMNS)[0].alias("row"))
    counted = rows.repartition("row").groupBy(*match, "row").agg(F.count(F.lit(1)).alias("copies"))
    matches = deliveries.select(*MATCH_COLUMNS).distinct().select(*MATCH_COLUMNS, *row_hashes(MATCH_COLUMNS))
    return matches.join(_loads(counted, match), match).select(*MATCH_COLUMNS, "times_loaded", "n_rows")


def row_copies(deliveries: DataFrame, possible: DataFrame) -> DataFrame:
    """Every distinct row, with its ``copies``, of the matches that may have been loaded more than once."""
    suspects = possible.filter("times_loaded > 1")
    rows = deliveries.join(suspects, _same_match(deliveries, suspects), "left_semi")
    return rows.repartition(*schemas.DELIVERY_COLUMNS).groupBy(*schemas.DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def match_loads(possible: DataFrame, copies: DataFrame) -> DataFrame:
    """Per match: ``times_loaded``, ``n_rows`` and the rows of one load, ``n_kept``."""
    loads = possible.filter("times_loaded = 1").unionByName(_loads(copies, MATCH_COLUMNS))
    return loads.withColumn("n_kept", (F.col("n_rows") / F.col("times_loaded")).cast("bigint"))


def one_load(deliveries: DataFrame, loads: DataFrame, copies: DataFrame) -> DataFrame:
    """The deliveries with each match as it was loaded once."""
    repeated = loads.filter("times_loaded > 1")
    untouched = deliveries.join(repeated, _same_match(deliveries, repeated), "left_anti")
    kept = copies.join(repeated, _same_match(copies, repeated)).select(
        *(copies[c] for c in schemas.DELIVERY_COLUMNS),
        F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("copies") / F.col("times_loaded")).cast("bigint"))).alias("copy"))
    return untouched.select(*schemas.DELIVERY_COLUMNS).unionByName(kept.drop("copy"))


# Reference SQL (DuckDB) over a view named ``deliveries``. The greatest divisor is folded over the counts of a match.
MATCH_LOADS_SQL = """
WITH copies AS (
  SELECT match_id, match_date, venue, city, season, COUNT(*) AS n
  FROM deliveries
  GROUP BY match_id, match_date, venue, city, season, batting_team, "over", batter, bowler, runs_batter, runs_extras,
           runs_total, is_wicket, wicket_type, player_out, is_noball, is_wide
), loads AS (
  SELECT match_id, match_date, venue, city, season,
         list_reduce(list(n), lambda a, b: gcd(a, b))::BIGINT AS times_loaded, SUM(n)::BIGINT AS n_rows
  FROM copies GROUP BY match_id, match_date, venue, city, season
)
SELECT *, n_rows // times_loaded AS n_kept FROM loads
"""
