"""The flat delivery table as Parquet: plain, or laid out by season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas


def write_deliveries(deliveries: DataFrame, path: str) -> None:
    """Write the 17 delivery columns to ``path``, replacing earlier output."""
    deliveries.select(*schemas.DELIVERY_COLUMNS).write.mode("overwrite").parquet(path)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery table with its declared schema (no inference)."""
    return spark.read.schema(schemas.DELIVERIES_DDL).parquet(path)


def _season_folder(season: Column) -> Column:
    """Folder value of a season; tells an empty season from none, which Spark's own folders do not."""
    return F.coalesce(F.concat(F.lit("s-"), season), F.lit("none"))


def write_by_season(deliveries: DataFrame, path: str) -> None:
    """Write the table with one folder per season, replacing earlier output.

    Rows are first gathered by season into partitions of even size, so a large
    season has several files, a small one has one, and their number follows the data.
    """
    (deliveries.select(*schemas.DELIVERY_COLUMNS, _season_folder(F.col("season")).alias("season_folder"))
     .hint("rebalance", "season_folder").write.mode("overwrite").partitionBy("season_folder").parquet(path))


def read_by_season(spark: SparkSession, path: str) -> DataFrame:
    """The whole season-partitioned table."""
    return _with_folder(spark, path).select(*schemas.DELIVERY_COLUMNS)


def read_season(spark: SparkSession, path: str, season: str) -> DataFrame:
    """Only one stored season; the filter prunes the other folders."""
    return _with_folder(spark, path).filter(F.col("season_folder") == _season_folder(F.lit(season))).select(
        *schemas.DELIVERY_COLUMNS)


def _with_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{schemas.DELIVERIES_DDL}, season_folder string").parquet(path)
