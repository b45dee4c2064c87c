"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph.session import run_dir

#: Rows of a few numbers each that every executor can hold: at most some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that every executor sees, so the work
    before them is done once and survives the loss of an executor.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a join side of narrow rows for broadcast if it is counted to be small.

    A larger side is left as it is and joined by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= rows else df


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
