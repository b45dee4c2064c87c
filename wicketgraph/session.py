"""Table access and scratch locations derived from the caller's session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wicketgraph import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read one Parquet table of a tables folder, with a declared schema when given."""
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(tables_dir, name))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries", schemas.DELIVERIES_DDL)


def read_match_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_docs", schemas.MATCH_DOCS_DDL)


def read_match_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_archives", schemas.MATCH_ARCHIVES_DDL)


def read_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_files", schemas.REPORT_FILES_DDL)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Jobs that must write intermediate or output tables without an explicit
    path put them here, so every executor sees them and they survive the loss
    of any one executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
