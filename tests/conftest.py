"""Shared fixtures: a local Spark session, the test tables and a DuckDB reader."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import tables


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("wicketgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(sql: str, scale: str, views=("deliveries", "match_docs", "match_archives", "report_files")):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for v in views:
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables(scale)}/{v}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()

    return run
