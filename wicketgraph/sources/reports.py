"""The four JSON reports: writing them, and loading them back all or none.

A report is one JSON array (or, for the metrics, one object) with every key
present, nulls written as JSON null. Spark writes it as a folder named after
the report holding a single text part, replacing an earlier one. Each report
has a fixed length limit, so building its array in one row is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas
from wicketgraph.functions import variant as V

_KEEP_NULLS = {"ignoreNullFields": "false"}

REPORT_LAYOUTS = {
    "players.json": schemas.PLAYERS_REPORT_DDL,
    "edges.json": schemas.EDGES_REPORT_DDL,
    "asymmetric_matchups.json": schemas.ASYMMETRIC_REPORT_DDL,
}


def json_text(value: Column) -> Column:
    """JSON text of an array or struct, keeping null fields."""
    return F.to_json(value, _KEEP_NULLS)


def write_json_text(one_row: DataFrame, path: str) -> None:
    """Write a one-row, one-column text frame as the single part of ``path``."""
    one_row.coalesce(1).write.mode("overwrite").text(path)


def write_array_report(items: DataFrame, path: str) -> None:
    """``items`` is one row holding the ordered element array in column ``items``."""
    write_json_text(items.select(json_text(F.col("items")).alias("value")), path)


def write_object_report(row: DataFrame, path: str) -> None:
    write_json_text(row.select(json_text(F.struct(*row.columns)).alias("value")), path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """The whole text of a report written by this module, or of a plain file."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))


def read_array_report(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Elements of an array report with their 0-based ``position``."""
    return read_report_text(spark, path).select(
        F.posexplode(F.from_json(F.col("body"), f"array<struct<{ddl}>>")).alias("position", "e")
    ).select(F.col("position").cast("bigint").alias("position"), "e.*")


def read_object_report(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_report_text(spark, path).select(F.from_json(F.col("body"), ddl).alias("m")).select("m.*")


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(name, body) for the four reports of a folder; a missing report fails the read."""
    parts = [read_report_text(spark, f"{folder.rstrip('/')}/{name}").select(F.lit(name).alias("name"), "body")
             for name in schemas.REPORT_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ReportLoadError(ValueError):
    """One of the four reports is missing or is not JSON of the expected shape."""


def scan_reports(files: DataFrame) -> DataFrame:
    """All report elements as (file, position, element), or a failure if any report is bad.

    Rows are the elements of the three array reports with their 0-based
    position, and one row for the metrics object with a null position. Element
    text is canonical JSON, so spacing and key order of the input do not
    matter, and nulls inside elements stay. Before any row is returned, one
    small aggregate checks that all four reports are present and well formed.
    """
    parsed = files.select("name", V.marked_value(F.try_parse_json(V.with_end_mark(F.col("body")))).alias("v"))
    is_array = F.try_variant_get(F.col("v"), "$", "array<variant>").isNotNull()
    is_object = F.try_variant_get(F.col("v"), "$", "struct<>").isNotNull()
    well_formed = F.when(F.col("name") == F.lit("metrics.json"), is_object).otherwise(is_array)
    check = parsed.filter(F.col("name").isin(*schemas.REPORT_NAMES)).agg(
        F.count_distinct(F.when(well_formed, F.col("name"))).alias("good"),
        F.count(F.lit(1)).alias("files"),
    ).first()
    if check["good"] != len(schemas.REPORT_NAMES) or check["files"] != len(schemas.REPORT_NAMES):
        raise ReportLoadError(
            f"report load failed: {check['good']} of {len(schemas.REPORT_NAMES)} reports present and well formed")
    arrays = parsed.filter(F.col("name") != F.lit("metrics.json")).select(
        F.col("name").alias("file"),
        F.posexplode(F.try_variant_get(F.col("v"), "$", "array<variant>")).alias("position", "e"),
    ).select("file", F.col("position").cast("bigint").alias("position"), F.to_json(F.col("e")).alias("element"))
    metrics = parsed.filter(F.col("name") == F.lit("metrics.json")).select(
        F.col("name").alias("file"), F.lit(None).cast("bigint").alias("position"),
        F.to_json(F.col("v")).alias("element"))
    return arrays.unionByName(metrics)
