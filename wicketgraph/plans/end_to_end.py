"""One job from a folder of raw match files to the four reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketgraph import schemas
from wicketgraph.plans import ingest as IG
from wicketgraph.plans import reports as RP
from wicketgraph.sources import reports as io


@dataclass
class PipelineResult:
    extract: IG.ExtractResult
    reports: RP.ReportPaths


def match_files_to_reports(spark: SparkSession, folder: str, out_dir: str) -> PipelineResult:
    """Extract the folder (quarantining rejects), then analyse the written deliveries.

    The analysis reads the delivery table the extraction wrote, so the two
    stages share no lineage and either can be rerun alone.
    """
    extract = IG.extract_match_files(spark, folder, f"{out_dir}/extract")
    deliveries = IG.read_extracted(spark, extract)
    paths = RP.write_reports(spark, deliveries, f"{out_dir}/reports", f"{out_dir}/work")
    return PipelineResult(extract, paths)


def report_totals(spark: SparkSession, result: PipelineResult) -> DataFrame:
    """The graph totals as written in the metrics report."""
    metrics = io.read_object_report(spark, result.reports.path("metrics.json"), schemas.METRICS_REPORT_DDL)
    return metrics.select(
        F.col("total_players"), F.col("total_interactions"), F.col("total_deliveries_analyzed"))
