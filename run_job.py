"""Command line of the two batch jobs, for ``spark-submit run_job.py``.

    spark-submit run_job.py extract FOLDER OUT [--input files|archives|lines]
    spark-submit run_job.py report DELIVERIES OUT

``extract`` writes the delivery table to OUT/deliveries and rejected matches to
OUT/quarantine. ``report`` writes the four JSON reports of the matchup graph to
OUT, and needs ``spark.checkpoint.dir`` for its work tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wicketgraph.plans import ingest, reports
from wicketgraph.session import run_dir
from wicketgraph.sources.deliveries import read_deliveries


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Extract match files, or report on extracted deliveries.")
    jobs = parser.add_subparsers(dest="job", required=True)
    extract = jobs.add_parser("extract", help="match files to the delivery table")
    extract.add_argument("folder")
    extract.add_argument("out")
    extract.add_argument("--input", choices=["files", "archives", "lines"], default="files")
    report = jobs.add_parser("report", help="the delivery table to the four JSON reports")
    report.add_argument("deliveries")
    report.add_argument("out")
    chosen = parser.parse_args(args)

    spark = SparkSession.builder.appName(f"wicketgraph {chosen.job}").getOrCreate()
    if chosen.job == "extract":
        run = {"files": ingest.extract_match_files, "archives": ingest.extract_match_archive,
               "lines": ingest.extract_match_lines}[chosen.input]
        print(run(spark, chosen.folder, chosen.out).counts)
    else:
        reports.write_reports(spark, read_deliveries(spark, chosen.deliveries), chosen.out, run_dir(spark, "reports"))


if __name__ == "__main__":
    main()
