"""The command line: match files to deliveries to reports."""

import json

import run_job
from wicketgraph import schemas


def test_files_to_reports(spark, tmp_path):
    # Made up for this test: one pair that meets for twelve balls, and one broken file.
    ball = {"batter": "Ann", "bowler": "Cy", "runs": {"batter": 1, "total": 1}}
    match = {"info": {"dates": ["2024-05-01"]}, "innings": [{"team": "N", "overs": [{"over": 0, "deliveries": [ball] * 12}]}]}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.json").write_text(json.dumps(match))
    (tmp_path / "in" / "broken.json").write_text("{")
    run_job.main(["extract", str(tmp_path / "in"), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1
    run_job.main(["report", str(tmp_path / "out" / "deliveries"), str(tmp_path / "reports")])
    assert all((tmp_path / "reports" / name).exists() for name in schemas.REPORT_NAMES)


def test_rejected_lines_keep_their_text(spark, tmp_path):
    # Made-up lines: one match without deliveries, and one that is no JSON.
    (tmp_path / "lines.txt").write_text('{"innings": []}\n{"innings": \n')
    run_job.main(["extract", str(tmp_path / "lines.txt"), str(tmp_path / "out"), "--input", "lines"])
    assert [r.line for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == ['{"innings": ']
