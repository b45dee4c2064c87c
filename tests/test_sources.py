"""Readers and writers: match folders, line-per-match compaction, archives, delivery layouts."""

import json
import os

import pytest

from helpers import assert_same_rows, rows_of, tables
from wicketgraph import schemas
from wicketgraph.plans import analysis
from wicketgraph.plans import ingest as jobs
from wicketgraph.session import read_deliveries
from wicketgraph.sources import deliveries as D
from wicketgraph.sources.archives import scan_match_archives

# Made-up match documents for these tests.
MATCH_A = {"info": {"dates": ["2020-05-01"], "teams": ["Reds", "Blues "]},
           "innings": [{"team": "Reds", "overs": [{"over": 0, "deliveries": [
               {"batter": "Ann", "bowler": "Bo", "runs": {"batter": 1, "extras": 0, "total": 1}}]}]}]}
MATCH_B = {"info": {"dates": ["2020-05-02"], "season": "2019/20"},
           "innings": [{"team": "Blues", "overs": [{"over": 3, "deliveries": [
               {"batter": "Cy", "bowler": "Di", "runs": {"batter": 4, "extras": 1, "total": 5},
                "extras": {"legbyes": 1}}]}]}]}

#: The rows of the two matches, worked out by hand.
ROW_A = ("2020-05-01-Reds-Blues ", "2020-05-01", "unknown", "unknown", "unknown", "Reds", 0, "Ann", "Bo", 1, 0, 1,
         False, None, None, False, False)
ROW_B = ("2020-05-02-", "2020-05-02", "unknown", "unknown", "2019/20", "Blues", 3, "Cy", "Di", 4, 1, 5,
         False, None, None, False, False)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_extraction_job_writes_deliveries_and_quarantine(spark, tmp_path):
    folder = tmp_path / "incoming"
    _write(str(folder / "a.json"), json.dumps(MATCH_A, indent=2))
    _write(str(folder / "b.json"), json.dumps(MATCH_B))
    _write(str(folder / "bad.json"), '{"info": {"dates": ["2020-06-01"]}, "innings": null}')
    out = str(tmp_path / "out")
    result = jobs.extract_match_files(spark, str(folder), out)
    expected = [ROW_A, ROW_B]
    assert_same_rows(jobs.read_extracted(spark, result).collect(), expected)
    assert result.counts == {"n_files": 3, "n_accepted": 2, "n_rejected": 1, "n_deliveries": 2, "n_illegal": 0}
    quarantine = jobs.read_quarantine(spark, result).collect()
    assert [(os.path.basename(q.source), q.match_date) for q in quarantine] == [("bad.json", "2020-06-01")]
    again = jobs.extract_match_files(spark, str(folder), out)
    assert jobs.read_extracted(spark, again).count() == 2


def test_archives_split_into_elements(spark, tmp_path):
    folder = tmp_path / "archives"
    _write(str(folder / "one.json"), json.dumps([MATCH_A, None, MATCH_B]))
    _write(str(folder / "empty.json"), "[]")
    _write(str(folder / "cut.json"), json.dumps([MATCH_A])[:-5])
    _write(str(folder / "dup.json"), '[{"info": {"dates": ["2020-01-01"]}, "info": {}}, ' + json.dumps(MATCH_B) + "]")
    split = scan_match_archives(spark, str(folder))
    got = sorted(((r.file_name, r.position, None if r.element is None else r.element) for r in split.collect()),
                 key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert [(n, p) for n, p, _ in got] == [("cut.json", None), ("dup.json", 0), ("dup.json", 1),
                                           ("one.json", 0), ("one.json", 1), ("one.json", 2)]
    one = {p: e for n, p, e in got if n == "one.json"}
    assert json.loads(one[0]) == MATCH_A and one[1] == "null" and json.loads(one[2]) == MATCH_B
    result = jobs.extract_match_archive(spark, str(folder), str(tmp_path / "out"))
    expected = [ROW_A, ROW_B, ROW_B]
    assert_same_rows(jobs.read_extracted(spark, result).collect(), expected)
    q = sorted((os.path.basename(r.source), r.position) for r in jobs.read_quarantine(spark, result).collect())
    assert q == [("cut.json", None), ("dup.json", 0), ("one.json", 1)]


def test_round_trip_and_season_layout(spark, tmp_path):
    original = rows_of(read_deliveries(spark, tables("odd")))
    assert_same_rows(rows_of(analysis.deliveries_round_trip(spark, tables("odd"))), original)
    path = str(tmp_path / "by-season")
    D.write_by_season(read_deliveries(spark, tables("odd")), path)
    D.write_by_season(read_deliveries(spark, tables("odd")), path)
    assert_same_rows(rows_of(D.read_by_season(spark, path)), original)
    one = D.read_season(spark, path, "2019")
    assert_same_rows(rows_of(one), [r for r in original if r[4] == "2019"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_folder" in plan and "2019" in plan
    assert one.columns == schemas.DELIVERY_COLUMNS


def test_archive_elements_keep_exact_json(spark, tmp_path):
    folder = tmp_path / "archives"
    # Made-up archive mixing a match, a bare string, a number and a nested array.
    items = [MATCH_A, "just text", 7, [1, 2], None]
    _write(str(folder / "mixed.json"), json.dumps(items))
    rows = scan_match_archives(spark, str(folder)).orderBy("position").collect()
    assert [json.loads(r.element) for r in rows] == items


# Made-up archives, each with the elements it holds; None stands for a file that is not one array.
ARCHIVES = {
    '[1, {"a": 2}]': ["1", '{"a": 2}'], "[]": [], " [ \n] ": [], "[1] junk": [None], "[1][2]": [None], "['a']": [None], '{"a": 1}': [None],
    "[1": [None], "": [], "  ": [None], "[1]}": [None], "[1],": [None], "[1,]": [None], "[,]": [None], "[NaN]": [None], "]1[": [None],
    "[1 2]": [None], '["a]': [None], "[{]}": [None], '[{"a": [1}]': [None], "null": [None],
    '[{"a": 1, "a": 2}, "7", "text", "{\\"info\\": {}}", null, 1.50]': ['{"a": 1, "a": 2}', '"7"', '"text"', '"{\\"info\\": {}}"', "null", "1.50"],
    '[ "}, {", "\\\\", "\\"]", [[], {}], {"}": "]"} , "é🏏" ]\n': ['"}, {"', '"\\\\"', '"\\"]"', "[[], {}]", '{"}": "]"}', '"é🏏"'],
}


@pytest.mark.parametrize("range_bytes", [9, 64, 1 << 20])
def test_archives_keep_the_exact_text_of_their_elements_in_any_byte_ranges(spark, tmp_path, range_bytes):
    folder = tmp_path / "archives"
    long = [json.dumps({"text": "}" * n + '"\\' * (n % 3), "n": [n] * n}) for n in range(14)]
    archives = ARCHIVES | {"[" + " , ".join(long) + "]": long}
    for i, text in enumerate(archives):
        _write(str(folder / f"{i}.json"), text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        found = scan_match_archives(spark, str(folder))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before["spark.sql.files.maxPartitionBytes"])
        rows = sorted(found.collect(), key=lambda r: (r.file_name, r.position))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for i, elements in enumerate(archives.values()):
        own = [r for r in rows if r.file_name == f"{i}.json"]
        assert [r.element for r in own] == elements
        assert [r.position for r in own] == [None if e is None else n for n, e in enumerate(elements)]


def test_a_string_that_holds_a_match_is_no_match(spark, tmp_path):
    folder = tmp_path / "archives"
    _write(str(folder / "a.json"), json.dumps([json.dumps(MATCH_A), MATCH_B]))
    _write(str(folder / "b.json"), f'[{json.dumps(json.dumps(MATCH_A))}, {{"x": 1, "x": 2}}, {json.dumps(MATCH_B)}]')
    result = jobs.extract_match_archive(spark, str(folder), str(tmp_path / "out"))
    assert_same_rows(jobs.read_extracted(spark, result).collect(), [ROW_B, ROW_B])
    assert sorted((os.path.basename(r.source), r.position) for r in jobs.read_quarantine(spark, result).collect()) == [
        ("a.json", 0), ("b.json", 0), ("b.json", 1)]


def test_empty_and_missing_seasons_stay_apart(spark, tmp_path):
    rows = [ROW_A[:4] + (season,) + ROW_A[5:] for season in ("", None, "2019/20")]
    D.write_by_season(spark.createDataFrame(rows, schemas.DELIVERIES_DDL), str(tmp_path / "s"))
    assert_same_rows(D.read_by_season(spark, str(tmp_path / "s")).collect(), rows)
    assert_same_rows(D.read_season(spark, str(tmp_path / "s"), "").collect(), rows[:1])
