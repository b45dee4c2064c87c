"""Match parsing and extraction against the plain-Python reading of the same documents."""

import json

import pytest

from brute_force import match_head, read_document
from helpers import assert_same_rows, tables
from wicketgraph.operators import ingest
from wicketgraph.plans import ingest as jobs
from wicketgraph.session import read_match_docs


def _expected(rows):
    rejects, catalog = [], []
    for doc_id, source, arrived, body in rows:
        doc, reason, date = read_document(body)
        if reason is not None or doc is None:
            rejects.append((doc_id, source, date))
        else:
            catalog.append((doc_id, source, arrived) + match_head(doc) + (len(doc.get("innings", [])),))
    return rejects, catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_plain_python(spark, scale):
    docs = read_match_docs(spark, tables(scale))
    rows = [tuple(r) for r in docs.collect()]
    rejects, catalog = _expected(rows)
    parsed = ingest.parse_matches(docs)
    got_rejects = ingest.rejected_matches(parsed, ["doc_id", "source"]).select("doc_id", "source", "match_date")
    assert_same_rows(got_rejects.collect(), rejects)
    got_catalog = ingest.match_catalog(parsed, ["doc_id", "source", "arrived"])
    assert_same_rows([tuple(r)[:-1] for r in got_catalog.collect()], catalog)
    counted = ingest.extract_deliveries(parsed, ["doc_id"]).groupBy("doc_id").count()
    assert {r[0]: tuple(r)[-1] for r in got_catalog.collect() if tuple(r)[-1]} == {r[0]: r[1] for r in counted.collect()}


# Hand-made documents (invented for this test) covering each rule.
GOOD = {
    "info": {"dates": ["2024-03-01", "2024-03-02"], "teams": ["South", "North"], "venue": None, "season": 2024},
    "innings": [
        {"team": "South", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "A", "bowler": "X", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "A", "bowler": "X", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "A", "bowler": "X", "extras": {"wides": 0}},
                {"batter": "A", "bowler": "X", "runs": {"batter": 6, "extras": 1, "total": 7},
                 "extras": {"noballs": 1}},
                {"batter": "A", "bowler": "X", "runs": {"batter": None, "extras": 1},
                 "extras": {"byes": 1}, "wickets": []},
                {"batter": "A", "bowler": "X",
                 "wickets": [{"kind": "run out", "player_out": "B"}, {"kind": "retired out", "player_out": "A"}]}]},
            {"over": 1, "deliveries": []}]},
        {"team": "North"}]}
BAD = [
    '{"innings": null}',
    '{"info": {"teams": ["A", 1]}}',
    '{"innings": [{"overs": [{"deliveries": [{"batter": "A"}, {"runs": null}]}]}]}',
    '{"innings": [{"overs": [{"deliveries": [{"wickets": null}]}]}]}',
    '{"innings": [{"overs": [{"deliveries": [{"extras": null}]}]}]}',
    '{"innings": [{"overs": [{"deliveries": [{"extras": ["wides"]}]}]}]}',
    '{"info": {"dates": []}}',
    '{"info": null}',
    'null',
    '[{"info": {}}]',
    '{"info": {"dates": [null]}}',
    '{"info": {"dates": ["2020-01-01"]}, "x": 1, "x": 2}',
    '{"innings": [{"overs": [{"deliveries": [{"runs": {"batter": "4"}}]}]}]}',
    '{"innings": [{"overs": [{"deliveries": [{"runs": {"batter": 4.0}}]}]}]}',
    '{"innings": [{"overs": [{"deliveries": [{"wickets": [null]}]}]}]}',
    '{"innings": [7]}',
    '{"innings": [{"overs": {"over": 1}}]}',
    '{"info": {"dates": ["2020-01-01"]}',
    '{"info": {}} trailing',
    '{"info": {}} {"innings": []}',
    '{"info": {}}, {"innings": []}',
    '{"info": {"dates": ["2021-02-02"]}} {"innings": []}',
]

#: The balls of the good documents, worked out by hand: runs (batter, extras, total), wicket, no-ball and wide.
GOOD_BALLS = [
    *((0, "2024-03-01-South-North", "2024-03-01", None, "unknown", "2024", "South", 0, "A", "X", *ball) for ball in [
        (4, 0, 4, False, None, None, False, False),
        (4, 0, 4, False, None, None, False, False),
        (0, 0, 0, False, None, None, False, True),
        (6, 1, 7, False, None, None, True, False),
        (None, 1, 0, False, None, None, False, False),
        (0, 0, 0, True, "run out", "B", False, False)]),
    (1, "unknown-", "unknown", "unknown", "unknown", "unknown", None, None, None, None, 0, 0, 0, True, None, None, False, False)]


def test_rules_on_hand_made_documents(spark):
    bodies = [json.dumps(GOOD), json.dumps({"innings": [{"overs": [{"deliveries": [{"wickets": [{}]}]}]}]}), "{}"] + BAD
    rows = [(i, f"made-up/{i}.json", None, b) for i, b in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, arrived timestamp, body string")
    rejects, _ = _expected(rows)
    assert len(rejects) == len(BAD)
    parsed = ingest.parse_matches(docs)
    got = ingest.rejected_matches(parsed, ["doc_id", "source"])
    assert_same_rows(got.select("doc_id", "source", "match_date").collect(), rejects)
    assert got.filter("reason is null").count() == 0
    trailing = got.filter("reason like 'more than one%'").select("doc_id", "match_date").collect()
    assert len(trailing) == 4 and all(r.match_date is None for r in trailing)
    assert_same_rows(ingest.extract_deliveries(parsed, ["doc_id"]).collect(), GOOD_BALLS)
    first = ingest.extract_deliveries(parsed, ["doc_id"]).filter("doc_id = 0").orderBy("runs_total").first()
    assert first["match_id"] == "2024-03-01-South-North" and first["venue"] is None and first["season"] == "2024"


def test_latest_versions_keeps_greatest_arrival_then_doc_id(spark):
    rows = [(1, "a", "2020-01-01 00:00:00", "x"), (2, "a", "2020-01-02 00:00:00", "y"),
            (3, "a", "2020-01-02 00:00:00", "z"), (4, "b", "2020-01-01 00:00:00", "w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, arrived string, body string").selectExpr(
        "doc_id", "source", "cast(arrived as timestamp) arrived", "body")
    assert sorted(r.doc_id for r in ingest.latest_versions(docs).collect()) == [3, 4]


def test_ingest_counts(spark):
    docs = read_match_docs(spark, tables("sf0.01"))
    rows = [tuple(r) for r in docs.collect()]
    rejects, _ = _expected(rows)
    balls = ingest.extract_deliveries(ingest.parse_matches(docs)).collect()
    c = jobs.ingest_counts(ingest.parse_matches(docs)).first()
    assert c.n_files == len(rows) and c.n_rejected == len(rejects) and c.n_accepted + c.n_rejected == c.n_files
    assert c.n_deliveries == len(balls)
    assert c.n_illegal == sum(1 for b in balls if b[-1] or b[-2])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_duplicate_match_ids_matches_python(spark, scale):
    docs = [tuple(r) for r in read_match_docs(spark, tables(scale)).collect()]
    latest = {}
    for doc_id, source, arrived, body in docs:
        if source not in latest or (arrived, doc_id) > latest[source][:2]:
            latest[source] = (arrived, doc_id, body)
    by_id = {}
    for source, (_, _, body) in latest.items():
        doc, reason, _ = read_document(body)
        if doc is None or reason is not None:
            continue
        info = doc.get("info") or {}
        date = info.get("dates", ["unknown"])[0] if "info" in doc else "unknown"
        mid = f"{date}-{'-'.join(info.get('teams', []))}"
        by_id.setdefault(mid, set()).add(source)
    expected = [(m, len(s), min(s), max(s)) for m, s in by_id.items() if len(s) >= 2]
    assert_same_rows(jobs.duplicate_match_ids(spark, tables(scale)).collect(), expected)


def _nest(rows):
    """Nest delivery rows into match documents: per match, then innings (batting team), then over."""
    from collections import defaultdict
    matches = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in rows:
        matches[(r.match_id, r.match_date, r.venue, r.city, r.season)][r.batting_team][r.over].append(r)
    docs = []
    for (match_id, date, venue, city, season), innings in matches.items():
        info = {"venue": venue, "season": season}
        if date != "unknown":
            info["dates"] = [date]
        info["teams"] = [match_id[len(date) + 1:]]
        if city != "unknown":
            info["city"] = city
        doc = {"info": info, "innings": []}
        for team, overs in innings.items():
            inn = {"team": team, "overs": []}
            for over, balls in overs.items():
                ds = []
                for b in balls:
                    d = {"batter": b.batter, "bowler": b.bowler,
                         "runs": {"batter": b.runs_batter, "extras": b.runs_extras, "total": b.runs_total}}
                    if b.is_wicket:
                        w = {}
                        if b.wicket_type is not None:
                            w["kind"] = b.wicket_type
                        if b.player_out is not None:
                            w["player_out"] = b.player_out
                        d["wickets"] = [w]
                    extras = {}
                    if b.is_wide:
                        extras["wides"] = 1
                    if b.is_noball:
                        extras["noballs"] = 1
                    if extras:
                        d["extras"] = extras
                    ds.append(d)
                inn["overs"].append({"over": over, "deliveries": ds})
            doc["innings"].append(inn)
        docs.append(json.dumps(doc, ensure_ascii=len(docs) % 2 == 0, indent=None if len(docs) % 3 else 1))
    return docs


def test_nesting_then_flattening_returns_the_table(spark):
    from wicketgraph.session import read_deliveries
    table = read_deliveries(spark, tables("sf0.01")).collect()
    docs = _nest(table)
    df = spark.createDataFrame([(i, f"nested/{i}.json", b) for i, b in enumerate(docs)],
                               "doc_id bigint, source string, body string")
    parsed = ingest.parse_matches(df)
    assert ingest.rejected_matches(parsed, ["doc_id"]).count() == 0
    assert_same_rows(ingest.extract_deliveries(parsed).collect(), [tuple(r) for r in table])


@pytest.mark.parametrize("body, date, rejected", [
    ('{"innings": []}', "unknown", False), (' {"innings": []} ', "unknown", False), ('{"innings": []}]', None, True),
    ('{"innings": []}}', None, True), ('{"innings": []}] junk', None, True), ('{"innings": []}],[{"innings": []}', None, True),
    ('{"a": 1, "a": 2}', "unknown", True), ('{"a": 1, "a": 2, "info": {"dates": [2020]}}', None, True),
    ('{"a": 1, "a": 2, "info": {"dates": ["2020-01-02"]}}', "2020-01-02", True), ('{"innings": [', None, True),
])
def test_a_document_is_exactly_one_object(spark, body, date, rejected):
    row = ingest.parse_matches(spark.createDataFrame([(body,)], "body string")).first()
    assert (row["match_date"], row["reason"] is not None) == (date, rejected)
