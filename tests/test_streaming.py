"""Streaming jobs: stopped part-way and restarted, the final tables equal the batch answers."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute_force import read_document
from helpers import assert_same_rows, tables
from wicketgraph.operators import ingest as I
from wicketgraph.operators import matchups as M
from wicketgraph.plans import streams
from wicketgraph.session import read_deliveries
from wicketgraph.streaming import ingest as SI
from wicketgraph.streaming import matchups as SM


def _split(src: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Cut one Parquet table into ``parts`` files; returns their paths (not yet in ``folder``)."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    staged = []
    os.makedirs(folder + "-staged", exist_ok=True)
    for i in range(parts):
        path = os.path.join(folder + "-staged", f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _feed(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _run_twice(start, stream_of, folder, staged, out, ckpt, first_parts):
    """Run on the first files, stop, add the rest, restart from the same checkpoint."""
    _feed(staged[:first_parts], folder)
    start(stream_of(folder), out, ckpt).awaitTermination()
    _feed(staged[first_parts:], folder)
    start(stream_of(folder), out, ckpt).awaitTermination()


@pytest.fixture(scope="module")
def docs_rows(spark):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables("sf0.01"), "match_docs.parquet")).collect()]


@pytest.fixture(scope="module")
def extracted(spark):
    """Delivery rows of each document from one batch extraction, by doc_id."""
    rows = defaultdict(list)
    docs = spark.read.parquet(os.path.join(tables("sf0.01"), "match_docs.parquet"))
    for r in I.extract_deliveries(I.parse_matches(docs), ["doc_id"]).collect():
        rows[r[0]].append(tuple(r)[1:])
    return rows


def _docs_stream(spark):
    return lambda folder: SI.match_doc_stream(spark, folder, max_files_per_trigger=2)


def test_incremental_ingest_survives_restart(spark, tmp_path, docs_rows, extracted):
    staged = _split(os.path.join(tables("sf0.01"), "match_docs.parquet"), str(tmp_path / "in"), 6, "arrived")
    out, ckpt, folder = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "in")
    _feed(staged[:3], folder)
    SI.start_incremental_ingest(_docs_stream(spark)(folder), out, ckpt).awaitTermination()
    SI.compact_deliveries(spark, out)
    _feed(staged[3:], folder)
    SI.start_incremental_ingest(_docs_stream(spark)(folder), out, ckpt).awaitTermination()
    latest = {}
    for doc_id, source, arrived, body in docs_rows:
        if source not in latest or (arrived, doc_id) > latest[source][:2]:
            latest[source] = (arrived, doc_id, body)
    expected = []
    for source, (_, doc_id, body) in latest.items():
        doc, reason, _ = read_document(body)
        if doc is not None and reason is None:
            expected.extend((source, doc_id) + r for r in extracted[doc_id])
    assert_same_rows(SI.current_deliveries(spark, out).collect(), expected)


def test_reject_and_daily_counts_survive_restart(spark, tmp_path, docs_rows, extracted):
    # Unsorted cut: later arrivals may come first, which the counts must not depend on.
    staged = _split(os.path.join(tables("sf0.01"), "match_docs.parquet"), str(tmp_path / "in"), 5)
    folder = str(tmp_path / "in")
    rej_out, rej_ckpt = str(tmp_path / "rej"), str(tmp_path / "rej-ckpt")
    day_out, day_ckpt = str(tmp_path / "day"), str(tmp_path / "day-ckpt")
    _feed(staged[:2], folder)
    SI.start_reject_counts(_docs_stream(spark)(folder), rej_out, rej_ckpt).awaitTermination()
    SI.start_daily_ingest(_docs_stream(spark)(folder), day_out, day_ckpt).awaitTermination()
    _feed(staged[2:], folder)
    SI.start_reject_counts(_docs_stream(spark)(folder), rej_out, rej_ckpt).awaitTermination()
    SI.start_daily_ingest(_docs_stream(spark)(folder), day_out, day_ckpt).awaitTermination()

    per_day = defaultdict(lambda: [0, 0, 0])
    seen = {}
    for doc_id, source, arrived, body in sorted(docs_rows, key=lambda r: (r[2], r[0])):
        day = arrived.date()
        per_day[day][0] += 1
        per_day[day][1] += read_document(body)[1] is not None or read_document(body)[0] is None
        if (source, body) in seen:
            per_day[day][2] += 1
        seen[(source, body)] = True
    expected = [(d, a, b, c) for d, (a, b, c) in per_day.items()]
    assert_same_rows(SI.reject_counts(spark, rej_out).collect(), expected)

    latest = {}
    for doc_id, source, arrived, body in docs_rows:
        if source not in latest or (arrived, doc_id) > latest[source][:2]:
            latest[source] = (arrived, doc_id, body)
    by_date = defaultdict(lambda: [set(), 0, 0, 0])
    for source, (_, doc_id, body) in latest.items():
        doc, reason, _ = read_document(body)
        if doc is None or reason is not None:
            continue
        for r in extracted[doc_id]:
            acc = by_date[r[1]]
            acc[0].add(source)
            acc[1] += 1
            acc[2] += (not r[-1]) and (not r[-2])
            acc[3] += r[11] or 0
    expected_daily = [(d, len(a[0]), a[1], a[2], a[3]) for d, a in by_date.items()]
    assert_same_rows(SI.daily_ingest(spark, day_out).collect(), expected_daily)


def test_pair_totals_stream_matches_batch(spark, tmp_path):
    staged = _split(os.path.join(tables("odd"), "deliveries.parquet"), str(tmp_path / "in"), 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_of = lambda folder: SM.delivery_stream(spark, folder, max_files_per_trigger=1)
    _run_twice(SM.start_pair_totals, stream_of, str(tmp_path / "in"), staged, out, ckpt, 2)
    pairs = M.pair_totals(M.legal_deliveries(read_deliveries(spark, tables("odd"))))
    assert_same_rows(SM.current_edges(spark, out).collect(), M.matchup_edges(pairs).collect())
    assert_same_rows(SM.current_bowler_totals(spark, out).collect(), M.bowler_career_stats(pairs).collect())
    assert_same_rows(SM.current_quality_matchups(spark, out).collect(), M.quality_matchups(pairs).collect())


def test_pair_totals_compaction(spark, tmp_path):
    staged = _split(os.path.join(tables("sf0.01"), "deliveries.parquet"), str(tmp_path / "in"), 3)
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_of = lambda f: SM.delivery_stream(spark, f, max_files_per_trigger=1)
    _feed(staged[:2], folder)
    SM.start_pair_totals(stream_of(folder), out, ckpt).awaitTermination()
    assert SM.compact_pairs(spark, out) is not None
    _feed(staged[2:], folder)
    SM.start_pair_totals(stream_of(folder), out, ckpt).awaitTermination()
    pairs = M.pair_totals(M.legal_deliveries(read_deliveries(spark, tables("sf0.01"))))
    assert_same_rows(SM.current_edges(spark, out).collect(), M.matchup_edges(pairs).collect())
    SM.compact_pairs(spark, out)
    assert_same_rows(SM.current_bowler_totals(spark, out).collect(), M.bowler_career_stats(pairs).collect())


def test_empty_stream_gives_empty_tables(spark, tmp_path):
    folder = tmp_path / "in"
    os.makedirs(folder)
    # An empty Parquet file with the received-files schema, made up for this test.
    import pyarrow as pa
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "source": pa.array([], pa.string()),
                      "arrived": pa.array([], pa.timestamp("us", tz="UTC")), "body": pa.array([], pa.string())})
    pq.write_table(empty, str(folder / "part-000.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SI.start_incremental_ingest(SI.match_doc_stream(spark, str(folder)), out, ckpt).awaitTermination()
    SI.compact_deliveries(spark, out)
    table = SI.read_snapshot(spark, out)
    assert table.count() == 0
    assert table.columns[:2] == ["source", "doc_id"] and len(table.columns) == 19


def test_a_table_may_be_a_folder_of_part_files(spark, tmp_path):
    for name in ("deliveries", "match_docs"):
        spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    for job in (streams.incremental_match_ingest, streams.streaming_reject_counts, streams.streaming_daily_ingest,
                streams.streaming_matchup_edges, streams.streaming_bowler_wickets, streams.streaming_quality_matchups):
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, tables("sf0.001")).collect())
