"""How work is dealt over tasks: no task may hold what a whole split of a large table yields."""

from pyspark.sql import functions as F

from helpers import rows_of
from wicketgraph import schemas
from wicketgraph.operators import audit, ingest, loads, ratings
from wicketgraph.plans.end_to_end import match_files_to_reports, report_totals
from wicketgraph.plans.ingest import extract_match_files, read_extracted, read_quarantine, spread


def _deliveries(spark, rows):
    few = spark.createDataFrame(rows, "match_id string, batter string, bowler string")
    return few.select(*(few[c] if c in few.columns else F.lit(None).cast(t).alias(c)
                        for c, t in (column.split() for column in schemas.DELIVERIES_DDL.split(", "))))


def _counted_before_dealt(df, shuffled_by):
    """Whether rows are grouped before they are dealt out by a column; plans list an operator before its input."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert f"hashpartitioning({shuffled_by}#" in plan
    return "Aggregate" in plan[plan.rindex(f"hashpartitioning({shuffled_by}#"):]


def test_distinct_deliveries_are_dealt_out_before_they_are_counted(spark):
    deliveries = _deliveries(spark, [("m", None, "x"), ("m", "x", None), ("m", "x", None), ("n", None, None)])
    found = audit.deliveries_audit(deliveries)
    assert (found.first().n_rows, found.first().n_repeated) == (4, 1)
    assert not _counted_before_dealt(found, "hash")


def test_loads_are_dealt_out_before_they_are_counted(spark):
    found = loads.possible_loads(_deliveries(spark, [("m", None, "x"), ("m", None, "x"), ("n", None, "x")]))
    assert sorted((r.match_id, r.times_loaded, r.n_rows) for r in found.collect()) == [("m", 2, 2), ("n", 1, 1)]
    assert not _counted_before_dealt(found, "row")


def test_ratings_send_no_players_through_the_driver(spark):
    pairs = spark.createDataFrame([("Ann", "Bo", 6, 5), ("Cy", "Bo", 4, 1)], "batter string, bowler string, balls long, runs long")
    met = ratings._met(pairs, spark.createDataFrame([("Bo", 0.5)], "bowler string, value double"), "batter", "bowler")
    assert sorted(rows_of(met)) == [("Ann", 3.0), ("Cy", 2.0)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_documents_are_dealt_evenly_from_few_or_many_splits(spark):
    docs = spark.range(4000).select("id", F.lit("text").alias("body"))
    cores = spark.sparkContext.defaultParallelism
    for splits in (1, cores + 1):
        dealt = spread(docs.coalesce(1) if splits == 1 else docs.repartition(splits))
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) >= max(cores, 8 * splits) and sum(sizes) == 4000 and max(sizes) < 4 * 4000 / len(sizes)


def _match_folder(path):
    path.mkdir()
    # Made-up matches; the same one comes twice, and two files hold no match.
    bodies = [f'{{"info": {{"venue": "V{max(i, 1)}"}}, "innings": [{{"overs": [{{"deliveries": [{{}}]}}]}}]}}' for i in range(60)]
    for i, body in enumerate([*bodies, "{", "null"]):
        (path / f"{i}.json").write_text(body)
    return str(path)


def test_rows_of_latest_files_are_kept_without_a_sort(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1)], "doc_id long, source string, arrived long")
    kept = ingest.keep_latest(docs.select("doc_id"), docs)
    assert sorted(rows_of(kept)) == [(2,), (3,)]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
