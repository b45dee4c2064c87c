"""Validate raw match documents and flatten them into deliveries.

One match document holds ``info`` and ``innings → overs → deliveries``. Every
key is optional. A document is set aside whole when any part of it cannot be
read (see :func:`parse_matches` for the rules); otherwise it yields one row per
delivery with the 17 delivery columns.

The document is parsed once into a Spark variant and walked with casts and
higher-order functions, so validation and flattening are built-in
expressions evaluated per document, with no Python in the tasks and no
shuffle. Results are emitted through a generator guarded by the validity check rather
than a filter, so the optimizer cannot copy the parse into a pushed-down
predicate and evaluate it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketgraph.functions import variant as V
from wicketgraph.functions.scores import match_id as match_id_expr

# Explicit layouts of a match document. Leaves that stay ``variant`` tell an absent key (SQL NULL) from an
# explicit JSON null (variant null). A cast copies whatever stays ``variant``, so innings are cast down to their
# deliveries at once.
INFO_LAYOUT = "struct<dates: variant, teams: variant, venue: variant, city: variant, season: variant, match_type: variant>"
RUNS_LAYOUT = "struct<batter: variant, extras: variant, total: variant>"
DELIVERY_LAYOUT = ("struct<batter: string, bowler: string, non_striker: string, "
                   f"runs: {RUNS_LAYOUT}, wickets: variant, extras: variant>")
INNINGS_LAYOUT = f"array<struct<team: string, overs: array<struct<over: bigint, deliveries: array<{DELIVERY_LAYOUT}>>>>>"
WICKETS_LAYOUT = "array<struct<kind: string, player_out: string>>"
EXTRAS_LAYOUT = "struct<noballs: variant, wides: variant>"

# Per-delivery columns produced inside a match, in table order.
BALL_FIELDS = [
    "batting_team", "over", "batter", "bowler", "runs_batter", "runs_extras", "runs_total",
    "is_wicket", "wicket_type", "player_out", "is_noball", "is_wide",
]

MATCH_FIELDS = ["match_id", "match_date", "venue", "city", "season"]


def _err(cond: Column, message: str) -> Column:
    return F.when(cond, F.lit(message))


def _let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once: a lambda over a one-element array."""
    return F.get(F.transform(F.array(value), fn), 0)


def _nothing_missing(innings: Column) -> Column:
    """True when every innings, over and delivery was read, with its overs, deliveries or runs."""
    return F.forall(innings, lambda n: n["overs"].isNotNull() & F.forall(
        n["overs"], lambda o: o["deliveries"].isNotNull() & F.forall(o["deliveries"], lambda d: d["runs"].isNotNull())))


def _nesting_error(innings: Column) -> Column:
    """Why innings (a variant) cannot be read down to each delivery's runs; NULL when keys are only absent."""
    def unread(parent: Column, key: str, cast: Column, message: str) -> Column:
        return _err(V.present(parent[key]) & cast.isNull(), message)

    def delivery_error(d: Column) -> Column:
        return F.coalesce(
            _err(d.isNull(), "a delivery is null or not an object"),
            unread(d, "runs", V.as_struct(d["runs"], RUNS_LAYOUT), "runs of a delivery is null or not an object"))

    def over_error(o: Column) -> Column:
        deliveries = F.try_variant_get(o["deliveries"], "$", "array<struct<runs: variant>>")
        return F.coalesce(
            _err(o.isNull(), "an over is null or not an object"),
            unread(o, "deliveries", deliveries, "deliveries of an over is null or not an array"),
            V.first_non_null(F.transform(deliveries, delivery_error)))

    def innings_error(n: Column) -> Column:
        overs = F.try_variant_get(n["overs"], "$", "array<struct<deliveries: variant>>")
        return F.coalesce(
            _err(n.isNull(), "an innings is null or not an object"),
            unread(n, "overs", overs, "overs of an innings is null or not an array"),
            V.first_non_null(F.transform(overs, over_error)))

    return V.first_non_null(F.transform(F.try_variant_get(innings, "$", "array<struct<overs: variant>>"), innings_error))


def delivery_runs(d: Column) -> list[Column]:
    """Batter, extras and total runs of a delivery: 0 when ``runs`` or the member is
    absent, NULL when the member is JSON null; the total is never recomputed."""
    runs = d["runs"]
    return [
        V.long_or_default(runs["batter"], 0).alias("runs_batter"),
        V.long_or_default(runs["extras"], 0).alias("runs_extras"),
        V.long_or_default(runs["total"], 0).alias("runs_total"),
    ]


def first_wicket(wickets: Column) -> list[Column]:
    """Whether any wicket fell, and the kind and player out of the first one only."""
    first = F.get(wickets, 0)
    return [
        F.coalesce(F.size(wickets) > 0, F.lit(False)).alias("is_wicket"),
        first["kind"].alias("wicket_type"),
        first["player_out"].alias("player_out"),
    ]


def extras_flags(extras: Column) -> list[Column]:
    """No-ball and wide flags: the key is present in ``extras``, whatever its value."""
    return [
        F.coalesce(extras["noballs"].isNotNull(), F.lit(False)).alias("is_noball"),
        F.coalesce(extras["wides"].isNotNull(), F.lit(False)).alias("is_wide"),
    ]


def _checked_delivery(team: Column, over: Column, d: Column, place: tuple[Column, Column] | None = None) -> Column:
    """``error``, why a delivery cannot be accepted (or NULL), and ``ball``, its output.

    With its ``place``, the positions of its innings in the file and of its over in the innings, both from 0,
    the delivery also names these (from 1) and its non-striker.
    """
    detail = [] if place is None else [
        (place[0] + 1).cast("bigint").alias("innings"), (place[1] + 1).cast("bigint").alias("over_no"), d["non_striker"]]

    def checked(read: Column) -> Column:
        wickets, extras = read["wickets"], read["extras"]
        bad_member = ~F.coalesce(reduce(Column.__and__, (
            d["runs"][m].isNull() | V.is_integer_or_null(d["runs"][m]) for m in ("batter", "extras", "total"))), F.lit(True))
        error = F.coalesce(
            _err(V.present(d["wickets"]) & wickets.isNull(), "wickets of a delivery is null or not an array"),
            _err(V.present(d["extras"]) & extras.isNull(), "extras of a delivery is null or not an object"),
            _err((F.size(wickets) > 0) & F.get(wickets, 0).isNull(), "the first wicket is null or not an object"),
            _err(bad_member, "a runs member is neither an integer nor null"))
        return F.struct(error.alias("error"), F.struct(
            team.alias("batting_team"), over.alias("over"), d["batter"], d["bowler"],
            *delivery_runs(d), *first_wicket(wickets), *extras_flags(extras), *detail).alias("ball"))

    return _let(F.struct(F.try_variant_get(d["wickets"], "$", WICKETS_LAYOUT).alias("wickets"),
                         V.as_struct(d["extras"], EXTRAS_LAYOUT).alias("extras")), checked)


def _date_despite_repeated_key(body: Column) -> Column:
    """First date of a document that the variant parser refuses; NULL when it is not JSON at all.

    The JSON reader takes repeated keys. It gives members as text, so that
    a date written as a number is told from a string.
    """
    info = F.from_json(body, "struct<info: string>")["info"]
    first = F.try_variant_get(F.try_parse_json(F.from_json(info, "struct<dates: string>")["dates"]), "$[0]", "variant")
    return (
        F.when(F.json_object_keys(body).isNull(), F.lit(None).cast("string"))
        .when(~F.array_contains(F.json_object_keys(body), "info"), F.lit("unknown"))
        .when(~F.array_contains(F.json_object_keys(info), "dates"), F.lit("unknown"))
        .when(V.is_string(first), V.text(first)))


def match_attributes(doc: Column, info: Column, dates: Column, closed: Column, fallback_date: Column) -> list[Column]:
    """``match_date, venue, city, season`` of a document.

    The first date is the string in ``info.dates[0]``, ``'unknown'`` when info or
    dates is absent, NULL otherwise (including text that is not one object).
    Venue, city and season are their value as text (numbers as digits),
    ``'unknown'`` when absent and NULL when JSON null.
    """
    info_v, dates_v = doc["info"], info["dates"]
    first = F.get(dates, 0)
    match_date = (
        F.when(doc.isNull() & fallback_date.isNotNull(), fallback_date)
        .when(doc.isNull() | ~closed, F.lit(None).cast("string"))
        .when(info_v.isNull(), F.lit("unknown"))
        .when(info.isNull(), F.lit(None).cast("string"))
        .when(dates_v.isNull(), F.lit("unknown"))
        .when(V.is_string(first), V.text(first))
    )

    def attribute(name: str) -> Column:
        return F.when(info_v.isNull(), F.lit("unknown")).otherwise(V.text_or_default(info[name], "unknown"))

    return [match_date.alias("match_date"), attribute("venue").alias("venue"),
            attribute("city").alias("city"), attribute("season").alias("season")]


def parse_matches(docs: DataFrame, body: str = "body", detail: bool = False) -> DataFrame:
    """Parse and check every match document, one output row per input row.

    Keeps every column of ``docs`` except ``body`` and adds ``reason`` (NULL when
    the document is accepted), the match attributes ``match_id, match_date,
    venue, city, season``, ``n_innings`` and ``deliveries``, an array of
    per-delivery structs (:data:`BALL_FIELDS`). With ``detail``, it also adds
    ``match_type`` (NULL unless a string), ``overs`` (how many each innings has) and
    each delivery's ``innings`` (position in the file, from 1), ``over_no`` (position
    in the innings, from 1) and ``non_striker``.

    A document is rejected when its text is not exactly one JSON object or an
    object repeats a key; when ``info`` is null; when ``info.dates`` is null,
    empty or its first element is not a string; when ``info.teams`` is null, not
    an array or holds a non-string; when ``innings``, any ``overs`` or
    ``deliveries`` is null or not an array; when an innings, over, delivery or
    first wicket is null or not an object; when ``runs``, ``wickets`` or
    ``extras`` of a delivery is null or of the wrong kind; or when a member of
    ``runs`` is neither an integer nor null. Absent keys never reject.
    """
    keep = [c for c in docs.columns if c != body]
    # Only a failing text is parsed again, alone, to tell trailing text or a
    # second value (which parses alone) from bad JSON or a repeated key.
    s1 = docs.select(*keep, F.col(body).alias("_body"), F.try_parse_json(V.with_end_mark(F.col(body))).alias("_parsed"))
    s1 = s1.select(*keep, "_body", F.when(V.is_marked(F.col("_parsed")), F.col("_parsed")).alias("_parsed"))
    s1 = s1.withColumn("_extra", F.when(F.col("_parsed").isNull(), F.try_parse_json(F.col("_body")).isNotNull()).otherwise(F.lit(False)))
    s2 = s1.select(
        *keep, "_parsed",
        (~F.col("_extra")).alias("_closed"),
        F.when(F.col("_parsed").isNull() & ~F.col("_extra"),
               _date_despite_repeated_key(F.col("_body"))).alias("_fallback_date"),
        F.try_variant_get("_parsed", "$[0]", "struct<info: variant>").alias("_doc"),
        F.try_variant_get("_parsed", "$[0].innings", INNINGS_LAYOUT).alias("_innings"),
    )
    doc = F.col("_doc")
    innings_v = F.try_variant_get("_parsed", "$[0].innings", "variant")

    def each(arr: Column, fn) -> Column:
        # An absent level yields no rows; flatten would turn a NULL member into NULL.
        return F.coalesce(F.transform(arr, fn), F.array())

    balls = F.flatten(each(F.col("_innings"), lambda n, i: F.flatten(each(n["overs"], lambda o, k: each(
        o["deliveries"], lambda d: _checked_delivery(n["team"], o["over"], d, (i, k) if detail else None))))))
    s3 = s2.select(
        *keep, "_closed", "_fallback_date", "_doc",
        V.as_struct(doc["info"], INFO_LAYOUT).alias("_info"),
        F.col("_parsed").isNull().alias("_unread"),
        F.when(doc.isNull(), F.is_variant_null(F.try_variant_get("_parsed", "$[0]", "variant"))).alias("_null_doc"),
        F.coalesce(
            _err(F.col("_innings").isNull() & V.present(innings_v), "innings is null or not an array"),
            F.when(~F.coalesce(_nothing_missing(F.col("_innings")), F.lit(False)), _nesting_error(innings_v))).alias("_nesting"),
        F.coalesce(F.size("_innings"), F.lit(0)).cast("bigint").alias("n_innings"),
        balls.alias("_balls"),
        *([each(F.col("_innings"), lambda n: F.size(F.coalesce(n["overs"], F.array())).cast("bigint")).alias("overs")]
          if detail else []),
    )
    info = F.col("_info")
    s4 = s3.select("*", V.as_array(info["dates"]).alias("_dates"), V.as_array(info["teams"]).alias("_teams"))

    info_v = doc["info"]
    dates_v = info["dates"]
    teams_v = info["teams"]
    dates = F.col("_dates")
    teams = F.col("_teams")
    first_date = F.get(dates, 0)
    reason = F.coalesce(
        _err(~F.col("_closed"), "more than one JSON value, or text after the object"),
        _err(F.col("_unread"), "not valid JSON, or an object repeats a key"),
        _err(F.col("_null_doc"), "the document is JSON null"),
        _err(doc.isNull(), "the document is not a JSON object"),
        _err(V.present(info_v) & F.is_variant_null(info_v), "info is null"),
        _err(V.present(info_v) & info.isNull(), "info is not an object"),
        _err(V.present(dates_v) & F.is_variant_null(dates_v), "info.dates is null"),
        _err(V.present(dates_v) & dates.isNull(), "info.dates is not an array"),
        _err(V.present(dates_v) & (F.size(dates) == 0), "info.dates is empty"),
        _err(V.present(dates_v) & ~V.is_string(first_date), "the first date is not a string"),
        _err(V.present(teams_v) & teams.isNull(), "info.teams is null or not an array"),
        _err(V.present(teams_v) & F.exists(teams, lambda t: ~V.is_string(t)), "info.teams holds a non-string"),
        F.col("_nesting"),
        V.first_non_null(F.col("_balls")["error"]),
    )
    match_date, venue, city, season = match_attributes(
        doc, info, dates, F.col("_closed"), F.col("_fallback_date"))
    match_id = match_id_expr(match_date, F.transform(F.coalesce(teams, F.array()), V.text))

    more = [] if not detail else [
        F.when(V.is_string(info["match_type"]), V.text(info["match_type"])).alias("match_type"),
        F.col("overs")]
    return s4.select(
        *keep,
        reason.alias("reason"),
        match_id.alias("match_id"), match_date, venue, city, season,
        "n_innings",
        F.col("_balls")["ball"].alias("deliveries"), *more,
    )


def _emit_when(cond: Column, row: Column) -> Column:
    """Generator input: a one-row array when ``cond`` holds, else nothing."""
    return F.inline(F.when(cond, F.array(row)))


def extract_deliveries(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per delivery of each accepted document: ``keep`` columns, then the 17 delivery columns."""
    keep = list(keep or [])
    accepted = F.col("reason").isNull()
    return parsed.select(*keep, *MATCH_FIELDS, F.inline(F.when(accepted, F.col("deliveries"))))


def extract_detailed_deliveries(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`extract_deliveries` for documents parsed with ``detail``.

    Adds ``match_type``, ``innings``, ``over_no``, ``non_striker`` and ``ball``, the delivery's position in the file from 0.
    """
    balls = F.posexplode(F.when(F.col("reason").isNull(), F.col("deliveries"))).alias("ball", "delivery")
    return parsed.select(*keep, *MATCH_FIELDS, "match_type", balls).select(
        *keep, *MATCH_FIELDS, "match_type", "ball", "delivery.*")


def rejected_matches(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per rejected document: ``keep`` columns, ``match_date`` and ``reason``."""
    row = F.struct(*[F.col(c) for c in keep], F.col("match_date"), F.col("reason"))
    return parsed.select(_emit_when(F.col("reason").isNotNull(), row))


def match_catalog(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per accepted document with its match attributes and sizes."""
    row = F.struct(
        *[F.col(c) for c in keep], *[F.col(c) for c in MATCH_FIELDS],
        F.col("n_innings"), F.size("deliveries").cast("bigint").alias("n_deliveries"),
    )
    return parsed.select(_emit_when(F.col("reason").isNull(), row))


def latest_doc_ids(docs: DataFrame, key: str = "source") -> DataFrame:
    """``doc_id`` of the latest row of each ``key``: greatest ``arrived``, then greatest ``doc_id``.

    Reads only the small columns, and the aggregation combines map-side, so a
    source that arrives very many times is no hot key.
    """
    return docs.groupBy(key).agg(F.max(F.struct("arrived", "doc_id"))["doc_id"].alias("doc_id")).select("doc_id")


def keep_latest(rows: DataFrame, docs: DataFrame, key: str = "source") -> DataFrame:
    """The rows (carrying ``doc_id``) that come from the latest version of their ``key``.

    Extract first, then keep: the rows joined are parsed deliveries or
    catalog rows, never the raw documents, so no JSON text is shuffled, and
    ``doc_id`` is unique, so the join has no hot key. The ids are hashed, so
    that no task sorts its rows, which take many times their shuffled size in memory.
    """
    return rows.join(latest_doc_ids(docs, key).hint("shuffle_hash"), "doc_id", "left_semi")


def latest_versions(docs: DataFrame, key: str = "source") -> DataFrame:
    """The latest row of each ``key`` with its body (for writing the latest files out)."""
    return docs.join(latest_doc_ids(docs, key), "doc_id", "left_semi")
