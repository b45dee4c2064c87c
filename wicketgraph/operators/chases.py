"""How likely the side batting second is to reach its target, after each over."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Overs that each side may bat in the kinds of match that have a chase.
OVERS = {"T20": 20, "ODI": 50}


def chase_overs(parsed: DataFrame) -> DataFrame:
    """One row per over of every chase, with the state after it and the match's end.

    ``parsed`` are matches parsed with ``detail`` that carry ``doc_id`` and ``source``. A chase is the second
    of exactly two innings of a dated T20 or one-day match. Overs without deliveries count too. Besides the
    state, rows carry ``target``, the runs needed at the start.
    """
    chase = (F.col("reason").isNull() & (F.col("n_innings") == 2) & F.col("match_type").isin(*OVERS)
             & (F.col("match_date") != "unknown"))
    nothing = F.lit(0).cast("bigint")
    balls = F.transform("deliveries", lambda d: F.struct(
        d["innings"].alias("innings"), d["over_no"].alias("over_no"), F.coalesce(d["runs_total"], nothing).alias("runs"),
        d["is_wicket"].cast("bigint").alias("wickets")))
    bowled = F.filter(F.sequence(nothing, F.get("overs", 1)), lambda k: k > 0)
    empty = F.transform(bowled, lambda k: F.struct(
        F.lit(2).cast("bigint").alias("innings"), k.alias("over_no"), nothing.alias("runs"), nothing.alias("wickets")))
    # The first innings is one sum; its row is over 0 of the chase.
    over_no = F.when(F.col("innings") == 1, nothing).otherwise(F.col("over_no")).alias("over_no")
    keys = ["doc_id", "source", "match_type", "match_date"]
    overs = parsed.select(*keys, F.inline(F.when(chase, F.concat(balls, empty)))).groupBy(*keys, over_no).agg(
        F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
    match = Window.partitionBy("doc_id")
    so_far = match.orderBy("over_no")
    chasing = F.col("over_no") > 0

    def second(column: str) -> Column:
        return F.when(chasing, F.col(column)).otherwise(0)

    first_total = F.sum(F.when(chasing, 0).otherwise(F.col("runs"))).over(match)
    return overs.select(
        *keys, "over_no", (first_total + 1).alias("target"),
        (first_total + 1 - F.sum(second("runs")).over(so_far)).alias("runs_needed"),
        F.sum(second("wickets")).over(so_far).alias("wickets_lost"),
        (F.sum(second("runs")).over(match) > first_total).alias("chase_won")).filter("over_no > 0")


def with_features(overs: DataFrame) -> DataFrame:
    """Adds what the model weighs: the rate needed, runs needed against the spread of scores over what is left, and wickets.

    All of it is known after the over.
    """
    allowed = F.coalesce(*(F.when(F.col("match_type") == kind, n) for kind, n in OVERS.items()))
    left = F.greatest(allowed - F.col("over_no"), F.lit(0))
    return overs.withColumns({
        "rate_needed": F.col("runs_needed") / (left + 1), "runs_in_spreads": F.col("runs_needed") / F.sqrt(left + 1),
        "time_left": F.sqrt(left), "wickets_left": F.greatest(10 - F.col("wickets_lost"), F.lit(0)).cast("double")})


def fit_chases(overs: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``chase_won`` on the state after each over; None if there are no overs to learn from."""
    known = with_features(overs.filter("runs_needed > 0")).withColumn("label", F.col("chase_won").cast("double"))
    if known.isEmpty():
        return None
    features = ["rate_needed", "runs_in_spreads", "time_left", "wickets_left"]
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(known)


def _win_probability(model: PipelineModel) -> Column:
    """The model's probability of a win as column arithmetic, which needs no function objects in the plan."""
    features, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, weight in zip(features.getInputCols(), regression.coefficients):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return 1 - 1 / (1 + F.exp(margin))


def forecast_chases(model: PipelineModel | None, overs: DataFrame) -> DataFrame:
    """``win_probability`` after every over that leaves runs to get; without a model there are no rows."""
    open_overs = overs.filter("runs_needed > 0")
    if model is None:
        probability, found = F.lit(None).cast("double"), open_overs.limit(0)
    else:
        probability, found = _win_probability(model), with_features(open_overs)
    return found.select("source", "over_no", "runs_needed", "wickets_lost", "chase_won", probability.alias("win_probability"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: mean squared error of the forecasts, and of a constant 0.5 in their place."""
    won = F.col("chase_won").cast("double")
    return forecasts.agg(*(F.avg((p - won) * (p - won)).alias(name) for name, p in (
        ("forecast_error", F.col("win_probability")), ("constant_error", F.lit(0.5)))))
