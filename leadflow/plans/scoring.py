"""Lead scoring: how likely a lead is to convert, judged after its first fortnight."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import conversion_call, reason_rank, successful_call
from leadflow.operators.parts import spread
from leadflow.plans.facts import utc_day
from leadflow.sources.storage import work_dir

#: Days after registration that the score looks at, and by which a lead must convert to count as converted.
LOOK_DAYS, OUTCOME_DAYS = 14, 90
#: Leads registered from this day on are scored; the model learns from those before.
SCORED_FROM = dt.date(2024, 4, 1)
_MEASURES = ("has_age", "age_in_tens", "calls", "successes", "furthest_step", "days_since_success", "demos", "watched")


def fortnight_measures(leads: DataFrame, calls: DataFrame, demos: DataFrame) -> DataFrame:
    """One row per lead still open after its first fortnight: what was known of it by then, and whether it converted later.

    Calls are first summed up by lead and day, so a lead with very many calls
    meets its registration as a few hundred rows at most.
    """
    known = leads.where(F.col("lead_id").isNotNull())
    registered = known.groupBy("lead_id").agg(utc_day(F.min("registered_at")).alias("registered"))
    early = lambda day: F.datediff(day, "registered") < LOOK_DAYS

    version = F.struct("updated_at", "lead_gen_source", "age")
    profile = known.join(registered, "lead_id").groupBy("lead_id", "registered").agg(
        F.max(F.when(early(utc_day(F.col("updated_at"))), version)).alias("v"))
    age = F.when(F.col("v.age").between(10, 90), F.col("v.age"))

    day = F.col("call_done_date")
    step = F.when(successful_call(), 9 - reason_rank())
    made = calls.where(F.col("lead_id").isNotNull()).select("call_id", "lead_id", "call_done_date", "call_status", "call_reason")
    daily = (
        spread(made, calls, "lead_id", "call_done_date").distinct()
        .groupBy("lead_id", "call_done_date")
        .agg(F.count("*").alias("n"), F.count(F.when(successful_call(), True)).alias("won"), F.max(step).alias("step"),
             F.max(F.coalesce(conversion_call(), F.lit(False))).alias("converts"))
    )
    after = F.datediff(day, "registered")
    called = spread(daily, calls, "lead_id").join(registered, "lead_id").groupBy("lead_id").agg(
        F.sum(F.when(early(day), F.col("n"))).alias("calls"),
        F.sum(F.when(early(day), F.col("won"))).alias("successes"),
        F.max(F.when(early(day), F.col("step"))).alias("furthest_step"),
        F.min(F.when(early(day) & (F.col("won") > 0), LOOK_DAYS - after)).alias("days_since_success"),
        F.max(F.col("converts") & early(day)).alias("gone"),
        F.max(F.col("converts") & after.between(LOOK_DAYS, OUTCOME_DAYS - 1)).alias("converted"))
    seen = demos.join(registered, "lead_id").where(early(F.col("demo_watched_date"))).groupBy("lead_id").agg(
        F.count_distinct("demo_watched_date").alias("demos"),
        (F.max(F.when(F.col("watched_percentage").between(0, 100), F.col("watched_percentage"))) / 100).alias("watched"))

    no = F.lit(False)
    return (
        profile.join(called, "lead_id", "left").join(seen, "lead_id", "left").where(~F.coalesce("gone", no))
        .select("lead_id", "registered", F.coalesce("converted", no).alias("converted"),
                F.coalesce("v.lead_gen_source", F.lit("unknown")).alias("source"),
                *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in zip(
                    _MEASURES, (age.isNotNull(), age / 10, *map(F.col, _MEASURES[2:])))])
    )


def lead_conversion_score(leads: DataFrame, calls: DataFrame, demos: DataFrame, scored_from: dt.date = SCORED_FROM) -> DataFrame:
    """The probability that each newer lead converts, learned from all earlier leads: ``lead_id, score, converted``.

    A logistic regression on the source, age, calls, funnel steps and demos of
    the first fortnight. ``converted`` tells what happened afterwards. Without
    earlier leads, or with one outcome only, the score is the earlier share of
    converted leads (0 if there are none).

    What is known of each lead is first written, to a folder of this run under
    ``spark.checkpoint.dir``, because learning passes over it several times.
    """
    spark = calls.sparkSession
    path = f"{work_dir(spark)}/leadflow/lead_scores/{uuid.uuid4().hex}"
    measures = fortnight_measures(leads, calls, demos)
    measures.write.parquet(path)
    rows = spark.read.schema(measures.schema).parquet(path)
    learn = rows.where(F.col("registered") < F.lit(scored_from)).withColumn("label", F.col("converted").cast("double"))
    new = rows.where(F.col("registered") >= F.lit(scored_from))
    share = learn.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return new.select("lead_id", F.lit(share).alias("score"), "converted")
    steps = [
        StringIndexer(inputCol="source", outputCol="source_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="source_index", outputCol="source_vector"),
        OneHotEncoder(inputCol="furthest_step", outputCol="step_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=["source_vector", "step_vector", *_MEASURES], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50),
    ]
    model = Pipeline(stages=steps).fit(learn)
    return model.transform(new).select("lead_id", vector_to_array("probability")[1].alias("score"), "converted")
