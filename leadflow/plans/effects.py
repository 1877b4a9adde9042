"""What makes leads convert: how long they take, and what an early demo adds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.columns import conversion_call
from leadflow.operators.funnel import attach_scalars, one_row
from leadflow.plans.facts import least_row, utc_day
from leadflow.sources.storage import work_dir

#: Days after registration in which a demo counts as early, and by which a lead must convert to count as converted.
DEMO_DAYS, OUTCOME_DAYS = 14, 90
ATTRIBUTES = ("gender", "current_education", "parent_occupation", "lead_gen_source", "age_band")
#: Up to so many distinct attribute values, and groups of like leads, the regression is solved in memory from the groups' counts.
DRIVER_VALUES, DRIVER_GROUPS = 1_000, 100_000


def _registered(leads: DataFrame, columns: tuple[str, ...], *order: Column) -> DataFrame:
    """One row per lead: its first day of registration and the ``columns`` of its first row by ``order``, ties by the columns."""
    return leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        utc_day(F.min("registered_at")).alias("registered"), F.min(least_row(columns, *order)).alias("row")).select(
        "lead_id", "registered", *[F.col(f"row.{c}").alias(c) for c in columns])


def _first_conversions(calls: DataFrame) -> DataFrame:
    return calls.where(conversion_call() & F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.min("call_done_date").alias("converted_on"))


def conversion_survival(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Share of each channel's leads still open n days after registering: ``lead_gen_source, days, at_risk, converted, open_share``.

    A Kaplan-Meier estimate: a lead that has not converted by the last day of
    the call log is unfinished, not a failure, and counts among the leads at
    risk up to that day only. There is a row for every number of days at which a
    lead of the channel converted. The channel is that of the lead's latest row.

    Leads are first counted by channel and day, so the windows see at most one
    row for each day of the calendar.
    """
    known = _registered(leads, ("lead_gen_source",), -F.unix_micros("updated_at")).join(_first_conversions(calls), "lead_id", "left")
    known = attach_scalars(known, one_row(calls, F.max("call_done_date").alias("last_day")))
    days = F.greatest(F.datediff(F.coalesce("converted_on", "last_day"), "registered"), F.lit(0))
    counts = known.groupBy("lead_gen_source", days.alias("days")).agg(F.count("*").alias("leads"), F.count("converted_on").alias("converted"))
    channel = Window.partitionBy("lead_gen_source")
    return (
        counts.withColumn("at_risk", F.sum("leads").over(channel.orderBy(F.desc("days"))))
        .where("converted > 0")
        .withColumn("open_share", F.product(1 - F.col("converted") / F.col("at_risk")).over(channel.orderBy("days")))
        .select("lead_gen_source", "days", "at_risk", "converted", "open_share")
    )


def demo_groups(leads: DataFrame, demos: DataFrame, calls: DataFrame) -> DataFrame:
    """Leads counted by their attributes at registration: ``viewers``, ``others``, and how many of both converted.

    Only leads whose 90 days are over and who had not converted in their first
    fortnight count. Viewers watched a demo in that fortnight.
    """
    band = F.when(F.col("age") < 30, "under 30").when(F.col("age") >= 30, "30 and over")
    known = _registered(leads.withColumn("age_band", band), ATTRIBUTES, F.unix_micros("updated_at")).join(_first_conversions(calls), "lead_id", "left")
    after = F.datediff("converted_on", "registered")
    known = attach_scalars(known, one_row(calls, F.max("call_done_date").alias("last_day"))).where(
        (F.datediff("last_day", "registered") >= OUTCOME_DAYS - 1) & (after.isNull() | (after >= DEMO_DAYS)))
    viewers = (
        demos.where(F.col("lead_id").isNotNull()).select("lead_id", "demo_watched_date").distinct().join(known.select("lead_id", "registered"), "lead_id")
        .where(F.datediff("demo_watched_date", "registered").between(0, DEMO_DAYS - 1)).select("lead_id").distinct().withColumn("viewer", F.lit(True))
    )
    converted = F.coalesce(after < OUTCOME_DAYS, F.lit(False))
    return known.join(viewers, "lead_id", "left").groupBy(*ATTRIBUTES).agg(
        F.count("viewer").alias("viewers"), F.count_if(F.col("viewer").isNull()).alias("others"),
        F.count_if(F.col("viewer") & converted).alias("viewers_converted"), F.count_if(F.col("viewer").isNull() & converted).alias("others_converted"))


def _solve(groups: pd.DataFrame) -> np.ndarray:
    """Probability of being a viewer in every group, by Newton's method on one coefficient for each attribute value."""
    values = np.concatenate([groups[a].factorize(use_na_sentinel=False)[0][:, None] for a in ATTRIBUTES], axis=1)
    values += np.concatenate([[0], np.cumsum(values.max(axis=0) + 1)[:-1]])
    size = values.max() + 1
    viewers, n = groups["viewers"].to_numpy(float), (groups["viewers"] + groups["others"]).to_numpy(float)
    coefficient = np.zeros(size)
    for _ in range(60):
        p = 1 / (1 + np.exp(-coefficient[values].sum(axis=1)))
        missing = np.bincount(values.ravel(), np.repeat(viewers - n * p, len(ATTRIBUTES)), size)
        if np.abs(missing).max() < 1e-9:
            break
        spread = np.zeros(size * size)
        for a in values.T:
            for b in values.T:
                spread += np.bincount(a * size + b, n * p * (1 - p), size * size)
        step = np.linalg.lstsq(spread.reshape(size, size), missing, rcond=1e-12)[0]
        coefficient += step * min(1, 5 / max(np.abs(step).max(), 1e-300))
    return p


def viewer_probability(groups: DataFrame) -> DataFrame:
    """Add ``p``, how likely a lead with a group's attributes is a viewer: a logistic regression without penalty or interactions."""
    if groups.count() <= DRIVER_GROUPS and sum(groups.agg(*[F.approx_count_distinct(a) for a in ATTRIBUTES]).first()) <= DRIVER_VALUES:
        rows = groups.collect()
        p = _solve(pd.DataFrame(rows, columns=groups.columns)) if rows else []
        return groups.sparkSession.createDataFrame([(*row, float(x)) for row, x in zip(rows, p)], T.StructType([*groups.schema.fields, T.StructField("p", T.DoubleType())]))
    named = groups.select("*", *[F.coalesce(F.concat(F.lit("="), a), F.lit("null")).alias(f"{a}_named") for a in ATTRIBUTES])
    labelled = named.select("*", F.posexplode(F.array("others", "viewers")).alias("viewer", "weight")).where("weight > 0").withColumn(
        "label", F.col("viewer").cast("double"))
    names = [[f"{a}_{part}" for a in ATTRIBUTES] for part in ("named", "index", "vector")]
    steps = [
        StringIndexer(inputCols=names[0], outputCols=names[1], handleInvalid="keep"),
        OneHotEncoder(inputCols=names[1], outputCols=names[2]),
        VectorAssembler(inputCols=names[2], outputCol="features"),
        LogisticRegression(weightCol="weight", maxIter=1000, tol=1e-14),
    ]
    return Pipeline(stages=steps).fit(labelled).transform(named).select(*groups.columns, vector_to_array("probability")[1].alias("p"))


def demo_effect(leads: DataFrame, demos: DataFrame, calls: DataFrame) -> DataFrame:
    """What an early demo adds to conversion among like leads: ``attribute, value`` and four shares.

    Leads who watch an early demo differ from the others. Each lead is weighed
    by how unlikely its own choice was for a lead with its attributes, so that
    both weighted groups look like all leads. The row ``converted, true`` has the
    converted share of viewers and others; the difference of its weighted shares
    is the effect. All other rows are the balance table: the share of leads with
    each attribute value, which should be about equal once weighted.
    """
    work_dir(leads.sparkSession)  # where the groups are kept, as several steps read them
    groups = viewer_probability(demo_groups(leads, demos, calls).checkpoint())
    sides = {"viewers": F.col("p"), "others": 1 - F.col("p")}
    weighed = groups.select("*", *[F.when(F.col(c) > 0, F.col(c) / sides[c.split("_")[0]]).otherwise(0.0).alias(f"weighted_{c}")
                                   for c in ("viewers", "others", "viewers_converted", "others_converted")])
    measures = ("viewers", "others", "weighted_viewers", "weighted_others")
    totals = one_row(weighed, *[F.sum(m).alias(f"all_{m}") for m in measures])
    values = weighed.unpivot(measures, ATTRIBUTES, "attribute", "value").groupBy("attribute", "value").agg(*[F.sum(m).alias(m) for m in measures])
    converted = weighed.agg(*[F.sum(f"{m}_converted").alias(m) for m in measures]).select(F.lit("converted").alias("attribute"), F.lit("true").alias("value"), *measures)
    return attach_scalars(values.unionByName(converted), totals).select(
        "attribute", "value", *[(F.col(m) / F.nullif(F.col(f"all_{m}"), F.lit(0))).alias(f"{m}_share") for m in measures])
