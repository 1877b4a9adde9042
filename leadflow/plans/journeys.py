"""How leads move through the funnel and what goes with conversion.

Time between stages, calling effort, registration cohorts, demo watching and
language, re-entry, refusals per channel, and leads that fell back. Each
analysis brings every input to lead grain, or (lead, day), with aggregates
combined on the map side before any join, so the joins match one row per
lead on each side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import (
    conversion_call,
    day_difference,
    stage_rank,
    successful_call,
    tidy_label,
    tidy_reason,
    whole_percent,
)
from leadflow.functions.vocabulary import CONVERSION_REASON, FUNNEL_STAGES, FUNNEL_STEPS
from leadflow.operators.funnel import UNLISTED_LAST, conversion_by, converted_leads, latest_call_order
from leadflow.operators.parts import spread
from leadflow.operators.versions import latest_versions
from leadflow.plans.insights import OBJECTION_STEPS


def stage_conversion_time(calls: DataFrame) -> DataFrame:
    """Per lead stage, how many days leads spend there before reaching the next stage.

    ``lead_stage, next_stage, leads, median_days, avg_days, out_of_order_leads``,
    one row for each of the three steps between the four stages. A lead's
    time at a stage runs from its first successful call at that stage to its
    first successful call at the next one, in calendar days. ``leads`` counts
    the leads with both calls in that order (a span of 0 days included);
    ``median_days`` (interpolated) and ``avg_days`` are taken over their spans
    and are NULL when there is none. Leads whose first call at the next stage
    comes before the one at this stage are counted in ``out_of_order_leads``
    and left out of the figures.

    Calls collapse to one row per lead with four first dates in one aggregate,
    combined on the map side, so a lead with very many calls never reaches one
    task whole. The exact median keeps a count per distinct span, which the
    data's time span bounds.
    """
    stage = F.col("lead_stage")
    firsts = (
        calls.where(successful_call() & F.col("lead_id").isNotNull() & stage.isin(*FUNNEL_STAGES))
        .groupBy("lead_id")
        .agg(*[F.min(F.when(stage == s, F.col("call_done_date"))).alias(s) for s in FUNNEL_STAGES])
    )
    steps = list(zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]))
    spans = firsts.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("lead_stage"), day_difference(a, b).alias("days")) for a, b in steps
        ])).alias("s")
    ).select("s.lead_stage", "s.days").where(F.col("days").isNotNull())
    per_stage = spans.groupBy("lead_stage").agg(
        F.count(F.when(F.col("days") >= 0, True)).alias("leads"),
        F.median(F.when(F.col("days") >= 0, F.col("days"))).alias("median_days"),
        F.avg(F.when(F.col("days") >= 0, F.col("days"))).alias("avg_days"),
        F.count(F.when(F.col("days") < 0, True)).alias("out_of_order_leads"),
    )
    spark = calls.sparkSession
    all_steps = spark.createDataFrame(steps, "lead_stage string, next_stage string")
    return all_steps.join(per_stage, "lead_stage", "left").select(
        "lead_stage", "next_stage",
        F.coalesce(F.col("leads"), F.lit(0)).alias("leads"),
        F.col("median_days").cast("double").alias("median_days"),
        F.col("avg_days").cast("double").alias("avg_days"),
        F.coalesce(F.col("out_of_order_leads"), F.lit(0)).alias("out_of_order_leads"),
    )


def objection_by_source(leads: DataFrame, objections: DataFrame) -> DataFrame:
    """Refusal reasons per acquisition channel and funnel step.

    ``lead_gen_source, step, reason, refusals, leads``. Each non-NULL reason
    of each refusal row counts once in ``refusals`` (copies of a row
    included), and ``leads`` counts the distinct leads giving it. Reasons are
    compared after :func:`tidy_reason`, so case and spacing variants of a
    phrase meet; free-text reasons keep their whole text. A lead's channel is
    that of its current row (the latest version, as in the lead snapshot);
    refusals of leads absent from ``leads`` are left out, and a NULL channel
    is a group.

    Refusals are first counted per (lead, step, reason), on the map side,
    so a lead with very many refusal rows reaches the join by lead as a few
    rows.
    """
    named = objections.where(F.col("lead_id").isNotNull()).select(
        "lead_id", *[F.col(column).alias(step) for step, column in OBJECTION_STEPS]
    )
    values = named.unpivot(["lead_id"], [step for step, _ in OBJECTION_STEPS], "step", "reason")
    per_lead = (
        values.where(F.col("reason").isNotNull())
        .groupBy("lead_id", "step", tidy_reason("reason").alias("reason"))
        .agg(F.count("*").alias("n"))
    )
    channel = latest_versions(leads, "lead_id", "updated_at").select("lead_id", "lead_gen_source")
    return per_lead.join(channel, "lead_id").groupBy("lead_gen_source", "step", "reason").agg(
        F.sum("n").alias("refusals"), F.count("*").alias("leads")
    )


def conversion_effort(calls: DataFrame) -> DataFrame:
    """Per converted lead, the calling it took: calls on the days before its first conversion.

    ``lead_id, first_conversion_date, calls_before, successful_calls_before,
    call_days_before``. The first conversion is the lead's earliest dated
    conversion call. Distinct call ids of the lead, by any junior and of any
    status, on earlier days are counted, with how many succeeded and on how
    many distinct days they fell; calls on the conversion day itself, or
    without a date, are not. Leads without a dated conversion call are absent.

    Calls collapse to one row per (lead, day), in parts of a bounded size, so
    the window that finds the first conversion works on at most one row per
    day of the data's time span for each lead, however many calls the lead has.
    """
    dated = calls.where(F.col("lead_id").isNotNull() & F.col("call_done_date").isNotNull())
    # Copies of a call event are identical rows, so distinct rows are distinct calls.
    per_call = spread(dated.select(
        "lead_id", "call_done_date", "call_id",
        successful_call().alias("ok"), conversion_call().alias("converts"),
    ), calls, "lead_id", "call_done_date").distinct()
    per_day = per_call.groupBy("lead_id", "call_done_date").agg(
        F.count("call_id").alias("calls"),
        F.count(F.when(F.col("ok"), F.col("call_id"))).alias("successful_calls"),
        F.max(F.col("converts")).alias("converts"),
    )
    first = F.min(F.when(F.col("converts"), F.col("call_done_date"))).over(Window.partitionBy("lead_id"))
    before = F.col("call_done_date") < F.col("first_conversion_date")
    return (
        spread(per_day, calls, "lead_id").withColumn("first_conversion_date", first)
        .where(F.col("first_conversion_date").isNotNull())
        .groupBy("lead_id", "first_conversion_date")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("calls"))), F.lit(0)).cast("long").alias("calls_before"),
            F.coalesce(F.sum(F.when(before, F.col("successful_calls"))), F.lit(0)).cast("long")
            .alias("successful_calls_before"),
            F.count(F.when(before, True)).alias("call_days_before"),
        )
    )


def registration_cohort_conversion(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Per month of registration, how many leads converted by day 30, by day 90 and at all.

    ``cohort_month, leads, converted_by_day_30, converted_by_day_90, converted,
    conversion_pct``. Each lead counts once, in the month of ``registered_at``
    on its current row (the latest version, as in the lead snapshot); a NULL
    registration time is a group of its own. A lead is converted by day N when
    its first dated conversion call falls at most N calendar days after the
    day it registered (earlier is also by day N). ``conversion_pct`` is the
    whole percentage of all leads of the month that ever converted, counting
    conversion calls without a date.

    Conversion calls are reduced to one row per converted lead, with its
    first dated conversion, before the join, so both join sides are at lead
    grain.
    """
    current = latest_versions(leads, "lead_id", "updated_at").select("lead_id", "registered_at")
    conversions = (
        calls.where(conversion_call() & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("call_done_date").alias("first_conversion_date"))
        .withColumn("converts", F.lit(True))
    )
    days = day_difference(F.to_date("registered_at"), "first_conversion_date")
    per_lead = current.join(conversions, "lead_id", "left").select(
        F.trunc(F.to_date("registered_at"), "month").alias("cohort_month"), "converts", days.alias("days")
    )
    per_month = per_lead.groupBy("cohort_month").agg(
        F.count("*").alias("leads"),
        F.count(F.when(F.col("days") <= 30, True)).alias("converted_by_day_30"),
        F.count(F.when(F.col("days") <= 90, True)).alias("converted_by_day_90"),
        F.count("converts").alias("converted"),
    )
    return per_month.select("cohort_month", "leads", "converted_by_day_30", "converted_by_day_90", "converted",
                            whole_percent("converted", "leads").alias("conversion_pct"))


def demo_watch_conversion(demos: DataFrame, calls: DataFrame) -> DataFrame:
    """Conversion of demo viewers by how much of the demo they watched.

    ``watch_band, leads, converted, conversion_pct``. Each lead with a demo
    viewing falls in one band by the largest valid share (0 to 100) of all its
    viewings: ``0-24``, ``25-49``, ``50-74`` or ``75-100``. Without a valid
    share it is ``invalid``, or ``unknown`` when no viewing has a share at all.
    ``converted`` counts those that ever converted, ``conversion_pct`` is the
    whole percentage. Viewings are reduced to one row per lead on the map
    side before the join with the converted leads.
    """
    share = F.col("max_watched")
    band = (
        F.when(share.isNull(), F.when(F.col("any_watched").isNull(), "unknown").otherwise("invalid"))
        .when(share < 25, "0-24")
        .when(share < 50, "25-49")
        .when(share < 75, "50-74")
        .otherwise("75-100")
    )
    per_lead = demos.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.max(F.when(F.col("watched_percentage").between(0, 100), F.col("watched_percentage"))).alias("max_watched"),
        F.max("watched_percentage").alias("any_watched"),
    )
    conv = converted_leads(calls).withColumn("converts", F.lit(True))
    per_band = per_lead.join(conv, "lead_id", "left").groupBy(band.alias("watch_band")).agg(
        F.count("*").alias("leads"), F.count("converts").alias("converted")
    )
    return per_band.select("watch_band", "leads", "converted",
                           whole_percent("converted", "leads").alias("conversion_pct"))


def demo_language_conversion(demos: DataFrame, calls: DataFrame) -> DataFrame:
    """Per demo language, the leads who watched a demo in it and how many of them converted.

    ``language, leads, converted, conversion_pct``. Languages are compared
    after :func:`tidy_label`; a lead counts once in every language it watched
    and a NULL language is a group. ``conversion_pct`` is the whole
    percentage. Viewings are reduced to distinct (language, lead) pairs before
    the join with the converted leads.
    """
    pairs = demos.where(F.col("lead_id").isNotNull()).select(tidy_label("language").alias("language"), "lead_id")
    counts = conversion_by(pairs, ["language"], converted_leads(calls))
    return counts.select("language", F.col("total").alias("leads"), "converted",
                         whole_percent("converted", "total").alias("conversion_pct"))


def lead_reentry_conversion(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Conversion of leads that came back with a newer row against leads registered once.

    ``reentered, leads, converted, conversion_pct``, at most two rows. A lead
    re-entered when its rows carry two or more distinct ``updated_at`` values;
    exact copies of one row do not count. ``converted`` counts leads that ever
    converted, ``conversion_pct`` is the whole percentage.
    """
    per_lead = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        (F.count_distinct("updated_at") >= 2).alias("reentered")
    )
    conv = converted_leads(calls).withColumn("converts", F.lit(True))
    per_group = per_lead.join(conv, "lead_id", "left").groupBy("reentered").agg(
        F.count("*").alias("leads"), F.count("converts").alias("converted")
    )
    return per_group.select("reentered", "leads", "converted",
                            whole_percent("converted", "leads").alias("conversion_pct"))


def stage_regression_leads(calls: DataFrame) -> DataFrame:
    """Leads whose current stage lies behind the furthest stage they had reached.

    ``lead_id, furthest_stage, current_stage, latest_call_date``. The current
    stage is that of the lead's latest successful call, picked as in
    :func:`~leadflow.plans.insights.latest_successful_call` (unlisted reasons last on a date tie); the
    furthest stage is the most advanced of the four funnel stages among all
    its successful calls. Leads whose latest call has no funnel stage are left
    out, as are leads at their furthest stage.

    Both come from one aggregate per lead, combined on the map side.
    """
    per_lead = (
        calls.where(successful_call() & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.max(stage_rank()).alias("furthest"), F.min(latest_call_order(calls, UNLISTED_LAST)).alias("pick"))
    )
    stages = F.array(*[F.lit(s) for s in FUNNEL_STAGES])
    current = stage_rank(F.col("pick.stage"))
    return per_lead.where(current < F.col("furthest")).select(
        "lead_id",
        F.element_at(stages, F.col("furthest")).alias("furthest_stage"),
        F.col("pick.stage").alias("current_stage"),
        F.col("pick.call_done_date").alias("latest_call_date"),
    )


def objection_after_demo(objections: DataFrame, demos: DataFrame) -> DataFrame:
    """Refusal reasons of leads that watched a demo against leads that did not.

    ``has_demo, step, reason, refusals, leads``. Each non-NULL reason of each
    refusal row counts once in ``refusals`` (copies of a row included) and
    ``leads`` counts the distinct leads giving it; reasons are compared after
    :func:`~leadflow.functions.columns.tidy_reason`. A lead has a demo when
    it has any viewing row. Rows without a lead id are left out.

    Refusals are counted per (lead, step, reason) on the map side, and the
    viewings reduced to distinct leads, before the join by lead.
    """
    named = objections.where(F.col("lead_id").isNotNull()).select(
        "lead_id", *[F.col(column).alias(step) for step, column in OBJECTION_STEPS]
    )
    values = named.unpivot(["lead_id"], [step for step, _ in OBJECTION_STEPS], "step", "reason")
    per_lead = (
        values.where(F.col("reason").isNotNull())
        .groupBy("lead_id", "step", tidy_reason("reason").alias("reason"))
        .agg(F.count("*").alias("n"))
    )
    watched = demos.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn("seen", F.lit(True))
    return (
        per_lead.join(watched, "lead_id", "left")
        .groupBy(F.coalesce(F.col("seen"), F.lit(False)).alias("has_demo"), "step", "reason")
        .agg(F.sum("n").alias("refusals"), F.count("*").alias("leads"))
    )


def lead_touch_sequence(calls: DataFrame) -> DataFrame:
    """The routes through the funnel that convert: converted leads per path of successful steps.

    ``path, steps, leads``. A lead's path lists the steps of its successful
    calls by date, those of one day in funnel order, joined by ``>``; equal
    neighbours are one entry, and calls after the conversion belong to it. A
    lead brings at most eight (day, step) pairs for each day of the calendar,
    however many calls it has, so the array of its steps stays small.
    """
    step = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("call_reason"))
    touches = (
        calls.where(successful_call() & F.col("lead_id").isNotNull() & F.col("call_reason").isin(*FUNNEL_STEPS))
        .groupBy("lead_id")
        .agg(F.sort_array(F.collect_set(F.struct("call_done_date", step.alias("step"), "call_reason"))).alias("touches"))
    )
    reasons = touches.select(F.col("touches.call_reason").alias("reasons")).where(F.array_contains("reasons", CONVERSION_REASON))
    entries = F.filter("reasons", lambda reason, i: (i == 0) | (reason != F.get(F.col("reasons"), i - 1)))
    return (
        reasons.select(F.array_join(entries, ">").alias("path"), F.size(entries).alias("steps"))
        .groupBy("path", "steps")
        .agg(F.count("*").alias("leads"))
    )


def step_removal_effect(calls: DataFrame) -> DataFrame:
    """Share of conversions that would be lost without a step: ``step, leads, conversion_without, removal_effect``.

    Every lead walks from the start over the steps of its successful calls to
    its first conversion, or else is lost. The moves of all leads make a Markov
    chain. A step is taken out by letting every move to it end in a loss.
    ``leads`` had the step on their way. Only the counts of moves between two of
    the eight steps reach the driver, which solves the chain.
    """
    spark = calls.sparkSession
    step = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("call_reason")).cast("int")
    paths = (
        calls.where(successful_call() & F.col("lead_id").isNotNull() & F.col("call_reason").isin(*FUNNEL_STEPS)).groupBy("lead_id")
        .agg(F.sort_array(F.collect_set(F.struct("call_done_date", step.alias("step")))).alias("touches"))
        .select(F.col("touches.step").alias("path")).groupBy("path").agg(F.count("*").alias("leads"))
    )
    won, lost = len(FUNNEL_STEPS), len(FUNNEL_STEPS) + 1
    first = F.array_position("path", won).cast("int")
    until = F.when(first > 0, F.slice("path", F.lit(1), first)).otherwise(F.concat("path", F.array(F.lit(lost))))
    ways = paths.select(until.alias("path"), "leads")
    before = F.concat(F.array(F.lit(0)), "path")
    moves = ways.select("leads", F.explode(F.arrays_zip(before.alias("a"), F.col("path").alias("b"))).alias("move")).where(
        "move.b is not null and move.a != move.b").groupBy("move.a", "move.b").agg(F.sum("leads").alias("n")).collect()
    on_path = {r["step"]: r["n"] for r in ways.select("leads", F.explode(F.array_distinct("path")).alias("step")).groupBy("step").agg(F.sum("leads").alias("n")).collect()}
    counts = np.zeros((lost + 1, lost + 1))
    for a, b, n in moves:
        counts[a, b] = n

    def chance(without: int | None = None) -> float:
        """Chance of a conversion from the start; the states 0 to 7 are the start and the steps before it."""
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        if without is not None:
            share[:, without] = 0
        return float(np.linalg.solve(np.eye(won) - share[:won, :won], share[:won, won])[0])

    whole = chance()
    rows = [(name, on_path.get(k, 0), chance(k), 1 - chance(k) / whole if whole else None) for k, name in enumerate(FUNNEL_STEPS[:-1], start=1)]
    return spark.createDataFrame(rows, "step string, leads long, conversion_without double, removal_effect double")
