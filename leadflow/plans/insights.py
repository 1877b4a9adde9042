"""Further funnel analyses built from the same operators.

Per-call counts count each ``call_id`` once: re-sent copies of a call event
are identical rows, so grouping by ``call_id`` together with the report's keys
removes them on the map side, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import conversion_call, day_difference, successful_call, whole_percent
from leadflow.functions.vocabulary import CONVERSION_REASON, FUNNEL_STEPS, INTRODUCTION_REASON
from leadflow.operators.funnel import (
    UNLISTED_LAST,
    conversion_by,
    converted_leads,
    latest_call_order,
    latest_state,
)
from leadflow.operators.sequence import consecutive_pairs
from leadflow.operators.versions import latest_versions

OBJECTION_STEPS = (
    ("demo", "reasons_for_not_interested_in_demo"),
    ("consider", "reasons_for_not_interested_to_consider"),
    ("convert", "reasons_for_not_interested_to_convert"),
)


def latest_successful_call(calls: DataFrame) -> DataFrame:
    """Each lead's current funnel position: ``lead_id, call_done_date, lead_stage, call_reason``."""
    return latest_state(calls, unlisted=UNLISTED_LAST)


def call_outcomes_by_reason(calls: DataFrame) -> DataFrame:
    """Per call reason: distinct calls, distinct successful calls and the whole success percentage."""
    per_call = calls.groupBy("call_reason", "call_id").agg(F.max(successful_call().cast("int")).alias("ok"))
    per_reason = per_call.groupBy("call_reason").agg(
        F.count("call_id").alias("calls"),
        F.count(F.when(F.col("ok") == 1, True)).alias("successful_calls"),
    )
    return per_reason.select("call_reason", "calls", "successful_calls",
                             whole_percent("successful_calls", "calls").alias("success_pct"))


def funnel_reach_counts(calls: DataFrame) -> DataFrame:
    """For each of the eight call steps, distinct leads with a successful call of that reason.

    Exactly eight rows, 0 where no lead reached a step. Leads need not pass
    earlier steps, so the counts need not fall.
    """
    spark = calls.sparkSession
    steps = spark.createDataFrame(
        [(n, reason) for n, reason in enumerate(FUNNEL_STEPS, start=1)], "step_no int, call_reason string"
    )
    reached = (
        calls.where(successful_call() & F.col("lead_id").isNotNull() & F.col("call_reason").isin(*FUNNEL_STEPS))
        .groupBy("call_reason")
        .agg(F.count_distinct("lead_id").alias("leads"))
    )
    return steps.join(reached, "call_reason", "left").select(
        "step_no", "call_reason", F.coalesce(F.col("leads"), F.lit(0)).alias("leads")
    )


def lead_time_to_conversion(calls: DataFrame) -> DataFrame:
    """Per lead, days from its first successful introduction to its first conversion, any junior.

    Spans of 0 or fewer days are kept as they are.
    """
    reason = F.col("call_reason")
    dates = (
        calls.where(successful_call() & F.col("lead_id").isNotNull()
                    & reason.isin(INTRODUCTION_REASON, CONVERSION_REASON))
        .groupBy("lead_id")
        .agg(
            F.min(F.when(reason == INTRODUCTION_REASON, F.col("call_done_date"))).alias("start_date"),
            F.min(F.when(reason == CONVERSION_REASON, F.col("call_done_date"))).alias("first_conversion_date"),
        )
    )
    return dates.where(F.col("start_date").isNotNull() & F.col("first_conversion_date").isNotNull()).select(
        "lead_id", "start_date", "first_conversion_date",
        day_difference("start_date", "first_conversion_date").alias("days_to_conversion"),
    )


def junior_activity_daily(calls: DataFrame) -> DataFrame:
    """Per junior and day: distinct calls, distinct successful calls and distinct leads called.

    The calls of a junior's day are put in order of lead and call, so copies
    and further calls to a lead follow the row that counts. All counts come
    from that one order, for which the calls are shuffled once.
    """
    ok = successful_call()
    in_day = Window.partitionBy("jnr_sm_id", "call_done_date").orderBy("lead_id", "call_id", F.col("ok").desc())
    rows = calls.select("jnr_sm_id", "call_done_date", "lead_id", "call_id", ok.alias("ok"))
    new_lead = ~F.col("lead_id").eqNullSafe(F.lag("lead_id").over(in_day))
    new_call = new_lead | ~F.col("call_id").eqNullSafe(F.lag("call_id").over(in_day))
    return (
        rows.withColumns({"new_lead": new_lead, "new_call": new_call})
        .groupBy("jnr_sm_id", "call_done_date")
        .agg(
            F.count(F.when(F.col("new_call"), F.col("call_id"))).alias("calls"),
            F.count(F.when(F.col("new_call") & F.col("ok"), F.col("call_id"))).alias("successful_calls"),
            F.count(F.when(F.col("new_lead"), F.col("lead_id"))).alias("leads_called"),
        )
    )


def junior_conversion_summary(calls: DataFrame) -> DataFrame:
    """Per junior: distinct leads called, leads it converted and the whole conversion percentage."""
    per_lead = (
        calls.where(F.col("jnr_sm_id").isNotNull())
        .groupBy("jnr_sm_id", "lead_id")
        .agg(F.max(conversion_call().cast("int")).alias("converts"))
    )
    per_junior = per_lead.groupBy("jnr_sm_id").agg(
        F.count("lead_id").alias("leads_called"),
        F.count(F.when(F.col("lead_id").isNotNull() & (F.col("converts") == 1), True)).alias("leads_converted"),
    )
    return per_junior.select("jnr_sm_id", "leads_called", "leads_converted",
                             whole_percent("leads_converted", "leads_called").alias("conversion_pct"))


def monthly_conversions(calls: DataFrame) -> DataFrame:
    """Leads converted per calendar month, dated by each lead's first dated conversion call."""
    first = (
        calls.where(conversion_call() & F.col("lead_id").isNotNull() & F.col("call_done_date").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("call_done_date").alias("first_conversion"))
    )
    return first.groupBy(F.trunc("first_conversion", "month").alias("month")).agg(
        F.count("*").alias("converted_leads")
    )


def cycle_senior_conversions(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Per (cycle, senior): distinct leads assigned and how many of them ever converted."""
    counts = conversion_by(assignments.select("cycle", "snr_sm_id", "lead_id"), ["cycle", "snr_sm_id"],
                           converted_leads(calls))
    return counts.select("cycle", "snr_sm_id", F.col("total").alias("leads_assigned"),
                         F.col("converted").alias("leads_converted"))


def conversion_by_source(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Per acquisition channel: distinct leads and how many of them converted."""
    counts = conversion_by(leads.select("lead_gen_source", "lead_id"), ["lead_gen_source"], converted_leads(calls))
    return counts.select("lead_gen_source", F.col("total").alias("total_leads"),
                         F.col("converted").alias("converted_leads"))


def demo_engagement_by_city(leads: DataFrame, demos: DataFrame) -> DataFrame:
    """Per city: leads that watched a demo and the mean watched percentage of their viewings.

    Viewings are first summed per lead, so the join with the city pairs is one
    row per lead; each viewing counts once per city of its lead.
    """
    pairs = leads.where(F.col("lead_id").isNotNull()).select("current_city", "lead_id").distinct()
    per_lead = demos.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.sum("watched_percentage").alias("watched_sum"), F.count("watched_percentage").alias("watched_n")
    )
    per_city = pairs.join(per_lead, "lead_id").groupBy("current_city").agg(
        F.count("*").alias("leads_with_demo"),
        F.sum("watched_sum").alias("watched_sum"),
        F.sum("watched_n").alias("watched_n"),
    )
    return per_city.select(
        "current_city", "leads_with_demo",
        F.when(F.col("watched_n") > 0, F.col("watched_sum").cast("double") / F.col("watched_n"))
        .alias("avg_watched_percentage"),
    )


def objection_counts_by_step(objections: DataFrame) -> DataFrame:
    """Frequency of each non-NULL refusal reason at each funnel step (demo, consider, convert)."""
    named = objections.select(*[F.col(column).alias(step) for step, column in OBJECTION_STEPS])
    values = named.unpivot([], [step for step, _ in OBJECTION_STEPS], "step", "reason")
    return values.where(F.col("reason").isNotNull()).groupBy("step", "reason").agg(F.count("*").alias("cnt"))


def stage_transition_counts(calls: DataFrame) -> DataFrame:
    """Counts of stage changes between consecutive successful calls of a lead.

    A lead's successful calls with a stage and a date, one per ``call_id``,
    are ordered by date then ``call_id``; each consecutive pair with different
    stages is a transition. The pairs come from :func:`consecutive_pairs`,
    which passes over copies and spreads a lead with very many calls over many tasks.
    """
    events = (
        calls.where(successful_call() & F.col("lead_id").isNotNull()
                    & F.col("lead_stage").isNotNull() & F.col("call_done_date").isNotNull())
        .select("lead_id", "call_done_date", "call_id", "lead_stage")
    )
    pairs = consecutive_pairs(events, "lead_id", ["call_done_date", "call_id"], "lead_stage")
    return (
        pairs.where(F.col("prev_value") != F.col("lead_stage"))
        .groupBy(F.col("prev_value").alias("from_stage"), F.col("lead_stage").alias("to_stage"), "lead_id")
        .agg(F.count("*").alias("n"))
        # Counted per lead first, then per transition: no distinct aggregate, so no expand of the rows.
        .groupBy("from_stage", "to_stage")
        .agg(F.sum("n").alias("transitions"), F.count("lead_id").alias("leads"))
    )


def demo_to_conversion(leads: DataFrame, demos: DataFrame, calls: DataFrame) -> DataFrame:
    """Conversion of leads who watched a demo against leads who did not (up to two rows)."""
    ids = leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    watched = demos.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn("watched", F.lit(True))
    conv = converted_leads(calls).withColumn("converts", F.lit(True))
    per_group = (
        ids.join(watched, "lead_id", "left").join(conv, "lead_id", "left")
        .groupBy(F.coalesce(F.col("watched"), F.lit(False)).alias("has_demo"))
        .agg(F.count("*").alias("leads"), F.count("converts").alias("converted"))
    )
    return per_group.select("has_demo", "leads", "converted",
                            whole_percent("converted", "leads").alias("conversion_pct"))


def assignment_history(assignments: DataFrame) -> DataFrame:
    """Each distinct assignment row as a validity interval ``valid_from``..``valid_to``.

    ``valid_to`` is the lead's next later assignment date, NULL for the
    current assignment. The window runs over a lead's distinct assignment
    dates, which the data's time span bounds, not over its rows.
    """
    rows = assignments.select("lead_id", "cycle", "snr_sm_id", "jnr_sm_id", "assigned_date").distinct()
    dates = rows.where(F.col("assigned_date").isNotNull()).select("lead_id", "assigned_date").distinct()
    following = dates.withColumn(
        "valid_to", F.lead("assigned_date").over(Window.partitionBy("lead_id").orderBy("assigned_date"))
    )
    return rows.join(following, ["lead_id", "assigned_date"], "left").select(
        "lead_id", "cycle", "snr_sm_id", "jnr_sm_id", F.col("assigned_date").alias("valid_from"), "valid_to"
    )


def senior_team_roster(assignments: DataFrame) -> DataFrame:
    """Each (senior, junior) pair of the assignments with its assignment rows and distinct leads."""
    return assignments.groupBy("snr_sm_id", "jnr_sm_id").agg(
        F.count("*").alias("assignment_rows"), F.count_distinct("lead_id").alias("leads")
    )


def lead_profile(leads: DataFrame, calls: DataFrame, demos: DataFrame, assignments: DataFrame) -> DataFrame:
    """One wide row per lead: current attributes, calls, demo views, assignment, conversion, stage.

    Attributes come from the lead's latest row, picked as for the lead
    snapshot. Only the ids of calls are made distinct, to count them; conversion
    and the latest successful call ignore copies, so they are aggregated
    straight from the log. Every side is at lead grain before the joins, which therefore all use the
    same hash partitioning on ``lead_id``.
    """
    current = latest_versions(leads, "lead_id", "updated_at").select("lead_id", "current_city", "lead_gen_source")
    order = latest_call_order(calls, UNLISTED_LAST)
    with_lead = calls.where(F.col("lead_id").isNotNull())
    call_counts = with_lead.select("lead_id", "call_id").distinct().groupBy("lead_id").agg(F.count("call_id").alias("call_count"))
    call_states = with_lead.groupBy("lead_id").agg(
        F.max(conversion_call()).alias("converted"),
        F.min(F.when(successful_call(), order)).alias("latest"),
    )
    views = demos.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.count("*").alias("demo_views"))
    assigned = assignments.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn(
        "assigned", F.lit(True)
    )
    return (
        current.join(call_counts, "lead_id", "left")
        .join(call_states, "lead_id", "left")
        .join(views, "lead_id", "left")
        .join(assigned, "lead_id", "left")
        .select(
            "lead_id", "current_city", "lead_gen_source",
            F.coalesce(F.col("call_count"), F.lit(0)).alias("call_count"),
            F.coalesce(F.col("demo_views"), F.lit(0)).alias("demo_views"),
            F.coalesce(F.col("assigned"), F.lit(False)).alias("assigned"),
            F.coalesce(F.col("converted"), F.lit(False)).alias("converted"),
            F.col("latest.stage").alias("latest_stage"),
        )
    )


def source_funnel_reach(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Per acquisition channel and funnel step, distinct leads with a successful call of that step.

    ``lead_gen_source, step_no, call_reason, leads``. A lead's channel is that
    of its current row (the latest version, picked as for the lead
    snapshot); leads absent from ``leads`` have no channel and are left out,
    and a NULL channel is a group. Only (channel, step) pairs with a lead
    appear. Calls are reduced to distinct (lead, step) pairs first, at most
    eight rows per lead however many calls it has, before the join by lead.
    """
    spark = calls.sparkSession
    steps = spark.createDataFrame(
        [(n, reason) for n, reason in enumerate(FUNNEL_STEPS, start=1)], "step_no int, call_reason string"
    )
    reached = (
        calls.where(successful_call() & F.col("lead_id").isNotNull() & F.col("call_reason").isin(*FUNNEL_STEPS))
        .select("lead_id", "call_reason")
        .distinct()
    )
    channel = latest_versions(leads, "lead_id", "updated_at").select("lead_id", "lead_gen_source")
    counts = reached.join(channel, "lead_id").groupBy("lead_gen_source", "call_reason").agg(
        F.count("*").alias("leads")
    )
    return counts.join(F.broadcast(steps), "call_reason").select("lead_gen_source", "step_no", "call_reason", "leads")


def junior_stage_success(calls: DataFrame) -> DataFrame:
    """Per junior and stage, distinct calls made, how many succeeded, and the whole success percentage.

    ``jnr_sm_id, lead_stage, calls, successful_calls, success_pct``. Calls
    without a junior are left out; a NULL stage is a group. Copies of a call
    event count once. Success means status exactly 'successful'.
    """
    per_call = (
        calls.where(F.col("jnr_sm_id").isNotNull())
        .select("jnr_sm_id", "lead_stage", "call_id", successful_call().cast("int").alias("ok"))
        .distinct()
    )
    per_stage = per_call.groupBy("jnr_sm_id", "lead_stage").agg(
        F.count("call_id").alias("calls"),
        F.count(F.when(F.col("ok") == 1, True)).alias("successful_calls"),
    )
    return per_stage.select("jnr_sm_id", "lead_stage", "calls", "successful_calls",
                            whole_percent("successful_calls", "calls").alias("success_pct"))
