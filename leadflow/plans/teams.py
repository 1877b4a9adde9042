"""How juniors and seniors work their leads: follow-through, cadence, response time, trends, lead mix.

Each analysis reduces the call log to the grain it needs, (lead, junior) or
(junior, lead, day), with aggregates combined on the map side before any join
or window, so a lead with very many calls never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import day_difference, percent_2dp, whole_percent
from leadflow.operators.funnel import conversion_by, converted_leads
from leadflow.operators.versions import latest_versions


def junior_reassignment_effect(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Conversion of leads that changed junior between assignments against leads that kept theirs.

    ``assignment_path, leads, converted, conversion_pct``, one row per path
    that occurs. Each assigned lead with at least one named junior takes one
    path: ``changed_junior`` when its assignment rows name two or more
    juniors, ``kept_junior`` when they name one junior over two or more
    cycles, and ``single_cycle`` when they name one junior in at most one
    cycle (rows without a junior, and NULL cycles, are not counted).
    ``converted`` counts those that ever converted, and ``conversion_pct`` is
    the whole percentage. Assignments are reduced to one row per lead before
    the join with the converted leads, so both sides are at lead grain.
    """
    per_lead = (
        assignments.where(F.col("lead_id").isNotNull() & F.col("jnr_sm_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count_distinct("jnr_sm_id").alias("juniors"), F.count_distinct("cycle").alias("cycles"))
    )
    path = (
        F.when(F.col("juniors") >= 2, "changed_junior")
        .when(F.col("cycles") >= 2, "kept_junior")
        .otherwise("single_cycle")
    )
    conv = converted_leads(calls).withColumn("converts", F.lit(True))
    per_path = per_lead.join(conv, "lead_id", "left").groupBy(path.alias("assignment_path")).agg(
        F.count("*").alias("leads"), F.count("converts").alias("converted")
    )
    return per_path.select("assignment_path", "leads", "converted",
                           whole_percent("converted", "leads").alias("conversion_pct"))


def assignment_follow_through(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Per senior and cycle, whether the juniors called the leads assigned to them.

    ``snr_sm_id, cycle, assignments, called_by_assigned, called_by_others_only,
    never_called``. An assignment is a distinct (junior, lead) pair of the
    senior's rows in the cycle, both non-NULL. It is ``called_by_assigned``
    when that junior ever called the lead, ``called_by_others_only`` when the
    lead was called only by other juniors (or by calls without a junior), and
    ``never_called`` otherwise; the three add up to ``assignments``. Calls of
    any status and date count. NULL seniors and cycles form groups.

    Calls are reduced to distinct (lead, junior) pairs first, so a lead with
    very many calls joins as at most one row per junior who called it.
    """
    units = (
        assignments.where(F.col("lead_id").isNotNull() & F.col("jnr_sm_id").isNotNull())
        .select("snr_sm_id", "cycle", "jnr_sm_id", "lead_id")
        .distinct()
    )
    callers = (
        calls.where(F.col("lead_id").isNotNull())
        .select("lead_id", F.col("jnr_sm_id").alias("caller"))
        .distinct()
        .withColumn("called", F.lit(True))
    )
    per_unit = units.join(callers, "lead_id", "left").groupBy("snr_sm_id", "cycle", "jnr_sm_id", "lead_id").agg(
        F.max(F.coalesce(F.col("caller") == F.col("jnr_sm_id"), F.lit(False))).alias("by_assigned"),
        F.max(F.coalesce(F.col("called"), F.lit(False))).alias("called"),
    )
    return per_unit.groupBy("snr_sm_id", "cycle").agg(
        F.count("*").alias("assignments"),
        F.count(F.when(F.col("by_assigned"), True)).alias("called_by_assigned"),
        F.count(F.when(F.col("called") & ~F.col("by_assigned"), True)).alias("called_by_others_only"),
        F.count(F.when(~F.col("called"), True)).alias("never_called"),
    )


def call_cadence_by_junior(calls: DataFrame) -> DataFrame:
    """Per junior, how long its leads wait between one call and the next.

    ``jnr_sm_id, leads_followed, gaps, median_gap_days, avg_gap_days,
    max_gap_days``. For every (junior, lead), the distinct days on which the
    junior called the lead (any status) are put in order; each step from one
    call day to the next is a gap in calendar days. ``leads_followed`` counts
    the leads the junior called on two or more days. Calls without a junior,
    lead or date are left out; juniors with no gap are absent.

    Calls are reduced to distinct (junior, lead, day) rows on the map side,
    so the window over a (junior, lead) holds at most one row per day of the
    data's time span, however many calls the lead has.
    """
    days = (
        calls.where(F.col("jnr_sm_id").isNotNull() & F.col("lead_id").isNotNull()
                    & F.col("call_done_date").isNotNull())
        .select("jnr_sm_id", "lead_id", "call_done_date")
        .distinct()
    )
    in_order = Window.partitionBy("jnr_sm_id", "lead_id").orderBy("call_done_date")
    gaps = (
        days.withColumn("previous_day", F.lag("call_done_date").over(in_order))
        .withColumn("nth_day", F.row_number().over(in_order))
        .where(F.col("previous_day").isNotNull())
        .select("jnr_sm_id", "nth_day", day_difference("previous_day", "call_done_date").alias("gap"))
    )
    # Each followed lead has exactly one gap that ends on its second call day.
    return gaps.groupBy("jnr_sm_id").agg(
        F.count(F.when(F.col("nth_day") == 2, True)).alias("leads_followed"),
        F.count("*").alias("gaps"),
        F.median("gap").cast("double").alias("median_gap_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def junior_response_time(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Per assigned junior, how many days pass from an assignment to the junior's first call.

    ``jnr_sm_id, assignments, answered, median_days, avg_days``. An
    assignment is a distinct (lead, junior, assigned date) of the assignment
    rows, all three non-NULL. It is answered when the junior called the lead
    (any status) on or after the assigned day; its response time is the days
    from the assigned day to the first such call. ``median_days``
    (interpolated) and ``avg_days`` are over answered assignments, NULL when
    there is none. Calls by other juniors do not answer an assignment.

    Calls are reduced to distinct (lead, junior, day) rows on the map side
    before the join with the assignments on (lead, junior), so a lead with
    very many calls joins as at most one row per junior and day.
    """
    units = (
        assignments.where(F.col("lead_id").isNotNull() & F.col("jnr_sm_id").isNotNull()
                          & F.col("assigned_date").isNotNull())
        .select("lead_id", "jnr_sm_id", "assigned_date")
        .distinct()
    )
    call_days = (
        calls.where(F.col("lead_id").isNotNull() & F.col("jnr_sm_id").isNotNull()
                    & F.col("call_done_date").isNotNull())
        .select("lead_id", "jnr_sm_id", "call_done_date")
        .distinct()
    )
    first_call = (
        units.join(call_days, ["lead_id", "jnr_sm_id"], "left")
        .groupBy("lead_id", "jnr_sm_id", "assigned_date")
        .agg(F.min(F.when(F.col("call_done_date") >= F.col("assigned_date"), F.col("call_done_date")))
             .alias("first_call"))
    )
    days = day_difference("assigned_date", "first_call")
    return first_call.groupBy("jnr_sm_id").agg(
        F.count("*").alias("assignments"),
        F.count("first_call").alias("answered"),
        F.median(days).cast("double").alias("median_days"),
        F.avg(days).alias("avg_days"),
    )


def senior_cycle_trend(assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Per senior and cycle, the conversion percentage and its change since the senior's previous cycle.

    ``snr_sm_id, cycle, leads_assigned, leads_converted, conversion_pct,
    previous_cycle, change_pct``. Leads are the distinct leads assigned under
    the senior in the cycle, converted if they ever converted (as in
    :func:`~leadflow.plans.insights.cycle_senior_conversions`); ``conversion_pct`` is whole. The
    previous cycle is the senior's latest earlier cycle with assignments, and
    ``change_pct`` is the difference of the two whole percentages, NULL for a
    senior's first cycle. Rows with a NULL cycle are left out; the NULL senior
    is a group. The window runs over one row per (senior, cycle).
    """
    counts = conversion_by(
        assignments.where(F.col("cycle").isNotNull()).select("cycle", "snr_sm_id", "lead_id"),
        ["snr_sm_id", "cycle"], converted_leads(calls),
    )
    per_cycle = counts.select(
        "snr_sm_id", "cycle", F.col("total").alias("leads_assigned"), F.col("converted").alias("leads_converted"),
        whole_percent("converted", "total").alias("conversion_pct"),
    )
    by_senior = Window.partitionBy("snr_sm_id").orderBy("cycle")
    return per_cycle.select(
        "*",
        F.lag("cycle").over(by_senior).alias("previous_cycle"),
        (F.col("conversion_pct") - F.lag("conversion_pct").over(by_senior)).alias("change_pct"),
    )


def source_cycle_mix(assignments: DataFrame, leads: DataFrame) -> DataFrame:
    """Per assignment cycle, how the assigned leads split over acquisition channels.

    ``cycle, lead_gen_source, leads, share_pct``. Leads are the distinct
    leads assigned in the cycle; a lead's channel is that of its current row
    (the latest version, as in the lead snapshot), NULL when the lead has no
    row or no channel. ``share_pct`` is the percentage of the cycle's assigned
    leads, rounded half away from zero to two places. The NULL cycle is a
    group. The cycle total is a window over one row per (cycle, channel).
    """
    assigned = assignments.where(F.col("lead_id").isNotNull()).select("cycle", "lead_id").distinct()
    channel = latest_versions(leads, "lead_id", "updated_at").select("lead_id", "lead_gen_source")
    per_channel = assigned.join(channel, "lead_id", "left").groupBy("cycle", "lead_gen_source").agg(
        F.count("*").alias("leads")
    )
    cycle_total = F.sum("leads").over(Window.partitionBy("cycle"))
    return per_channel.select("cycle", "lead_gen_source", "leads",
                              percent_2dp(F.col("leads"), cycle_total).alias("share_pct"))


def junior_load_balance(assignments: DataFrame) -> DataFrame:
    """Per assignment cycle, how evenly the assigned leads spread over juniors.

    ``cycle, juniors, largest_load, median_load, smallest_load``. A junior's
    load is the number of distinct leads assigned to it in the cycle;
    ``median_load`` is interpolated. Rows without a junior or lead are left
    out; the NULL cycle is a group. Loads are counted per (cycle, junior) in
    one aggregate, combined on the map side, before the per-cycle figures.
    """
    loads = (
        assignments.where(F.col("jnr_sm_id").isNotNull() & F.col("lead_id").isNotNull())
        .select("cycle", "jnr_sm_id", "lead_id")
        .distinct()
        .groupBy("cycle", "jnr_sm_id")
        .agg(F.count("*").alias("load"))
    )
    return loads.groupBy("cycle").agg(
        F.count("*").alias("juniors"),
        F.max("load").alias("largest_load"),
        F.median("load").cast("double").alias("median_load"),
        F.min("load").alias("smallest_load"),
    )
