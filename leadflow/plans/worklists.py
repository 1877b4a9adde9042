"""Work lists: which open leads each junior holds, who takes the waiting ones, and who earned a conversion.

An *open* lead has no conversion call. A junior *holds* a lead if an
assignment of the lead's latest assignment date names the junior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import conversion_call, int_div, successful_call
from leadflow.operators.funnel import attach_scalars, converted_leads, latest_call_order, one_row
from leadflow.operators.parts import spread

#: Groups in which waiting leads are numbered side by side.
NUMBERING_GROUPS = 4096


def lead_holders(assignments: DataFrame) -> DataFrame:
    """Distinct ``lead_id, jnr_sm_id``: the juniors named on each lead's latest assignment date."""
    named = assignments.where(F.col("lead_id").isNotNull()).select("lead_id", "jnr_sm_id", "assigned_date").distinct()
    latest = Window.partitionBy("lead_id").orderBy(F.col("assigned_date").desc_nulls_last())
    return named.withColumn("age_rank", F.rank().over(latest)).where("age_rank = 1").select("lead_id", "jnr_sm_id")


def junior_call_list(assignments: DataFrame, calls: DataFrame, objections: DataFrame) -> DataFrame:
    """Each junior's open leads in the order to call them: ``jnr_sm_id, position, lead_id, last_call_date, latest_stage, refused``.

    Leads that refused come last; before that, leads never called, then those
    left alone longest. The last call may be anyone's and of any status; the
    stage is that of the latest successful call.
    """
    # Only what decides on the latest stage is shuffled, as plain columns: a struct would make longer rows.
    latest, won = latest_call_order(calls), successful_call()
    decisive = ["date_missing", "date_desc", "reason_rank", "stage_missing", "stage"]
    made = calls.where(F.col("lead_id").isNotNull()).select(
        "lead_id", "call_done_date", conversion_call().alias("converted"), *[F.when(won, latest[c]).alias(c) for c in decisive])
    called = spread(made, calls, "lead_id", "call_done_date", in_order=True).groupBy("lead_id").agg(
        F.max("converted").alias("converted"), F.max("call_done_date").alias("last_call_date"),
        F.min(F.when(F.col("date_missing").isNotNull(), F.struct(*decisive))).alias("pick"))
    refusals = objections.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn("has_refused", F.lit(True))
    refused = F.coalesce("has_refused", F.lit(False))
    order = Window.partitionBy("jnr_sm_id").orderBy("refused", F.col("last_call_date").asc_nulls_first(), "lead_id")
    return (
        lead_holders(assignments)
        .join(called, "lead_id", "left")
        .where(~F.coalesce("converted", F.lit(False)))
        .join(refusals, "lead_id", "left")
        .select("jnr_sm_id", "lead_id", "last_call_date", F.col("pick.stage").alias("latest_stage"), refused.alias("refused"))
        .select("jnr_sm_id", F.row_number().over(order).alias("position"), "lead_id", "last_call_date", "latest_stage", "refused")
    )


def assign_waiting_leads(leads: DataFrame, assignments: DataFrame, calls: DataFrame) -> DataFrame:
    """Give every open lead that was never assigned to a junior: ``lead_id, jnr_sm_id, snr_sm_id``.

    The juniors with the fewest open leads are filled up to a common level, so
    no junior who gets a lead ends more than one above any other. The senior is
    one whom an assignment pairs with the junior.

    Levels and quotas are worked out on one row per junior. Leads and places
    are numbered and joined by number, so no task sees all leads.
    """
    converted = converted_leads(calls)
    waiting = (
        leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
        .join(assignments.select("lead_id"), "lead_id", "left_anti")
        .join(converted, "lead_id", "left_anti")
    )
    held = lead_holders(assignments).join(converted, "lead_id", "left_anti").groupBy("jnr_sm_id").agg(F.count("*").alias("held"))
    juniors = (
        assignments.where(F.col("jnr_sm_id").isNotNull()).groupBy("jnr_sm_id").agg(F.min("snr_sm_id").alias("snr_sm_id"))
        .join(held, "jnr_sm_id", "left")
        .select("jnr_sm_id", "snr_sm_id", F.coalesce("held", F.lit(0)).alias("load"))
    )

    # The juniors below the common level: the most for whom reaching the load of the last one takes fewer leads than wait.
    up_to = Window.orderBy("load")
    loads = juniors.groupBy("load").agg(F.count("*").alias("n")).select(
        "load", F.sum("n").over(up_to).alias("takers"), F.sum(F.col("n") * F.col("load")).over(up_to).alias("held"))
    loads = attach_scalars(loads, one_row(waiting, F.count("*").alias("waiting")))
    filled = one_row(
        loads.where(F.col("load") * F.col("takers") - F.col("held") < F.col("waiting")),
        F.max("load").alias("top"), F.max("takers").alias("takers"), F.max(F.col("held") + F.col("waiting")).alias("total"))
    by_load = Window.orderBy("load", "jnr_sm_id")
    level = int_div("total", "takers")
    quotas = attach_scalars(juniors, filled).where(F.col("load") <= F.col("top")).withColumn(
        "quota", level - F.col("load") + (F.row_number().over(by_load) <= F.col("total") % F.col("takers")).cast("long"))
    places = quotas.withColumn("end", F.sum("quota").over(by_load)).where("quota > 0").select(
        "jnr_sm_id", "snr_sm_id", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("number"))

    grouped = waiting.withColumn("part", F.pmod(F.xxhash64("lead_id"), F.lit(NUMBERING_GROUPS)))
    sizes = grouped.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("lead_id"))
    numbered = grouped.withColumn("place", in_part).join(before, "part").select(
        "lead_id", (F.col("before") + F.col("place")).alias("number"))
    return numbered.join(places, "number").select("lead_id", "jnr_sm_id", "snr_sm_id")


def conversion_credit(calls: DataFrame) -> DataFrame:
    """Share each conversion among the juniors whose calls led to it: ``jnr_sm_id, credit, leads``.

    A converted lead's credit of 1 is split evenly over its successful calls up
    to the day of its first conversion. Calls without a junior are a group.
    """
    won = calls.where(successful_call() & F.col("lead_id").isNotNull())
    first = won.where(conversion_call()).groupBy("lead_id").agg(F.min("call_done_date").alias("converted_on"))
    daily = won.select("call_id", "lead_id", "jnr_sm_id", "call_done_date").distinct().groupBy(
        "lead_id", "jnr_sm_id", "call_done_date").agg(F.count("*").alias("n"))
    parts = (
        daily.join(first, "lead_id").where(F.col("call_done_date") <= F.col("converted_on"))
        .groupBy("lead_id", "jnr_sm_id").agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lead_id"))
    return parts.withColumn("share", share).groupBy("jnr_sm_id").agg(F.sum("share").alias("credit"), F.count("*").alias("leads"))
