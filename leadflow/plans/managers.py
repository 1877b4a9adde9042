"""Reports for managers: team score, contribution, cities and top juniors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import int_div, successful_call, whole_percent
from leadflow.functions.vocabulary import EARLY_STAGES
from leadflow.operators.funnel import conversion_by, one_row, share_of_total
from leadflow.operators.shared import CallReductions, reductions
from leadflow.plans.leadership import senior_aging, team_performance


def team_score(calls: DataFrame, assignments: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per senior in both reports: team conversion percentage div team aging days.

    Both inputs are whole numbers and the quotient is truncated; NULL when the
    percentage is NULL or the aging is 0. The NULL senior never matches.
    """
    r = reductions(calls, assignments, shared)
    perf = team_performance(calls, assignments, r).select("snr_sm_id", "conversion_percent_by_snr_managers")
    aging = senior_aging(calls, assignments, r)
    return perf.join(aging, "snr_sm_id").select(
        "snr_sm_id", int_div("conversion_percent_by_snr_managers", "avg_aging_days").alias("team_score")
    )


def team_contribution(calls: DataFrame, assignments: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Each team's converted leads as a percentage of all converted leads, to two places.

    A team's leads are summed over its calling juniors, so a lead converted
    by two juniors counts twice, and leads shared by teams count in each:
    shares can sum above 100, and unassigned conversions pull them below.
    Teams without conversions are absent.
    """
    r = reductions(calls, assignments, shared)
    per_team = (
        r.team_counts
        .where(F.col("converted") >= 1)
        .groupBy("snr_sm_id")
        .agg(F.sum("converted").alias("converted"))
    )
    total = one_row(r.converted, F.count("*").alias("all_converted"))
    return share_of_total(per_team, "converted", total, "all_converted",
                          "conversion_percent_breakdown").select("snr_sm_id", "conversion_percent_breakdown")


def city_lead_distribution(leads: DataFrame, calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """For cities with a converted lead: distinct leads, converted leads and whole percentage.

    The NULL city can have conversions but never matches the city totals, so
    its total and percentage are NULL.
    """
    counts = conversion_by(leads.select("current_city", "lead_id"), ["current_city"],
                           reductions(calls, shared=shared).converted)
    total = F.when(F.col("current_city").isNotNull(), F.col("total"))
    return counts.where(F.col("converted") > 0).select(
        "current_city",
        total.alias("total_lead_cnt"),
        F.col("converted").alias("conv_cnt"),
        whole_percent("converted", total).alias("conv_percent"),
    )


def follow_up_attempts(calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per senior, successful lead/awareness/consideration calls of its juniors, summed.

    Each junior's successful calls in those stages (every row, whichever lead)
    are added once per distinct (senior, junior) pair of the assignments. It
    neither averages nor tests for conversion.
    """
    attempts = (
        calls.where(F.col("jnr_sm_id").isNotNull() & successful_call() & F.col("lead_stage").isin(*EARLY_STAGES))
        .groupBy("jnr_sm_id")
        .agg(F.count("*").alias("attempts"))
    )
    pairs = assignments.select("snr_sm_id", "jnr_sm_id").distinct()
    return (
        pairs.join(attempts, "jnr_sm_id")
        .groupBy("snr_sm_id")
        .agg(F.sum("attempts").cast("long").alias("follow_up_attempts_for_conversion"))
    )


def top_juniors(calls: DataFrame, assignments: DataFrame, ranks: int = 2,
                shared: CallReductions | None = None) -> DataFrame:
    """Per senior, the juniors in the top ``ranks`` dense ranks by converted leads.

    Ties share a rank, so a senior can have more than ``ranks`` rows. Juniors
    without a conversion are absent. The window runs over (senior, junior)
    totals, one row per junior of a team.
    """
    conv = (
        reductions(calls, assignments, shared).team_counts
        .where(F.col("converted") >= 1)
        .select("snr_sm_id", "jnr_sm_id", F.col("converted").alias("conv_call"))
    )
    w = Window.partitionBy("snr_sm_id").orderBy(F.col("conv_call").desc())
    return conv.withColumn("rnk", F.dense_rank().over(w)).where(F.col("rnk") <= ranks)
