"""Reports for business leads: team conversion, cycles, ages and aging.

The team reports pair calls with assignments through the lead. The senior is
the one the lead is assigned to; the junior is the one who made the call,
which need not be the junior the lead is assigned to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import int_div, truncated_mean, whole_percent
from leadflow.functions.vocabulary import CONVERSION_REASON
from leadflow.operators.funnel import conversion_by, dense_rank_values, one_row, share_of_total
from leadflow.operators.shared import CallReductions, reductions


def team_performance(calls: DataFrame, assignments: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per senior: leads called and converted by the juniors calling its leads, and the percentage.

    ``snr_sm_id, total_calls_made_by_juniors, final_converted_calls,
    conversion_percent_by_snr_managers``. Every (senior, junior) row of
    :func:`team_lead_counts` adds the leads that junior called for the senior,
    once, and all leads the junior converted, whichever team they belong to.
    A junior who converts leads of two teams therefore brings both teams'
    conversions to each. Despite the names, these count leads. The percentage
    is whole and truncated, and can exceed 100; NULL when nothing converts.

    A junior's conversions are a window sum over its (senior, junior) rows,
    one per team it called for, so no row is multiplied and the call log is
    reduced once. The NULL junior brings no conversions.
    """
    counts = reductions(calls, assignments, shared).team_counts
    junior_converted = F.sum(F.when(F.col("converted") >= 1, F.col("converted"))).over(Window.partitionBy("jnr_sm_id"))
    per_senior = (
        counts.withColumn("junior_converted", junior_converted)
        .groupBy("snr_sm_id")
        .agg(
            F.sum("called").cast("long").alias("total_calls_made_by_juniors"),
            F.sum(F.when(F.col("jnr_sm_id").isNotNull(), F.col("junior_converted"))).cast("long").alias("final_converted_calls"),
        )
    )
    return per_senior.select(
        "snr_sm_id",
        "total_calls_made_by_juniors",
        "final_converted_calls",
        whole_percent("final_converted_calls", "total_calls_made_by_juniors")
        .alias("conversion_percent_by_snr_managers"),
    )


def cycle_conversions(assignments: DataFrame, calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per cycle, distinct leads assigned and how many of them ever converted.

    A lead counts in every cycle it was assigned in, whatever the date of its
    conversion. ``lead_converted`` is NULL instead of 0, and always NULL for
    the NULL cycle, which never matches.
    """
    counts = conversion_by(assignments.select("cycle", "lead_id"), ["cycle"],
                           reductions(calls, shared=shared).converted)
    return counts.select(
        "cycle",
        F.col("total").alias("lead_assigned"),
        F.when(F.col("cycle").isNotNull() & (F.col("converted") > 0), F.col("converted")).alias("lead_converted"),
    )


def currently_converted_count(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """One row: leads whose latest successful call (unlisted reasons last) is a conversion."""
    latest = reductions(calls, shared=shared).latest
    return one_row(latest.where(F.col("call_reason") == CONVERSION_REASON), F.count("*").alias("current"))


def age_conversion_share(leads: DataFrame, calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per exact age, converted leads as a percentage of all currently converted leads.

    The numerator counts leads that ever converted; the denominator counts
    those whose latest successful call is a conversion, so shares can sum to
    more than 100. Two decimals, half away from zero; NULL when nobody is
    currently converted. Ages without a converted lead are absent.
    """
    r = reductions(calls, shared=shared)
    pairs = leads.where(F.col("lead_id").isNotNull()).select("age", "lead_id").distinct()
    parts = (
        pairs.join(r.converted, "lead_id", "left_semi")
        .groupBy("age")
        .agg(F.count("*").alias("converted"))
    )
    return share_of_total(parts, "converted", currently_converted_count(calls, r), "current",
                          "conversion_percentage").select("age", "conversion_percentage")


def junior_mean_aging(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per junior with a positive aging, its mean aging over its leads, truncated: ``jnr_sm_id, avg_aging_days``."""
    aging = reductions(calls, shared=shared).aging
    return aging.groupBy("jnr_sm_id").agg(
        truncated_mean("aging_days", aging.schema["aging_days"].dataType).alias("avg_aging_days")
    )


def senior_aging(calls: DataFrame, assignments: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per senior, the mean of its juniors' mean aging, weighted by assignment rows.

    Each assignment row (senior, junior) whose junior has a mean counts once,
    repeated rows included and whatever its lead. Both means are truncated.
    Seniors without such a row are absent; the NULL senior is a group.
    """
    weights = assignments.groupBy("snr_sm_id", "jnr_sm_id").agg(F.count("*").alias("rows"))
    joined = weights.join(junior_mean_aging(calls, shared), "jnr_sm_id")
    return joined.groupBy("snr_sm_id").agg(
        int_div(F.sum(F.col("rows") * F.col("avg_aging_days")), F.sum("rows")).alias("avg_aging_days")
    )


def junior_aging_rank(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per junior, its truncated mean aging and its dense rank, 1 for the fastest."""
    return dense_rank_values(junior_mean_aging(calls, shared), "avg_aging_days").select(
        "jnr_sm_id", "avg_aging_days", "rnk"
    )


def best_juniors(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Every junior at rank 1 of :func:`junior_aging_rank`."""
    return junior_aging_rank(calls, shared).where(F.col("rnk") == 1).select("jnr_sm_id")
