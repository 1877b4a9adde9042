"""Reports for the business team: where leads come from, how far they get.

Each function takes the tables it reads and returns a lazy DataFrame with the
columns, in order, that the report promises. String matches are exact and
NULL forms its own group unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import truncated_mean, whole_percent
from leadflow.functions.vocabulary import CONVERSION_REASON
from leadflow.operators.funnel import (
    attach_scalars,
    conversion_by,
    one_row,
)
from leadflow.operators.shared import CallReductions, reductions

OBJECTION_COLUMNS = (
    "reasons_for_not_interested_in_demo",
    "reasons_for_not_interested_to_consider",
    "reasons_for_not_interested_to_convert",
)


def call_reasons(calls: DataFrame) -> DataFrame:
    """Every distinct call reason in the log, of calls of any status; NULL is one row."""
    return calls.select("call_reason").distinct()


def conversion_count(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """One row: the number of leads with at least one conversion call (0 on empty input)."""
    return one_row(reductions(calls, shared=shared).converted, F.count("*").alias("conversion_count"))


def current_conversions(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Leads whose latest successful call is a conversion, by that call's stage.

    Reasons outside the eight listed ones rank first on a date tie, so a lead
    whose conversion shares its date with such a call is not counted. The
    filter on the reason comes after the pick, not before it. A stage that only
    calls without a lead are at has a row with 0.
    """
    latest = reductions(calls, shared=shared).latest_first
    return (
        latest.where(F.col("call_reason") == CONVERSION_REASON)
        .groupBy("lead_stage")
        .agg(F.count("lead_id").alias("lead_count"))
    )


def stage_success_rate(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per stage, 100 x leads with a successful call there div leads called there.

    It counts leads, not calls. Computed in two aggregation levels, (stage,
    lead) then stage, instead of two distinct counts, which Spark would plan
    as an expand of every row.
    """
    per_lead = reductions(calls, shared=shared).stage_leads
    per_stage = per_lead.groupBy("lead_stage").agg(
        F.count("lead_id").alias("called"),
        F.count(F.when(F.col("lead_id").isNotNull() & (F.col("succeeded") == 1), True)).alias("succeeded"),
    )
    return per_stage.select("lead_stage", whole_percent("succeeded", "called").alias("success_rate"))


def demo_coverage(leads: DataFrame, demos: DataFrame) -> DataFrame:
    """One row: lead rows absent from and present in the demo log.

    Lead rows with a NULL id never count; repeated lead rows each count. As
    with SQL ``NOT IN``, a single NULL ``lead_id`` in ``demos`` makes the
    count of leads without a demo 0. The lead side is reduced to one row per
    id with its row count, so the join is one-to-one at lead grain.
    """
    lead_rows = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.count("*").alias("rows"))
    # One distinct pass over the demo ids (NULL included) feeds both the match and the NULL check.
    demo_keys = demos.select("lead_id").distinct()
    demo_ids = demo_keys.where(F.col("lead_id").isNotNull()).withColumn("has_demo", F.lit(1))
    counts = one_row(
        lead_rows.join(demo_ids, "lead_id", "left"),
        F.coalesce(F.sum(F.when(F.col("has_demo").isNull(), F.col("rows"))), F.lit(0)).alias("without"),
        F.coalesce(F.sum(F.when(F.col("has_demo").isNotNull(), F.col("rows"))), F.lit(0)).alias("with"),
    )
    null_ids = one_row(demo_keys, F.max(F.col("lead_id").isNull().cast("int")).alias("null_ids"))
    return attach_scalars(counts, null_ids).select(
        F.when(F.col("null_ids") == 1, F.lit(0)).otherwise(F.col("without")).cast("long").alias("leads_without_demo"),
        F.col("with").cast("long").alias("leads_with_demo"),
    )


def stage_drop_off_rate(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Per stage, 100 x unsuccessful calls div distinct leads called; highest first.

    Failures are call rows (repeats included) with a non-NULL lead, so the
    rate can exceed 100. NULL or other-spelled statuses are neither success
    nor failure.
    """
    per_lead = reductions(calls, shared=shared).stage_leads
    per_stage = per_lead.groupBy("lead_stage").agg(
        F.count("lead_id").alias("leads"), F.sum("failed").alias("failed")
    )
    return (
        per_stage.select("lead_stage", whole_percent("failed", "leads").alias("drop_off_rate"))
        .orderBy(F.col("drop_off_rate").desc_nulls_last())
    )


def demo_watch_by_language(demos: DataFrame) -> DataFrame:
    """Mean watched percentage per language, truncated to an integer for integer input."""
    dtype = demos.schema["watched_percentage"].dataType
    return demos.groupBy("language").agg(
        truncated_mean("watched_percentage", dtype).alias("avg_demo_watched_percentage")
    )


def lead_volume_by_source(leads: DataFrame) -> DataFrame:
    """Distinct leads per acquisition channel, highest first."""
    return (
        leads.groupBy("lead_gen_source")
        .agg(F.count_distinct("lead_id").alias("lead_count"))
        .select("lead_count", "lead_gen_source")
        .orderBy(F.col("lead_count").desc())
    )


def city_conversion_rate(leads: DataFrame, calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """For every city, 100 x converted leads div distinct leads; highest first.

    A city with leads but no conversion gets 0. The NULL city never matches a
    conversion, so it gets 0 as well. A city whose rows all lack a lead id has
    no leads and gets NULL. A lead with rows in two cities counts in both.
    """
    counts = conversion_by(leads.select("current_city", "lead_id"), ["current_city"],
                           reductions(calls, shared=shared).converted)
    matched = F.when(F.col("current_city").isNotNull(), F.col("converted")).otherwise(F.lit(0))
    return (
        counts.select("current_city", whole_percent(matched, "total").alias("conversion_rate_in_percentage"))
        .orderBy(F.col("conversion_rate_in_percentage").desc_nulls_last())
    )


def objection_counts(objections: DataFrame) -> DataFrame:
    """How often each refusal reason occurs across the three reason columns; NULL is a group.

    ``unpivot`` reads the table once and keeps NULL values, so ``cnt`` sums to
    three times the row count.
    """
    values = objections.select(*OBJECTION_COLUMNS).unpivot(
        [], list(OBJECTION_COLUMNS), "step_column", "common_reasons"
    )
    return values.groupBy("common_reasons").agg(F.count("*").alias("cnt")).select("cnt", "common_reasons")


def funnel_stage_counts(calls: DataFrame, shared: CallReductions | None = None) -> DataFrame:
    """Leads by the stage of their latest successful call; unreached leads are absent.

    Reasons outside the eight listed ones rank last on a date tie. A stage that
    only calls without a lead are at has a row with 0.
    """
    return (
        reductions(calls, shared=shared).latest
        .groupBy("lead_stage")
        .agg(F.count("lead_id").alias("lead_count"))
    )
