"""Reusable funnel operators.

Each operator reduces the call log to the grain its consumers need (one row
per lead, per (junior, lead) or per (senior, junior)) before anything is
joined. Reducing first keeps joins at lead grain, where no key is hot: one
placeholder lead may hold a large share of all calls, but after the reduction
it is one row like any other. All reductions are plain aggregates, which Spark
combines on the map side before the shuffle, so a hot key never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import (
    conversion_call,
    day_difference,
    descending_key,
    percent_2dp,
    reason_rank,
    successful_call,
)
from leadflow.functions.vocabulary import CONVERSION_REASON, INTRODUCTION_REASON, UNSUCCESSFUL

UNLISTED_FIRST = "first"
UNLISTED_LAST = "last"


def converted_leads(calls: DataFrame) -> DataFrame:
    """Distinct non-NULL ``lead_id`` with at least one conversion call.

    A conversion call has status exactly 'successful' and reason exactly
    'successful_conversion'.
    """
    return (
        calls.where(conversion_call() & F.col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
    )


def latest_call_order(calls: DataFrame, unlisted: str = UNLISTED_LAST, payload: tuple[str, ...] = ()) -> Column:
    """A struct whose ``min`` over a lead's successful calls is its latest call.

    Fields, compared in order: date missing, date descending, reason priority,
    stage missing, stage, reason missing, reason, then ``call_done_date`` and
    the ``payload`` columns. See :func:`latest_state`.
    """
    if unlisted not in (UNLISTED_FIRST, UNLISTED_LAST):
        raise ValueError("unlisted must be 'first' or 'last'")
    date_type = calls.schema["call_done_date"].dataType
    return F.struct(
        F.col("call_done_date").isNull().alias("date_missing"),
        descending_key("call_done_date", date_type).alias("date_desc"),
        reason_rank("call_reason", 0 if unlisted == UNLISTED_FIRST else 9).alias("reason_rank"),
        F.col("lead_stage").isNull().alias("stage_missing"),
        F.col("lead_stage").alias("stage"),
        F.col("call_reason").isNull().alias("reason_missing"),
        F.col("call_reason").alias("reason"),
        *[F.col(c) for c in ("call_done_date", *payload)],
    )


def latest_state(calls: DataFrame, unlisted: str = UNLISTED_LAST, payload: tuple[str, ...] = (), null_lead: bool = False) -> DataFrame:
    """The latest successful call of every lead: ``lead_id, call_done_date, lead_stage, call_reason``.

    Calls with status exactly 'successful' and a non-NULL lead are ranked by
    date descending (NULL dates last), then by reason priority (see
    ``REASON_PRIORITY``), then by stage ascending (NULL last). Reasons outside
    the eight listed ones, and NULL, rank before all of them when ``unlisted``
    is ``"first"`` and after all of them when it is ``"last"``. Remaining ties
    are broken by the reason text, so the result is deterministic.

    The pick is a ``min`` over a struct whose fields encode that order. It is an
    aggregate, so it is computed partially on every map task and only one row
    per lead and task crosses the shuffle, however many calls a lead has.
    ``payload`` names further call columns to carry along from the picked call.
    With ``null_lead`` all calls without a lead are a lead of their own.
    """
    order = latest_call_order(calls, unlisted, payload)
    picked = (
        calls.where(successful_call() & (F.lit(null_lead) | F.col("lead_id").isNotNull()))
        .groupBy("lead_id")
        .agg(F.min(order).alias("pick"))
    )
    return _unpack_pick(picked, payload)


def _unpack_pick(picked: DataFrame, payload: tuple[str, ...] = ()) -> DataFrame:
    return picked.select(
        "lead_id",
        F.col("pick.call_done_date").alias("call_done_date"),
        F.col("pick.stage").alias("lead_stage"),
        F.col("pick.reason").alias("call_reason"),
        *[F.col(f"pick.{c}").alias(c) for c in payload],
    )


def conversion_by(population: DataFrame, dims: list[str] | tuple[str, ...], converted: DataFrame) -> DataFrame:
    """Distinct and converted leads for each value of ``dims``: ``*dims, total, converted``.

    ``population`` holds rows of ``(*dims, lead_id)``; ``converted`` holds one
    row per converted ``lead_id``. NULL dimension values form ordinary groups
    here; reports that follow SQL join semantics mask them afterwards. NULL
    leads never count, but a group whose leads are all NULL is kept with a
    total of 0.
    """
    dims = list(dims)
    pairs = population.select(*dims, "lead_id").distinct()
    flags = converted.select("lead_id", F.lit(1).alias("is_converted"))
    return (
        pairs.join(flags, "lead_id", "left")
        .groupBy(*dims)
        .agg(F.count("lead_id").alias("total"), F.count("is_converted").alias("converted"))
    )


def team_lead_counts(calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct leads called and converted per (assigned senior, calling junior).

    ``snr_sm_id, jnr_sm_id, called, converted``. Calls of any status are first
    reduced to one row per (lead, calling junior), flagged when that junior
    made a conversion call to the lead; assignments are reduced to distinct
    (lead, senior). The join then matches leads only, so each (senior, junior,
    lead) triple counts once however many calls or assignment rows it has. The
    junior is the one who made the call, not the one the lead is assigned to.
    NULL seniors and juniors form groups.
    """
    by_junior = (
        calls.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id", "jnr_sm_id")
        .agg(_converts())
    )
    return team_counts_from(by_junior, assignments)


def _converts() -> Column:
    # A NULL status or reason is not a conversion: the flag is 0, never NULL,
    # so a pair whose calls all lack one still counts 0 conversions.
    return F.max(F.coalesce(conversion_call(), F.lit(False)).cast("int")).alias("converts")


def team_counts_from(by_junior: DataFrame, assignments: DataFrame) -> DataFrame:
    """:func:`team_lead_counts` from one row per (lead, calling junior) with its ``converts`` flag."""
    seniors = assignments.where(F.col("lead_id").isNotNull()).select("lead_id", "snr_sm_id").distinct()
    return (
        by_junior.select("lead_id", "jnr_sm_id", "converts")
        .join(seniors, "lead_id")
        .groupBy("snr_sm_id", "jnr_sm_id")
        .agg(F.count("*").alias("called"), F.sum("converts").cast("long").alias("converted"))
    )


def lead_aging(calls: DataFrame, start_reason: str = INTRODUCTION_REASON,
               end_reason: str = CONVERSION_REASON) -> DataFrame:
    """Days from a junior's first successful start call to its last successful end call, per lead.

    ``jnr_sm_id, lead_id, aging_days`` for every (junior, lead), both non-NULL,
    that has both calls made by the same junior, keeping positive spans only.
    One aggregate with conditional ``min`` and ``max`` replaces the self-join
    of two aggregates, so the call log is scanned once.
    """
    events = calls.where(
        successful_call()
        & F.col("jnr_sm_id").isNotNull()
        & F.col("lead_id").isNotNull()
        & F.col("call_reason").isin(start_reason, end_reason)
    )
    spans = events.groupBy("jnr_sm_id", "lead_id").agg(
        F.min(F.when(F.col("call_reason") == start_reason, F.col("call_done_date"))).alias("start_date"),
        F.max(F.when(F.col("call_reason") == end_reason, F.col("call_done_date"))).alias("end_date"),
    )
    return aging_from(spans)


def aging_from(spans: DataFrame) -> DataFrame:
    """:func:`lead_aging` from rows of (junior, lead) with their ``start_date`` and ``end_date``."""
    return (
        spans.where(F.col("jnr_sm_id").isNotNull() & F.col("lead_id").isNotNull()
                    & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("jnr_sm_id", "lead_id", day_difference("start_date", "end_date").alias("aging_days"))
        .where(F.col("aging_days") > 0)
    )


def lead_junior_calls(calls: DataFrame, with_latest: bool = False) -> DataFrame:
    """One row per (lead, calling junior) summing up their calls; the grain several reductions share.

    ``lead_id, jnr_sm_id, converts, start_date, end_date`` and, with
    ``with_latest``, ``pick`` and ``pick_first``. Calls without a lead are
    left out, or with ``with_latest`` are a lead of their own; a NULL junior is
    a row of its own. ``converts`` is 1 when the
    junior made a conversion call to the lead; ``start_date`` is the first
    successful introduction and ``end_date`` the last conversion of that
    junior; ``pick`` and ``pick_first`` are the junior's latest successful
    call to the lead in the order of :func:`latest_state`, with unlisted
    reasons last and first. Because ``min`` and ``max`` compose,
    :func:`converted_from`, :func:`latest_from`, :func:`team_counts_from` and
    :func:`aging_from` give from this one aggregate exactly what the
    operators give from the call log.
    """
    ok = successful_call()
    reason, day = F.col("call_reason"), F.col("call_done_date")
    aggs = [
        _converts(),
        F.min(F.when(ok & (reason == INTRODUCTION_REASON), day)).alias("start_date"),
        F.max(F.when(ok & (reason == CONVERSION_REASON), day)).alias("end_date"),
    ]
    if with_latest:
        aggs.append(F.min(F.when(ok, latest_call_order(calls, UNLISTED_LAST))).alias("pick"))
        aggs.append(F.min(F.when(ok, latest_call_order(calls, UNLISTED_FIRST))).alias("pick_first"))
    return calls.where(F.lit(with_latest) | F.col("lead_id").isNotNull()).groupBy("lead_id", "jnr_sm_id").agg(*aggs)


def stage_lead_flags(calls: DataFrame) -> DataFrame:
    """One row per (stage, lead) of the call log: ``lead_stage, lead_id, succeeded, failed``.

    ``succeeded`` is 1 when the lead had a successful call at the stage;
    ``failed`` counts its unsuccessful call rows there (repeats included), 0
    for the NULL lead. Calls of any status count, and NULL stages and leads
    form rows of their own, so the stage reports can count called leads from
    it as they would from the call log.
    """
    failed = (F.col("call_status") == UNSUCCESSFUL) & F.col("lead_id").isNotNull()
    return calls.groupBy("lead_stage", "lead_id").agg(
        F.max(successful_call().cast("int")).alias("succeeded"),
        F.count(F.when(failed, True)).alias("failed"),
    )


def converted_from(summary: DataFrame) -> DataFrame:
    """:func:`converted_leads` from :func:`lead_junior_calls`."""
    return summary.where((F.col("converts") == 1) & F.col("lead_id").isNotNull()).select("lead_id").distinct()


def latest_from(summary: DataFrame, unlisted: str = UNLISTED_LAST) -> DataFrame:
    """:func:`latest_state` with ``null_lead``, from :func:`lead_junior_calls` built ``with_latest``."""
    column = "pick" if unlisted == UNLISTED_LAST else "pick_first"
    picked = summary.where(F.col(column).isNotNull()).groupBy("lead_id").agg(F.min(column).alias("pick"))
    return _unpack_pick(picked)


def one_row(df: DataFrame, *aggs: Column) -> DataFrame:
    """A global aggregate: always exactly one row, even on empty input."""
    return df.agg(*aggs)


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``.

    ``scalars`` must be a global aggregate (see :func:`one_row`), so it is
    exactly one row. Each of its columns becomes a scalar subquery, which
    Spark runs once and reads like a literal: no join, no shuffle of ``df``.
    """
    out = df
    for name in scalars.columns:
        out = out.withColumn(name, scalars.select(name).scalar())
    return out


def share_of_total(parts: DataFrame, part_col: str, total: DataFrame, total_col: str,
                   out_col: str) -> DataFrame:
    """Each row's ``part_col`` as a percentage of a separately computed one-row total.

    Two decimals, rounded half away from zero; NULL when the total is 0. The
    parts need not add up to the total, so this is not a window sum.
    """
    return (
        attach_scalars(parts, total)
        .withColumn(out_col, percent_2dp(part_col, total_col))
        .drop(total_col)
    )


def dense_rank_values(df: DataFrame, value: str, rank_col: str = "rnk", descending: bool = False) -> DataFrame:
    """Dense rank of ``value`` over all rows of ``df``, equal values sharing a rank.

    The distinct values are ranked, not the rows: the window sees one row per
    distinct value (for day counts, at most the days in the data's time span)
    and the ranks are joined back. Rows with a NULL value get a NULL rank.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranks = (
        df.select(value).where(F.col(value).isNotNull()).distinct()
        .withColumn(rank_col, F.row_number().over(Window.orderBy(order)))
    )
    return df.join(ranks, value, "left")
