"""Tables for others to build on: tidy copies of the funnel tables, and a wide table of calls."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from leadflow.operators.parts import spread
from leadflow.sources.storage import write_new_version
from leadflow.sources.tables import FunnelTables

#: The characters with the Unicode property White_Space, as a pattern.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
#: Columns of ids, which keep their case.
CASED_COLUMNS = ("jnr_sm_id", "snr_sm_id")


def tidy_text(value: Column, keep_case: bool = False) -> Column:
    """A text in lower case and Unicode NFC, without outer white space and with inner runs made one space; NULL if nothing is left.

    Only texts with characters outside ASCII go through Python, which alone
    knows Unicode normalization; the function is defined here so that it
    travels to the workers whole.
    """
    @pandas_udf(StringType())
    def compose(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda t: t if t is None else unicodedata.normalize("NFC", t if keep_case else t.lower()))

    plain = value if keep_case else F.lower(value)
    cased = F.coalesce(compose(F.when(value.rlike(r"[^\x00-\x7F]"), value)), plain)
    return F.nullif(F.trim(F.regexp_replace(cased, WHITE_SPACE, " ")), F.lit(""))


def tidy_tables(tables: FunnelTables, out_dir: str) -> DataFrame:
    """Write tidy copies of the tables and report ``table_name, column_name, changed_rows, values_before, values_after``.

    Every row is kept, with its text columns tidied (see :func:`tidy_text`) and
    the others unchanged. Each table is written as a new version under
    ``out_dir/<table>``; earlier versions stay. The report has one row per text
    column and is worked out on the distinct spellings of each column.
    """
    reports = []
    for name, rows in tables.items():
        texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]
        write_new_version(rows.select([
            tidy_text(F.col(c), c in CASED_COLUMNS).alias(c) if c in texts else F.col(c) for c in rows.columns
        ]), f"{out_dir}/{name}")
        if not texts:
            continue
        spellings = rows.select(texts).unpivot([], texts, "column_name", "old").where("old is not null").groupBy(
            "column_name", "old").agg(F.count("*").alias("n"))
        new = F.when(F.col("column_name").isin(*CASED_COLUMNS), tidy_text(F.col("old"), True)).otherwise(tidy_text(F.col("old")))
        counts = spellings.withColumn("new", new).groupBy("column_name").agg(
            F.sum(F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("n")).otherwise(0)).alias("changed_rows"),
            F.count("*").alias("values_before"), F.count_distinct("new").alias("values_after"))
        every = rows.sparkSession.createDataFrame([(name, c) for c in texts], "table_name string, column_name string")
        zero = F.lit(0).cast("long")
        reports.append(F.broadcast(every).join(counts, "column_name", "left").select(
            "table_name", "column_name",
            *[F.coalesce(c, zero).alias(c) for c in ("changed_rows", "values_before", "values_after")]))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def least_row(columns: tuple[str, ...], *before: Column) -> Column:
    """A struct whose ``min`` is the smallest row by ``before``, then by ``columns`` in order with NULL last."""
    return F.struct(*[c.alias(f"before{i}") for i, c in enumerate(before)],
                    *[x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def _as_of(days: DataFrame, rows: DataFrame, day: Column, columns: tuple[str, ...], *before: Column) -> DataFrame:
    """Add to every (lead, day) the columns of the lead's latest row on or before that day, NULL if there is none."""
    states = rows.where(F.col("lead_id").isNotNull() & day.isNotNull()).groupBy("lead_id", day.alias("since")).agg(
        F.min(least_row(columns, *before)).alias("state"))
    until = F.lead("since").over(Window.partitionBy("lead_id").orderBy("since"))
    spans = states.withColumn("until", until).withColumnRenamed("lead_id", "state_lead")
    valid = (F.col("lead_id") == F.col("state_lead")) & (F.col("call_done_date") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("call_done_date") < F.col("until")))
    return days.join(spans, valid, "left").select(*days.columns, *[F.col(f"state.{c}").alias(c) for c in columns])


def call_facts(calls: DataFrame, leads: DataFrame, assignments: DataFrame) -> DataFrame:
    """One wide row per call, with its lead's assignment and attributes as they stood on the day of the call.

    Re-sent copies of a call are dropped. Later assignments and lead versions
    never change a call's row; calls before a lead's first version or
    assignment, and calls without a known lead, have NULLs there.

    The lead's state is looked up once per (lead, day), and calls join by both,
    so a lead with very many calls spreads over its days.
    """
    columns = ("call_id", "lead_id", "jnr_sm_id", "lead_stage", "call_status", "call_reason", "call_done_date")
    facts = spread(calls.select(*columns), calls, "lead_id", "call_done_date").distinct()
    days = calls.where(F.col("lead_id").isNotNull()).select("lead_id", "call_done_date").distinct()
    given = assignments.withColumnRenamed("jnr_sm_id", "assigned_jnr_sm_id")
    known = _as_of(days, given, F.col("assigned_date"), ("cycle", "snr_sm_id", "assigned_jnr_sm_id"))
    known = _as_of(known, leads, utc_day(F.col("updated_at")), ("age", "current_city", "lead_gen_source"), -F.unix_micros("updated_at"))
    return facts.join(known, ["lead_id", "call_done_date"], "left").select(
        *facts.columns, "cycle", "snr_sm_id", "assigned_jnr_sm_id", "age", "current_city", "lead_gen_source")
