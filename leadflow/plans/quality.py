"""Load checks, data-quality profiles and validation outputs for the funnel tables."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from leadflow.sources.tables import FunnelTables

#: Parts that the calls of one lead are dealt over when looking for orphans.
ORPHAN_PARTS = 32


def table_row_counts(tables: FunnelTables) -> DataFrame:
    """One row per loaded table: ``table_name, row_count``, repeated and NULL rows included."""
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def column_null_counts(tables: FunnelTables) -> DataFrame:
    """For every column of every loaded table: ``table_name, column_name, null_count, row_count``.

    One aggregate per table counts the rows and the NULLs of each column in a
    single scan. Empty strings are values, not NULLs.
    """
    parts = []
    for name, df in tables.items():
        names = df.columns
        counted = df.agg(
            F.count("*").alias("_rows"),
            *[F.count(F.when(F.col(f"`{c}`").isNull(), True)).alias(f"_n{i}") for i, c in enumerate(names)],
        )
        stacked = counted.select(
            "_rows",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                for i, c in enumerate(names)
            ])).alias("_c"),
        )
        parts.append(stacked.select(
            F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
            F.col("_c.null_count").alias("null_count"), F.col("_rows").alias("row_count"),
        ))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def orphan_calls(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Calls whose non-NULL lead is absent from the lead table: ``call_id, lead_id, call_done_date``.

    The orphan lead ids are found at lead grain first. A placeholder lead can
    hold a large share of the log, so the calls of every lead are dealt over
    ``ORPHAN_PARTS`` parts by their call id, and each orphan id goes to all of
    its parts.
    """
    known = leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    called = calls.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    orphans = called.join(known, "lead_id", "left_anti").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(ORPHAN_PARTS - 1))))
    return (
        calls.where(F.col("lead_id").isNotNull())
        .select("call_id", "lead_id", "call_done_date", F.pmod(F.hash("call_id"), F.lit(ORPHAN_PARTS)).alias("part"))
        .join(orphans, ["lead_id", "part"], "left_semi")
        .select("call_id", "lead_id", "call_done_date")
        .distinct()
    )


def duplicate_call_events(calls: DataFrame) -> DataFrame:
    """Call ids delivered more than once, with the number of copies that arrived."""
    return calls.groupBy("call_id").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def leads_without_calls(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct leads that were never called, whatever the status."""
    ids = leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    called = calls.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return ids.join(called, "lead_id", "left_anti")


def juniors_in_two_teams(assignments: DataFrame) -> DataFrame:
    """Juniors assigned under two or more distinct seniors: ``jnr_sm_id, senior_count``."""
    return (
        assignments.where(F.col("jnr_sm_id").isNotNull())
        .groupBy("jnr_sm_id")
        .agg(F.count_distinct("snr_sm_id").alias("senior_count"))
        .where(F.col("senior_count") >= 2)
    )


def reassigned_leads(assignments: DataFrame) -> DataFrame:
    """Leads assigned in two or more cycles, with their distinct cycles and juniors."""
    return (
        assignments.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.count_distinct("cycle").alias("cycle_count"), F.count_distinct("jnr_sm_id").alias("junior_count"))
        .where(F.col("cycle_count") >= 2)
    )


def city_name_variants(leads: DataFrame) -> DataFrame:
    """Each raw city spelling with its normalized key and number of lead rows.

    The key is the Unicode NFC form with outer white space removed, inner runs
    made one space, in lower case. Spark has no built-in Unicode normalization,
    so the key is computed by a vectorized Python function, applied after the
    rows are grouped by spelling: it sees each distinct spelling once, not each
    row. The function is defined here so that it travels to the workers whole;
    they need not have this package.
    """
    @pandas_udf(StringType())
    def city_key(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).split()).lower())

    spellings = leads.where(F.col("current_city").isNotNull()).groupBy("current_city").agg(
        F.count("*").alias("lead_rows")
    )
    return spellings.select("current_city", city_key("current_city").alias("city_key"), "lead_rows")
