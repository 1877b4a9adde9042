"""Alerts for leads that showed interest in buying and were not called again in time.

A lead's calls are kept as one row per day. Every batch works out anew the
alerts of the leads it can change: those it brings calls of, and those whose
interest has become overdue because the log moved on. A lead's row in the alert
table lists all its alerts, so a newer row also withdraws and corrects alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import conversion_call, successful_call
from leadflow.streaming.calls import start_query
from leadflow.streaming.upsert_log import BATCH_COLUMN, read_upsert_log, upsert_writer

#: Days within which an interested lead must be called again, and the reason of the call that shows the interest.
FOLLOW_UP_DAYS = 7
INTEREST_REASON = "interested_for_conversion"

_DAYS = f"lead_id long, call_done_date date, interested boolean, converted boolean, {BATCH_COLUMN} long"
_ALERT = T.StructType([T.StructField(c, T.DateType()) for c in ("interested_date", "due_date", "next_call_date")])
_ALERTS = T.StructType([T.StructField("lead_id", T.LongType()), T.StructField("alerts", T.ArrayType(_ALERT))])


def overdue_follow_ups(days: DataFrame, last_day: Column) -> DataFrame:
    """Overdue interests among the days on which leads were called: ``lead_id, interested_date, due_date, next_call_date``.

    ``days`` has one row per lead and day, with the flags ``interested`` and
    ``converted``. Interest is followed up by any call within a week. It needs
    no follow-up if the lead has converted by then, and is not overdue before
    more than a week of log has passed.
    """
    lead = Window.partitionBy("lead_id")
    due = F.date_add("call_done_date", FOLLOW_UP_DAYS)
    return (
        days.withColumn("next_call_date", F.lead("call_done_date").over(lead.orderBy("call_done_date")))
        .withColumn("converted_on", F.min(F.when(F.col("converted"), F.col("call_done_date"))).over(lead))
        .where(F.col("interested") & (due < last_day) & (F.col("next_call_date").isNull() | (F.col("next_call_date") > due))
               & (F.col("converted_on").isNull() | (F.col("converted_on") > F.col("call_done_date"))))
        .select("lead_id", F.col("call_done_date").alias("interested_date"), due.alias("due_date"), "next_call_date")
    )


def start_overdue_follow_ups(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts for overdue follow-ups current while the call log streams in.

    However late a call is logged, it withdraws or corrects the alerts it
    answers; copies change nothing. A batch that is replayed after a failure
    replaces what it wrote before. Batches read the whole table of days, which
    is narrow and has one row per batch, lead and day, so a lead with very many
    calls is a few hundred rows. Rows of calls without a lead only move the log on.
    """
    spark, root = stream.sparkSession, table_dir.rstrip("/")
    write_days, write_alerts = upsert_writer(f"{root}/days"), upsert_writer(f"{root}/alerts")
    flag = lambda c: F.max(F.coalesce(c, F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        interested = successful_call() & (F.col("call_reason") == INTEREST_REASON)
        write_days(batch.groupBy("lead_id", "call_done_date").agg(flag(interested).alias("interested"), flag(conversion_call()).alias("converted")), batch_id)
        known = spark.read.schema(_DAYS).parquet(f"{root}/days").where(F.col(BATCH_COLUMN) <= batch_id)
        new = F.col(BATCH_COLUMN) == batch_id
        before, now = known.agg(F.max(F.when(~new, F.col("call_done_date"))), F.max("call_done_date")).first()
        due = F.date_add("call_done_date", FOLLOW_UP_DAYS)
        overdue_now = F.col("interested") & (due < F.lit(now)) & (F.lit(before).cast("date").isNull() | (due >= F.lit(before).cast("date")))
        leads = known.where(F.col("lead_id").isNotNull() & (new | overdue_now)).select("lead_id").distinct()
        days = known.join(leads, "lead_id", "left_semi").groupBy("lead_id", "call_done_date").agg(
            F.max("interested").alias("interested"), F.max("converted").alias("converted"))
        alerts = overdue_follow_ups(days, F.lit(now)).groupBy("lead_id").agg(
            F.sort_array(F.collect_list(F.struct("interested_date", "due_date", "next_call_date"))).alias("alerts"))
        none = F.array().cast(_ALERTS["alerts"].dataType)
        write_alerts(leads.join(alerts, "lead_id", "left").select("lead_id", F.coalesce("alerts", none).alias("alerts")), batch_id)

    return start_query(stream.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_overdue_follow_ups(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that stand: ``lead_id, interested_date, due_date, next_call_date``."""
    return read_upsert_log(spark, f"{table_dir.rstrip('/')}/alerts", ["lead_id"], _ALERTS).select("lead_id", F.inline("alerts"))
