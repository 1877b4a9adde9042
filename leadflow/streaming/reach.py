"""How many different leads were called in any period, from one stored summary for each day.

A summary is a HyperLogLog sketch of the day's leads. Sketches can be merged, so
a lead called on many days of a period counts once, and the call log is never
read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.sources.storage import path_exists
from leadflow.streaming.calls import start_query
from leadflow.streaming.upsert_log import upsert_writer

#: 2^14 registers (16 kB a day) give a standard error of 0.8%.
_PRECISION = 14
_SUMMARIES = "call_done_date date, leads binary"


def start_daily_reach(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write for each batch a summary of every day it brings calls of. Other days are not touched.

    Copies of a call and replayed batches change nothing.
    """
    write = upsert_writer(table_dir)
    return start_query(stream.writeStream.foreachBatch(lambda batch, n: write(
        batch.groupBy("call_done_date").agg(F.hll_sketch_agg("lead_id", F.lit(_PRECISION)).alias("leads")), n)), checkpoint_dir, trigger)


def read_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summaries: ``call_done_date, leads``; a day has one for each batch with calls of that day."""
    return spark.read.schema(_SUMMARIES).parquet(table_dir) if path_exists(spark, table_dir) else spark.createDataFrame([], _SUMMARIES)


def leads_called(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many different leads were called from ``first`` to ``last``, both included."""
    period = summaries.where(F.col("call_done_date").between(first, last))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("leads")), F.lit(0))).first()[0]


def month_reach(summaries: DataFrame) -> DataFrame:
    """Leads called in every period of whole months: ``from_date, to_date, leads``.

    The days of a month are merged first. Each month is then handed to all
    periods that contain it, at most a few hundred for each year of the log.
    """
    month = F.trunc("call_done_date", "month")
    months = summaries.groupBy(month.alias("month")).agg(F.hll_union_agg("leads").alias("leads"))
    span = summaries.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    step = F.expr("interval 1 month")
    every = span.where("first is not null").select("first", "last", F.explode(F.sequence("first", "last", step)).alias("month"))
    return (
        every.join(months, "month", "left")
        .withColumn("from_date", F.explode(F.sequence("first", "month", step)))
        .withColumn("to_date", F.explode(F.sequence("month", "last", step)))
        .groupBy("from_date", F.last_day("to_date").alias("to_date"))
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("leads")), F.lit(0)).alias("leads"))
    )
