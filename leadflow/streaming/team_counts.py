"""Team counts kept current from new calls and assignments only.

What is known of each lead is kept as distinct facts: which juniors called it,
which of them converted it, and which seniors it was assigned to on which day.
A batch touches some leads. Their counts before the batch are taken back and
their counts after it added, so a lead that moves to another team takes all its
counts along. The counts themselves are the sum of all those changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.columns import conversion_call
from leadflow.sources.storage import path_exists
from leadflow.sources.tables import ASSIGNMENTS_SCHEMA, CALLS_SCHEMA
from leadflow.streaming.calls import start_query
from leadflow.streaming.upsert_log import BATCH_COLUMN, upsert_writer

_CALLED = "lead_id long, jnr_sm_id string, converted boolean"
_ASSIGNED = "lead_id long, snr_sm_id string, assigned_date date"
_COUNTS = "snr_sm_id string, jnr_sm_id string, called long, converted long"


def current_team_counts(called: DataFrame, assigned: DataFrame) -> DataFrame:
    """Leads called and converted per senior and calling junior: ``snr_sm_id, jnr_sm_id, called, converted``.

    A lead belongs to every senior named on its latest day of assignment.
    Repeated facts count once.
    """
    age = F.rank().over(Window.partitionBy("lead_id").orderBy(F.col("assigned_date").desc_nulls_last()))
    owners = assigned.distinct().withColumn("age", age).where("age = 1").select("lead_id", "snr_sm_id")
    pairs = called.groupBy("lead_id", "jnr_sm_id").agg(F.max("converted").alias("converted"))
    return pairs.join(owners, "lead_id").groupBy("snr_sm_id", "jnr_sm_id").agg(
        F.count("*").alias("called"), F.count_if("converted").alias("converted"))


def read_changes(spark: SparkSession, landing_dir: str, calls_glob: str = "calls*.parquet", assignments_glob: str = "assignments*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls and assignments landing in one folder, as one stream of facts about leads."""
    def read(schema: T.StructType, glob: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(landing_dir)

    calls = read(CALLS_SCHEMA, calls_glob).select("lead_id", "jnr_sm_id", F.coalesce(conversion_call(), F.lit(False)).alias("converted"))
    assignments = read(ASSIGNMENTS_SCHEMA, assignments_glob).select("lead_id", "snr_sm_id", "assigned_date", F.lit(True).alias("is_assignment"))
    return calls.unionByName(assignments, allowMissingColumns=True).where(F.col("lead_id").isNotNull())


def start_team_counts(changes: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the team counts current from the facts that :func:`read_changes` brings.

    The result is the same however rows are split into batches and in whatever
    order these arrive. A batch that is replayed after a failure replaces what
    it wrote before. Only the facts of leads that a batch touches are counted.
    """
    spark, root = changes.sparkSession, table_dir.rstrip("/")
    tables = {"called": _CALLED, "assigned": _ASSIGNED}

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = {"called": batch.where("is_assignment is null").groupBy("lead_id", "jnr_sm_id").agg(F.max("converted").alias("converted")),
                "assigned": batch.where("is_assignment").select("lead_id", "snr_sm_id", "assigned_date").distinct()}
        facts = {}
        for name, schema in tables.items():
            upsert_writer(f"{root}/{name}")(rows[name], batch_id)
            facts[name] = spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(f"{root}/{name}")
        new = F.col(BATCH_COLUMN) == batch_id
        touched = reduce(DataFrame.union, [f.where(new).select("lead_id") for f in facts.values()]).distinct()

        def counts(known: Column, sign: int) -> DataFrame:
            own = [f.where(known).join(touched, "lead_id", "left_semi").drop(BATCH_COLUMN) for f in facts.values()]
            return current_team_counts(*own).select("snr_sm_id", "jnr_sm_id", *[(sign * F.col(c)).alias(c) for c in ("called", "converted")])

        changed = counts(F.col(BATCH_COLUMN) < batch_id, -1).union(counts(F.col(BATCH_COLUMN) <= batch_id, 1))
        upsert_writer(f"{root}/counts")(_sum(changed).where("called != 0 or converted != 0"), batch_id)

    return start_query(changes.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def _sum(changes: DataFrame) -> DataFrame:
    return changes.groupBy("snr_sm_id", "jnr_sm_id").agg(F.sum("called").alias("called"), F.sum("converted").alias("converted"))


def read_team_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current counts. A pair left without leads has no row."""
    path = f"{table_dir.rstrip('/')}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COUNTS)
    return _sum(spark.read.schema(_COUNTS).parquet(path)).where("called > 0")
