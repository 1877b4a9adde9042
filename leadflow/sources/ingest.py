"""Ingest jobs: raw tables in, validated clean tables and quarantines out.

Every job checks the declared columns and types before reading any data
(a missing or mistyped column fails the job), copies values unchanged, and
routes rows without a ``lead_id`` to a quarantine. The clean rows and the
quarantine are written in one pass over the raw table, as the two partitions
``rows=clean`` and ``rows=quarantine`` of ``<out>/<table>``; each partition
folder is a Parquet table of its own. Outputs are written with Spark's commit
protocol and replaced on each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.versions import merge_snapshot
from leadflow.sources.storage import path_exists, read_latest, write_new_version
from leadflow.sources.tables import SCHEMAS, conform

# The partition column that splits an ingest output, and its two values.
SPLIT_COLUMN = "rows"
CLEAN = "clean"
QUARANTINE = "quarantine"


def read_conformed(spark: SparkSession, source_path: str, table: str) -> DataFrame:
    """Read a raw table and conform it to its declared schema (fails on missing or mistyped columns)."""
    return conform(spark.read.parquet(source_path), SCHEMAS[table], table)


def split_paths(table: str, out_dir: str) -> tuple[str, str]:
    """The clean table and the quarantine written by an ingest job for ``table`` under ``out_dir``."""
    root = f"{out_dir.rstrip('/')}/{table}"
    return f"{root}/{SPLIT_COLUMN}={CLEAN}", f"{root}/{SPLIT_COLUMN}={QUARANTINE}"


def _split_and_write(rows: DataFrame, table: str, out_dir: str, dedupe_key: str | None = None,
                     partition_by: str | None = None) -> tuple[str, str]:
    """Write rows with a lead id and the quarantine of the others in one pass; return both paths.

    With ``dedupe_key``, rows sharing the key are kept once on each side;
    the deduplication shuffles on the key, which has no hot values.
    """
    flagged = rows.withColumn(
        SPLIT_COLUMN, F.when(F.col("lead_id").isNull(), F.lit(QUARANTINE)).otherwise(F.lit(CLEAN))
    )
    if dedupe_key:
        flagged = flagged.dropDuplicates([dedupe_key, SPLIT_COLUMN])
    parts = [SPLIT_COLUMN, *([partition_by] if partition_by else [])]
    flagged.write.mode("overwrite").partitionBy(*parts).parquet(f"{out_dir.rstrip('/')}/{table}")
    return split_paths(table, out_dir)


def read_clean(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a written table back in its declared schema and column order (empty if nothing was written)."""
    schema = SCHEMAS[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_leads(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Validate raw lead rows; keep every row with a lead id (a lead's history), quarantine the rest."""
    clean, _ = _split_and_write(read_conformed(spark, source_path, "leads"), "leads", out_dir)
    return read_clean(spark, "leads", clean)


def ingest_calls(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Validate the raw call log, keep one row per ``call_id``, quarantine calls without a lead.

    Re-sent copies of a call event share its ``call_id`` and are dropped; the
    deduplication shuffles on ``call_id``, which has no hot values. Unknown
    reasons, odd status spellings, late rows and unknown leads are all kept.
    """
    rows = read_conformed(spark, source_path, "calls")
    clean, _ = _split_and_write(rows, "calls", out_dir, dedupe_key="call_id")
    return read_clean(spark, "calls", clean)


def ingest_demos(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Validate raw demo viewings; repeated viewings are kept, rows without a lead are quarantined."""
    clean, _ = _split_and_write(read_conformed(spark, source_path, "demos"), "demos", out_dir)
    return read_clean(spark, "demos", clean)


def ingest_objections(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Validate raw refusal records, free text kept whole; rows without a lead are quarantined."""
    clean, _ = _split_and_write(read_conformed(spark, source_path, "objections"), "objections", out_dir)
    return read_clean(spark, "objections", clean)


def ingest_assignments(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Validate raw assignments and write all of them, laid out by ``cycle``.

    Every row is kept, repeated rows and rows with a NULL senior or cycle
    included (the reports group them), so there is no quarantine; the NULL
    cycle gets its own partition folder.
    """
    rows = read_conformed(spark, source_path, "assignments")
    path = f"{out_dir.rstrip('/')}/assignments"
    rows.write.mode("overwrite").partitionBy("cycle").parquet(path)
    return read_clean(spark, "assignments", path)


def refresh_lead_snapshot(spark: SparkSession, leads: DataFrame, snapshot_dir: str) -> DataFrame:
    """Upsert lead rows into the lead snapshot by ``lead_id``; return the new snapshot.

    The newest ``updated_at`` wins and a NULL timestamp never replaces a
    non-NULL one. The merge is the same aggregate over the previous snapshot
    united with the new rows, written as a new version, so rerunning it with
    the same rows, or merging rows older than the snapshot, changes nothing.
    """
    rows = conform(leads, SCHEMAS["leads"], "leads")
    merged = merge_snapshot(read_latest(spark, snapshot_dir), rows, "lead_id", "updated_at")
    path = write_new_version(merged, snapshot_dir)
    return read_clean(spark, "leads", path)
