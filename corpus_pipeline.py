"""From raw documents to shuffled training shards, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on what the
stage before it kept. ``run`` writes every stage's result as Parquet and reads
it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from leadflow.sources.storage import remove_own_folder, work_dir
from leadflow.sources.tables import table_path

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources, languages and topics are more even."""
    labelled = mixing.label_documents(docs, topic="_topic", tokens="_tokens")
    return mixing.mix_sources(labelled, ["source", "lang", "_topic"], "_tokens", repeat=True).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return sharding.shard_evenly(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the shards."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = f"{work_dir(spark)}/leadflow/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:  # the result before is read no more
            remove_own_folder(spark, f"{folder}/{i - 1}")
    return docs
