"""Sharding: a uniform random shuffle into shards whose row counts differ by at most one.

The number of rows that every input partition sends to every shard is drawn
first, from the distribution those numbers have under a uniform permutation
(a multivariate hypergeometric matrix with the partition and shard sizes as its
margins). Each partition puts its rows in random order and deals them out by
its row of the matrix. After the exchange each shard orders its rows at random
again. The result is a uniform permutation cut into exact shards, and no task
ever holds more than a block of one shard.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.llm.text import extend, spare_name
from leadflow.sources.storage import work_dir

#: Rows that one task orders at a time after the exchange, on average.
BLOCK_ROWS = 1_000


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` without replacement are good."""
    total = good + bad
    if total < 1_000_000_000:  # numpy draws from populations up to this size
        return int(rng.hypergeometric(good, bad, n)) if n else 0
    if 2 * n > total:
        return good - _draw(rng, good, bad, total - n)
    choose = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    share = good / total
    bound = 0.05 - 0.5 * math.log1p(-n / total)
    while True:  # a binomial draw, accepted in proportion to the wanted probability
        x = int(rng.binomial(n, share))
        if x <= good and n - x <= bad:
            wanted = choose(good, x) + choose(bad, n - x) - choose(total, n)
            given = choose(n, x) + (x * math.log(share) if x else 0) + ((n - x) * math.log1p(-share) if n > x else 0)
            if math.log(rng.random()) < wanted - given - bound:
                return x


def deal_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from every partition to every shard, with row sums ``partition_rows`` and equal column sums (to one)."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    left = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for n in partition_rows:
        row, rest = [], sum(left)
        for room in left:
            row.append(_draw(rng, room, rest - room, n))
            n, rest = n - row[-1], rest - room
        left = [room - x for room, x in zip(left, row)]
        matrix.append(row)
    return matrix


def shard_evenly(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards; add ``shard`` (from 0) and ``slot`` (its place in the shard, from 0).

    Counts of two shards differ by at most one, and slots have no gaps. Rows
    are dealt one by one whatever they hold, so NULLs, long texts and repeated
    rows need no special care. Existing columns named ``shard`` or ``slot`` are
    replaced. An empty table gives an empty result.

    The locally permuted rows are written once, to a folder of this run under
    ``spark.checkpoint.dir``, so that the counts and the exchange see the same
    partitions even if executors are lost in between.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    part, order, place, later, ends, block, before = (
        spare_name(rows.columns, f"_{n}") for n in ("part", "order", "place", "later", "ends", "block", "before"))
    path = f"{work_dir(spark)}/leadflow/sharding/{uuid.uuid4().hex}"
    (rows.select(*kept, F.spark_partition_id().alias(part), F.rand(seed).alias(order), F.rand(seed + 1).alias(later))
     .sortWithinPartitions(order)
     .withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).drop(order)
     .write.parquet(path))
    placed = spark.read.schema(extend(rows.select(kept).schema, f"{part} int, {later} double, {place} long")).parquet(path)
    sizes = placed.groupBy(part).count().orderBy(part).collect()
    matrix = deal_matrix([r["count"] for r in sizes], shards, seed)
    # One row for each input partition: where in its random order the rows of every shard end.
    deals = spark.createDataFrame(
        [(r[part], np.cumsum(row).tolist()) for r, row in zip(sizes, matrix)], f"{part} int, {ends} array<bigint>")
    blocks = max(1, math.ceil(sum(r["count"] for r in sizes) / shards / BLOCK_ROWS))
    dealt = placed.join(F.broadcast(deals), part).select(
        *kept, part, later, place,
        sum((F.col(ends)[j] <= F.col(place)).cast("int") for j in range(shards)).alias("shard"),
        F.floor(F.col(later) * blocks).cast("int").alias(block))
    starts = dealt.groupBy("shard", block).count().select(
        "shard", block, (F.sum("count").over(Window.partitionBy("shard").orderBy(block)) - F.col("count")).alias(before))
    rank = F.row_number().over(Window.partitionBy("shard", block).orderBy(later, part, place)) - 1
    return (dealt.withColumn("slot", rank).join(starts, ["shard", block])
            .select(*kept, "shard", (F.col("slot") + F.col(before)).cast("long").alias("slot")))
