"""Approximate versions of the counting reports, for dashboards over very large logs.

They trade a bounded error for fixed-size aggregation buffers: HyperLogLog++
sketches for distinct counts and Greenwald-Khanna summaries for quantiles,
both merged on the map side so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import conversion_call

# Relative standard deviation of the distinct-count sketches (1% keeps the
# error well inside 5% of the exact count).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_conversion_count(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the approximate number of leads with a conversion call."""
    return calls.where(conversion_call() & F.col("lead_id").isNotNull()).agg(
        F.approx_count_distinct("lead_id", rsd).alias("conversion_count")
    )


def approx_lead_volume_by_source(leads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct leads per acquisition channel; the set of channels is exact."""
    return leads.groupBy("lead_gen_source").agg(
        F.approx_count_distinct("lead_id", rsd).alias("lead_count")
    ).select("lead_count", "lead_gen_source")


def approx_demo_watch_quantiles(demos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the watched percentage per language."""
    q = F.percentile_approx("watched_percentage", [0.5, 0.9], accuracy)
    return (
        demos.where(F.col("watched_percentage").isNotNull())
        .groupBy("language")
        .agg(q.alias("q"))
        .select("language", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
