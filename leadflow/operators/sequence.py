"""Consecutive rows per key, computed without putting a hot key in one task.

A window partitioned by lead would send all calls of one lead to one task; a
placeholder lead can hold a large share of the call log. Instead each key's
rows are cut into runs that are contiguous in the key's order: the run of a
row is its key, its leading order values and its unique id shifted right by
``RUN_BITS``. A run therefore holds at most ``2**RUN_BITS`` rows, and the runs
of a hot key hash to many tasks. Pairs inside a run come from a window over
the run; the pair that joins two adjacent runs comes from the first and last
row of each run, read from the same window over the run, so the rows are
shuffled once. Only one summary row per run meets again in a window per key.

Every step is a deterministic function of the rows, so a re-run or a lost
executor recomputes the same runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_BITS = 20


def consecutive_pairs(rows: DataFrame, key: str, order: list[str], value: str,
                      run_bits: int = RUN_BITS) -> DataFrame:
    """All pairs of consecutive rows of each key: ``key, prev_value, value``.

    Rows are ordered by ``order`` within each key. The last ``order`` column
    must be an integral id that is unique within the key, which makes the
    order total; it also cuts a key's rows into runs of at most
    ``2**run_bits`` rows. Copies of a row count once: they follow it in the
    order, so they need no shuffle of their own to be found.
    """
    *lead_order, uid = order
    run = [key, *lead_order, "_run"]
    tagged = rows.select(key, *order, value).withColumn("_run", F.shiftright(F.col(uid), run_bits))

    in_run = Window.partitionBy(*run).orderBy(uid, value)
    whole_run = in_run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    copy = F.col(uid).eqNullSafe(F.col("_prev_id")) & F.col(value).eqNullSafe(F.col("prev_value"))
    windowed = (
        tagged.withColumn("prev_value", F.lag(value).over(in_run))
        .withColumn("_prev_id", F.lag(uid).over(in_run))
        .withColumn("_last_value", F.last(value).over(whole_run))
        .where(~copy)
    )
    inside = windowed.where(F.col("_prev_id").isNotNull()).select(key, "prev_value", value)

    # The first row of each run carries the run's first and last value.
    ends = windowed.where(F.col("_prev_id").isNull())
    by_run = Window.partitionBy(key).orderBy(*lead_order, "_run")
    across = (
        ends.withColumn("_before", F.lag("_last_value").over(by_run))
        .withColumn("_has_before", F.lag("_run").over(by_run).isNotNull())
        .where(F.col("_has_before"))
        .select(key, F.col("_before").alias("prev_value"), value)
    )
    return inside.unionByName(across)
