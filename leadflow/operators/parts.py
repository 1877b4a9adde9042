"""Deal the rows of large tables into parts of a bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a part, on average.
PART_ROWS = 1_000_000


def spread(rows: DataFrame, table: DataFrame, *keys: str, in_order: bool = False) -> DataFrame:
    """``rows``, which come from ``table``, dealt by their ``keys`` into parts of about ``PART_ROWS`` rows.

    Aggregates by these keys, or by more, then work inside the parts. What one
    task holds does not grow with the table, whatever the session's number of
    shuffle partitions. Choose keys that no large share of the rows has in
    common. Counting a Parquet table only reads the ends of its files.

    With ``in_order`` each part is a range of the ordered keys, so nearly all
    rows with the same first key meet in one part, and only a key with very
    many rows is cut into several. An aggregate by the first key then sends
    little more than one row per key to the next shuffle. Spark finds the
    bounds of the ranges in a pass of its own over ``rows``.
    """
    parts = table.count() // PART_ROWS + 1
    return rows.repartitionByRange(parts, *keys) if in_order else rows.repartition(parts, *keys)
