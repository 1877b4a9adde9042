"""Groups of things that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.storage import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, label`` for everything named in the columns ``one`` and ``other``; a group's label is its smallest id.

    Every round gives each id the smallest label among its neighbours, and then
    that label's own label, so the number of rounds grows with the logarithm of
    the longest chain in most cases. Rounds are checkpointed.
    """
    work_dir(links.sparkSession)  # where checkpoints go
    both = links.select("one", "other").union(links.select("other", "one")).distinct().checkpoint()
    labels = both.groupBy(F.col("one").alias("id")).agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("label"))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy(F.col("one").alias("id")).agg(F.min("label").alias("near"))
        moved = labels.join(near, "id").select("id", F.least("label", "near").alias("via"), (F.col("near") < F.col("label")).alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("id", F.col("via").alias("label"))
        labels = moved.select("id", "via").join(moved.select(F.col("id").alias("via"), F.col("via").alias("label")), "via").select("id", "label").checkpoint()
