"""Refusal reasons that were typed in freely, grouped under one wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.components import linked_groups
from leadflow.plans.business import OBJECTION_COLUMNS
from leadflow.plans.facts import tidy_text

#: Most typing errors between two wordings of one reason, and the letters a wording needs at least to be compared.
MOST_EDITS, LEAST_LETTERS = 2, 10


def _segments(length: Column, of: str, shift: Column) -> Column:
    """Hashes of the three thirds of a text of ``length`` letters, cut from the column ``of`` with all starts moved by ``shift``."""
    parts = MOST_EDITS + 1
    start = lambda k: F.floor(length * k / parts).cast("int")
    return F.array(*[F.xxhash64(F.lit(k), length, F.substring(F.col(of), start(k) + 1 + shift, start(k + 1) - start(k))) for k in range(parts)])


def near_phrases(phrases: DataFrame) -> DataFrame:
    """Pairs of distinct texts in ``reason`` that at most two single-letter edits turn into each other: ``one, other``.

    A text is cut into thirds. Two edits leave one third as it was, at most two
    letters further left or right in the other text. So texts are joined by
    equal thirds, and only those that share one are compared.
    """
    long = phrases.select("reason", F.length("reason").alias("letters")).where(F.col("letters") >= LEAST_LETTERS)
    cut = long.select(F.col("reason").alias("one"), F.explode(_segments(F.col("letters"), "reason", F.lit(0))).alias("segment"))
    shorter = long.withColumn("length", F.explode(F.sequence(F.greatest(F.lit(LEAST_LETTERS), F.col("letters") - MOST_EDITS), F.col("letters"))))
    moved = shorter.withColumn("shift", F.explode(F.array(*[F.lit(d) for d in range(-MOST_EDITS, MOST_EDITS + 1)])))
    found = moved.select(F.col("reason").alias("other"), F.explode(_segments(F.col("length"), "reason", F.col("shift"))).alias("segment")).distinct()
    pairs = cut.join(found, "segment").where(F.col("one") != F.col("other")).select("one", "other").distinct()
    return pairs.where(F.levenshtein("one", "other", MOST_EDITS) >= 0)


def refusal_phrase_groups(objections: DataFrame) -> DataFrame:
    """Every refusal reason with the wording it is counted under: ``reason, refusals, group_reason, group_refusals``.

    Reasons are first tidied of case and spacing. Wordings that differ by typing
    errors form a group, also through others between them. A group goes by its
    most frequent wording. Each distinct spelling is tidied and compared once.
    """
    spellings = objections.select(*OBJECTION_COLUMNS).unpivot([], list(OBJECTION_COLUMNS), "step", "old").where("old is not null").groupBy(
        "old").agg(F.count("*").alias("n"))
    phrases = spellings.withColumn("reason", tidy_text(F.col("old"))).where("reason is not null").groupBy("reason").agg(F.sum("n").alias("refusals"))
    groups = linked_groups(near_phrases(phrases)).withColumnRenamed("id", "reason")
    named = phrases.join(groups, "reason", "left").withColumn("label", F.coalesce("label", "reason"))
    top = named.groupBy("label").agg(F.min(F.struct(-F.col("refusals"), "reason")).alias("top"), F.sum("refusals").alias("group_refusals"))
    return named.join(top, "label").select("reason", "refusals", F.col("top.reason").alias("group_reason"), "group_refusals")
