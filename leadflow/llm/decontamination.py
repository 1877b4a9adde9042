"""Benchmark decontamination: find benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document can only
contain a window if it contains every word of it, so it is enough to look for
one: the word of the window that is rarest in the documents. Documents join on
those rare words, bounds on the place of the word drop windows that would start
or end outside the text, and the words around each remaining place are compared
with the window in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import text_key

#: What separates words here: all of ASCII but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A side with at most this many rows (a window takes about 300 bytes) is sent to every executor.
BROADCAST_ROWS = 200_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _plain(word: Column) -> Column:
    return F.translate(word, _UPPER, _LOWER)


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a side for broadcast if its counted rows are few; otherwise Spark joins by shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct (item_id, window) rows: ``size`` consecutive words, or all words of a shorter item."""
    w = items.select(F.col(item_id).alias("item_id"), _words(_plain(F.col(text))).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return w.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), size).alias("window")).distinct()


def find_benchmark_text(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", size: int = 13,
                        one_word_in: int = 20) -> DataFrame:
    """One row per document: how many of its words lie inside benchmark windows, and whose.

    Columns: ``doc_id``, ``text_key`` (a hash that tells documents with one id
    apart), ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (sorted strings) and ``contaminated`` (some word is hit, and
    at least one word in ``one_word_in``).

    NULL texts and texts without words have no hits. Repeated rows each get the
    same result. Items without words match nothing; an item without an id counts
    towards ``n_hit`` but is not listed. Either table may be empty.
    """
    windows = item_windows(items, item_id, item_text, size)
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    text_words = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), _words(F.col(text)).alias("w"))

    sides = [_small(df, df.count()) for df in (vocabulary.select(F.lower("word").alias("word")).distinct(), windows)]
    seen = (text_words.select(F.explode_outer("w").alias("word")).select(F.lower("word").alias("word"))
            .join(sides[0], "word").groupBy("word").count())
    rarest = (windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
              .withColumn("word", F.lower("word")).join(seen, "word")
              .groupBy("item_id", "window").agg(
                  F.min(F.struct("count", "offset", "word")).alias("rare"),
                  F.count("*").alias("found")).filter(F.col("found") == F.size("window"))
              .groupBy("window", "rare").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
              .select(F.col("rare.word").alias("rare_word"), F.col("rare.offset").alias("offset"), "window", "items"))
    rare = rarest.checkpoint()
    # No lambda functions up to the end of ``hits``: they would end the generated code between the explode and the
    # join, and every word would then be written out with a copy of its whole text.
    placed = text_words.select("doc_id", "text_key", "w", F.size("w").alias("n_words"), F.posexplode_outer("w").alias("at", "word"))
    n_rare, before = rare.count(), F.lit(0)
    if n_rare > BROADCAST_ROWS:
        # Words travel to the windows: each takes only the words along that a window around it can reach.
        before = F.greatest(F.col("at") - (size - 1), F.lit(0))
        placed = placed.withColumn("w", F.slice("w", before + 1, 2 * size - 1))
    candidates = placed.join(_small(rare, n_rare), F.lower("word") == F.col("rare_word"))
    start = F.col("at") - F.col("offset")
    hits = (candidates.filter((start >= 0) & (start + F.size("window") <= F.col("n_words")))
            .filter(_plain(F.array_join(F.slice("w", F.greatest(start - before, F.lit(0)) + 1, F.size("window")), " ")) == F.array_join("window", " "))
            .select("doc_id", "text_key", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end")),
        lambda acc: acc["n"])
    found = (hits.groupBy("doc_id", "text_key")
             .agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
             .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.cast("long").alias("n_hit"),
                     F.array_sort("item_ids").alias("item_ids")))
    every = text_words.select("doc_id", "text_key", F.size("w").cast("long").alias("n_words"))
    joined = every.join(found, (F.col("text_key") == F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated by benchmark items, with their columns unchanged."""
    bad = find_benchmark_text(docs, items, doc_id, text, **options).filter("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    return docs.join(bad, (text_key(docs[text]) == bad["bad_key"]) & docs[doc_id].eqNullSafe(bad["bad_id"]), "left_anti")
