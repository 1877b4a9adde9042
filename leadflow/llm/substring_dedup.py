"""Substring deduplication: remove every passage of words that already occurs earlier in the corpus.

A window is a fixed number of consecutive words of one document. Python tasks
compute the Rabin-Karp hash of every window; Spark brings equal hashes together
and keeps the first occurrence. The windows that repeat merge into maximal
intervals, which are cut from the documents.

To move few bytes, neighbouring windows travel in one row. The row's *anchor* is
the smallest hash among the five-word runs inside a window. Equal windows have
equal anchors, so rows meet by anchor, and about nine windows in a row share
theirs. Phrases that are common in the corpus are no anchors, or all documents
with such a phrase would meet in one task. They are found by a first pass that
counts all five-word runs in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.llm.text import extend, slices, spare_name, text_key, window_hashes, window_starts, word_hashes

_ANCHOR_WORDS = 5
_LONGEST_RUN = 60
#: Size of the table that five-word runs are counted in, by hash; a power of two.
_COUNTERS = 1 << 16
#: A run is common if its counter is above the mean this many times over, and above a least number.
COMMON_SHARE, COMMON_COUNT = 4, 1000
_NO_ANCHOR = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUN = "anchor long, id long, key int, start int, low array<int>, high array<smallint>, seen long"


def common_phrases(docs: DataFrame, text: str) -> np.ndarray:
    """For every counter, whether five-word runs that count there are common. All texts are counted.

    The driver gets one number per counter, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part.column("text").cast(pa.binary()).to_pylist())
                at, _ = window_starts(bounds, _ANCHOR_WORDS)
                total += np.bincount(_counter(window_hashes(hashes, _ANCHOR_WORDS)[at]), minlength=_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["counter", "n"])

    counts = np.zeros(_COUNTERS, np.int64)
    for row in docs.select(F.col(text).alias("text")).mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        counts[row.counter] = row.n
    return counts > max(COMMON_COUNT, COMMON_SHARE * counts.mean())


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _runs(batch: pa.RecordBatch, size: int, common: np.ndarray) -> pa.RecordBatch:
    """Rows of neighbouring windows that share an anchor.

    A window of common phrases only has its own hash as anchor.

    A window that occurs earlier in the same batch is known to repeat. It is
    marked in ``seen`` and its hash stays behind, so a passage that very many
    documents share arrives once from every batch.
    """
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    keys = batch.column("key").to_numpy(zero_copy_only=False)
    by_id = np.lexsort((keys, ids))
    texts = batch.column("text").cast(pa.binary()).take(pa.array(by_id)).to_pylist()
    ids, keys = ids[by_id], keys[by_id]
    again = np.concatenate([[False], (ids[1:] == ids[:-1]) & (keys[1:] == keys[:-1])])  # a repeated row is the same document
    hashes, bounds = word_hashes([None if a else t for t, a in zip(texts, again)])
    at, text = window_starts(bounds, size)
    if not len(at):
        return pa.RecordBatch.from_pylist([], schema=_RUN_SCHEMA)
    window = window_hashes(hashes, size)[at]
    short = window_hashes(hashes, _ANCHOR_WORDS)
    short[common[_counter(short)]] = _NO_ANCHOR
    span, reach = size - _ANCHOR_WORDS + 1, 1
    while reach < span:  # the smallest of 1, 2, 4 ... neighbours
        step = min(reach, span - reach)
        short = np.minimum(short[:-step], short[step:])
        reach += step
    anchor = np.where(short[at] == _NO_ANCHOR, window, short[at])
    first = np.zeros(len(window), bool)
    first[np.unique(window, return_index=True)[1]] = True
    start = at - bounds[:-1][text]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (first[1:] != first[:-1])
    begin = np.flatnonzero(new)
    in_run = np.arange(len(at)) - np.repeat(begin, np.diff([*begin, len(at)]))
    begin = np.flatnonzero(in_run % _LONGEST_RUN == 0)
    length = np.diff([*begin, len(at)])
    fresh = first[begin]
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(fresh, length, 0))]).astype(np.int32))
    sent = window[first]
    # Rows that only mark windows need not meet others; spread them evenly.
    meet = np.where(fresh, anchor[begin], window[begin] ^ (ids[text[begin]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return pa.RecordBatch.from_arrays([
        pa.array(meet.view(np.int64)), pa.array(ids[text[begin]]), pa.array(keys[text[begin]]), pa.array(start[begin].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, pa.array((sent & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array((sent >> np.uint64(48)).astype(np.uint16).view(np.int16))),
        pa.array(np.where(fresh, 0, (np.int64(1) << length.astype(np.int64)) - 1)),
    ], schema=_RUN_SCHEMA)


_RUN_SCHEMA = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("key", pa.int32()), ("start", pa.int32()),
                         ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int16())), ("seen", pa.int64())])


def repeated_windows(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Windows whose words also start earlier: smaller id, or the same document further up.

    One row per document (``id``, ``key``) with ``spans``, an array of
    (start, bits): bit ``i`` says that the window at word ``start + i`` repeats.
    """
    common = common_phrases(docs, text)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _runs(part, size, common)

    met = _keyed(docs, doc_id, text).select("id", "key", F.col(text).alias("text")).mapInArrow(runs, _RUN).repartition("anchor")
    shared = met.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).filter("n > 1 or seen != 0")
    each = shared.select("anchor", "id", "key", "start", "seen", "high", F.posexplode_outer("low").alias("i", "low")).select(
        "anchor", "id", "key", "start", "seen", "i", "low", F.get("high", F.col("i")).alias("high"))
    order = Window.partitionBy("anchor", "low", "high").orderBy("id", "key", F.col("start") + F.col("i"))
    bits = F.when(F.col("i").isNull(), F.col("seen")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i")))
    # Equal ranks, not row numbers: copies of a row are one document, and its first occurrence stays in all of them.
    later = each.withColumn("rank", F.rank().over(order)).filter("rank > 1 or i is null")
    return (later.groupBy("anchor", "id", "key", "start").agg(F.bit_or(bits).alias("bits"))
            .groupBy("id", "key").agg(F.collect_list(F.struct("start", "bits")).alias("spans")))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Add the document's place in the order (NULL ids last) and a hash that tells texts with one id apart."""
    return docs.select("*", F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.pmod(text_key(F.col(text)), F.lit(1 << 31)).cast("int").alias("key"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Cut every word that lies in a window of ``size`` words found earlier in the corpus.

    ``text`` becomes the kept words joined by one space; ``n_words`` (before)
    and ``n_removed`` are added, replacing columns of those names. Windows are
    judged on the input, not on what is left of it.

    NULL texts stay NULL with 0 words. Rows with equal id and text are one
    document: they do not remove each other. Documents without an id come last
    in the order. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    prefix = spare_name(docs.columns, "_c")
    own = {c: f"{prefix}{i}" for i, c in enumerate(kept)}
    rows = _keyed(docs.select([F.col(c).alias(own[c]) for c in kept]), own[doc_id], own[text])
    schema = rows.drop("id", "key").schema
    body = own[text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for value, spans in zip(batch.column(body), batch.column("spans")):
                words = (value.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                for span in spans.as_py() or ():
                    hit = np.flatnonzero([span["bits"] >> i & 1 for i in range(_LONGEST_RUN)]) + span["start"]
                    gone[hit] += 1
                    gone[hit + size] -= 1
                keep = np.cumsum(gone[:-1]) == 0
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(None if not value.is_valid else b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode())
            columns = [pa.array(texts, pa.string()) if c == body else batch.column(c) for c in schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*schema.names, "n_words", "n_removed"])

    joined = rows.join(repeated_windows(docs, doc_id, text, size), ["id", "key"], "left").drop("id", "key")
    return joined.mapInArrow(cut, extend(schema, "n_words long, n_removed long")).select([F.col(own[c]).alias(c) for c in kept] + ["n_words", "n_removed"])
