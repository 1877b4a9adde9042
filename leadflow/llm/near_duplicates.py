"""Near duplicates: join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

Texts with equal n-gram sets form one *content*. MinHash signatures of the
contents are cut into bands, and contents that share a band are candidates.
The number of bands and rows per band follows from the recall wanted at the
threshold. Candidates whose signatures are too different are no pair: pages
that only share a template often meet in some band, and would chain together.
What is left forms groups; inside a group all pairs are compared on their full
n-gram sets, so the result has no false links.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import mix, slices, spare_name, text_key, window_hashes, window_starts, word_hashes
from leadflow.sources.storage import work_dir

#: Words of one group that a task compares at a time; a larger group is split into blocks.
BLOCK_WORDS = 1_000_000
#: Contents of one band that a task compares by signature at a time; a larger band is split into blocks.
BLOCK_SIGNATURES = 20_000
#: MinHashes of which one byte each is kept to compare signatures.
_SIGNATURE = 64


def choose_bands(threshold: float, recall: float, most_hashes: int = 200) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that finds a pair at the threshold with the wanted recall."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if best is None or bands * rows <= most_hashes:
            best = (bands, rows)
        else:
            break
    return best


def least_matches(threshold: float, recall: float, hashes: int = _SIGNATURE) -> int:
    """Equal MinHashes of two signatures that a pair at the threshold reaches with the wanted recall."""
    missed, least = 0.0, 0
    while True:
        missed += math.comb(hashes, least) * threshold**least * (1 - threshold) ** (hashes - least)
        if missed > 1 - recall:
            return least
        least += 1


def ngram_sets(texts: list[bytes | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, end to end, and where each text's set starts.

    A text of fewer than ``n`` words, but not none, has one n-gram: all its words.
    """
    hashes, bounds = word_hashes(texts)
    at, text = window_starts(bounds, n)
    grams = window_hashes(hashes, n)[at]
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = [mix(window_hashes(hashes[bounds[i] : bounds[i + 1]], int(sizes[i])) + np.uint64(sizes[i]))[0] for i in short]
    grams, text = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(texts) + 1))


def _sketch(texts: list[bytes | None], n: int, bands: int, rows: int) -> tuple[np.ndarray, ...]:
    """For every text with words: its number, the hash and size of its n-gram set, its band hashes and its signature."""
    grams, bounds = ngram_sets(texts, n)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return full, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty((0, bands), np.uint64), np.empty((0, _SIGNATURE), np.uint8)
    first = bounds[:-1][full]
    content = mix(np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), first) + np.diff(bounds)[full].astype(np.uint64))
    hashes = max(bands * rows, _SIGNATURE)
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64)) | np.uint64(1)
    band, signature = np.zeros((len(full), bands), np.uint64), np.empty((len(full), _SIGNATURE), np.uint8)
    for r in range(hashes):
        least = np.minimum.reduceat((grams ^ seeds[2 * r]) * seeds[2 * r + 1], first)
        if r < _SIGNATURE:
            signature[:, r] = least & np.uint64(0xFF)
        if r < bands * rows:
            band[:, r // rows] = mix(band[:, r // rows] + least)
    return full, content, np.diff(bounds)[full].astype(np.int64), mix(band + np.arange(bands, dtype=np.uint64)), signature


def _alike(cells: np.ndarray, signatures: np.ndarray, least: int) -> np.ndarray:
    """For every row the first row of its group: rows of one cell that hang together by similar signatures.

    Equal ``cells`` are neighbours. A row that joined a group is not compared
    again with rows of that group, so many near copies cost little.
    """
    new = np.append(True, cells[1:] != cells[:-1])
    begin = np.flatnonzero(new)
    first = begin[np.cumsum(new) - 1]
    same = (signatures == signatures[first]).sum(axis=1) >= least
    group = np.where(same, first, np.arange(len(cells)))
    end = np.append(begin[1:], len(cells))
    apart = np.add.reduceat(~same, begin)
    for i in np.flatnonzero((apart > 0) & (end - begin > 2)):
        left = np.arange(begin[i], end[i])
        while len(left):
            top, reached, left = left[0], [left[0]], left[1:]
            group[top] = top
            while reached and len(left):
                near = (signatures[left] == signatures[reached.pop()]).sum(axis=1) >= least
                group[left[near]] = top
                reached.extend(left[near])
                left = left[~near]
    return group


def similar_candidates(met: DataFrame, signatures: DataFrame, least: int) -> DataFrame:
    """Candidates with similar signatures: (id, bucket), where ids that hang together within a band share a bucket.

    ``met`` has the (id, bucket) of contents that share a band with others, and
    ``signatures`` the (id, signature) of all contents. A band with very many
    contents is compared block by block, in several tasks.
    """
    crowds = met.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("blocks")).filter("blocks > 1")
    tasks = max(1, met.count() // BLOCK_SIGNATURES)
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (met.join(crowds, "bucket", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
             .join(signatures, "id").withColumn("task", F.pmod("cell", F.lit(tasks))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "id"])
        ids = rows["id"].to_numpy()
        group = _alike(rows["cell"].to_numpy(), np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, _SIGNATURE), least)
        paired = np.bincount(group, minlength=len(group))[group] > 1
        return pd.DataFrame({"id": ids[paired], "bucket": ids[group[paired]]}).drop_duplicates()

    return dealt.groupBy("task").applyInPandas(compare, "id long, bucket long").distinct()


def connect(members: DataFrame) -> DataFrame:
    """Connected groups of ``id``s that share a ``bucket``: (id, label), label being the smallest id of the group.

    Every round gives each id the smallest label in any of its buckets, then
    the label of that label, so long chains shrink fast. Only ids that share a
    bucket with another id belong into ``members``.
    """
    state = members.select("id", "bucket", F.col("id").alias("label")).checkpoint()
    while True:
        smallest = state.groupBy("bucket").agg(F.min("label").alias("low"))
        labels = state.join(smallest, "bucket").groupBy("id").agg(F.min("low").alias("next"), F.first("label").alias("label")).checkpoint()
        if labels.filter("next < label").isEmpty():
            return labels.select("id", "label")
        jumped = (labels.select("id", F.col("next").alias("via"))
                  .join(labels.select(F.col("id").alias("via"), F.col("next").alias("label")), "via").select("id", "label"))
        state = state.drop("label").join(jumped, "id").checkpoint()


def _links(texts: list[bytes], blocks: np.ndarray, both: bool, weights: np.ndarray, n: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs of texts on their full n-gram sets: those across two blocks (``both``), or those inside one.

    Returns the number of linked documents of each text, and for each text the
    first text of its linked group. Only texts that share n-grams are looked at.
    """
    grams, bounds = ngram_sets(texts, n)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(grams, kind="stable")
    holders = owner[order]  # texts by n-gram, each list in ascending order
    value = grams[order]
    new = np.concatenate([[True], value[1:] != value[:-1]]) if len(value) else np.empty(0, bool)
    end = np.append(np.flatnonzero(new), len(value))[np.cumsum(new)] if len(value) else np.empty(0, int)
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    end_of = end[place] if len(grams) else end
    links, group = np.zeros(len(texts), np.int64), np.arange(len(texts))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in range(len(texts)):
        a, b = place[bounds[i] : bounds[i + 1]] + 1, end_of[bounds[i] : bounds[i + 1]]
        count = b - a
        if not count.sum():
            continue
        later = holders[np.arange(count.sum()) + np.repeat(a - np.cumsum(count) + count, count)]
        shared = np.bincount(later, minlength=len(texts))
        near = np.flatnonzero(shared >= threshold * (sizes[i] + sizes - shared) - 1e-9)
        near = near[(near > i) & (shared[near] > 0)]
        if both:  # pairs inside one block are another task's
            near = near[blocks[near] != blocks[i]]
        links[i] += weights[near].sum()
        links[near] += weights[i]
        for j in near.tolist():
            x, y = top(i), top(j)
            group[max(x, y)] = min(x, y)
    return links, np.array([top(i) for i in range(len(texts))])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """One row per document: its class of near duplicates and its number of links.

    Columns: ``doc_id``, ``text_key`` (a hash that tells texts with one id
    apart), ``class_id`` (the smallest id among the documents linked with it
    directly or through others), ``n_links`` (other documents whose n-gram
    set is at least ``threshold`` similar, exact copies included) and
    ``class_key`` (a number that names the class even where ids are NULL).

    Texts without words (NULL, empty, blank) are alike to none: their class is
    their own id. Repeated rows are copies of each other. Classes whose ids are
    all NULL have a NULL ``class_id``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                full, content, size, band, signature = _sketch(texts, n, bands, rows)
                where = np.full(len(texts), -1)
                where[full] = np.arange(len(full))
                filled = where >= 0
                content, size = (np.append(x, 0).astype(x.dtype).view(np.int64)[where] for x in (content, size))
                offsets = np.concatenate([[0], np.cumsum(np.where(filled, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(content, mask=~filled), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(band.reshape(-1).view(np.int64))),
                     pa.array([signature[i].tobytes() if i >= 0 else None for i in where], pa.binary())],
                    names=["doc_id", "text_key", "content", "size", "bands", "signature"])

    schema = "doc_id long, text_key long, content long, size long, bands array<long>, signature binary"
    path = f"{work_dir(spark)}/leadflow/near_duplicates/{uuid.uuid4().hex}"
    given.mapInArrow(sketches, schema).write.parquet(path)
    sketched = spark.read.schema(schema).parquet(path)
    with_words = sketched.filter("content is not null")

    # Candidates: contents that share a band with another content of similar signature.
    in_bands = with_words.select(F.col("content").alias("id"), F.explode("bands").alias("bucket"))
    crowded = in_bands.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("bucket")
    met = in_bands.join(crowded, "bucket").select("id", "bucket").distinct().checkpoint()
    signatures = with_words.groupBy(F.col("content").alias("id")).agg(F.first("signature").alias("signature"))
    groups = connect(similar_candidates(met, signatures, least_matches(threshold, recall)))

    # One text of each candidate content goes to the task that compares its group, or one of the group's blocks.
    contents = with_words.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.min_by("doc_id", "text_key").alias("text_id"),
        F.min("doc_id").alias("least_id"), F.first("size").alias("size"))
    near = contents.join(groups, F.col("content") == F.col("id")).select("content", "copies", "text_key", "text_id", "size", "label").checkpoint()
    tasks = max(1, (near.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS)
    blocks = near.groupBy("label").agg(F.ceil(F.sum("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    whole = F.col("blocks") == 1
    dealt = near.join(blocks, "label").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "content", "copies", "text_key", "block",
        F.when(whole, F.pmod(F.xxhash64("label"), F.lit(tasks))).otherwise(F.col("label")).alias("task"), whole.alias("whole"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    # Joined on the id too, so that of a text with very many copies only one is fetched.
    texts = (given.join(near.select("text_key", "text_id", "content"), ["text_key"]).filter(F.col("doc_id").eqNullSafe(F.col("text_id")))
             .groupBy("content").agg(F.min("text").alias("text")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        both = group["low"].iloc[0] != group["high"].iloc[0]  # also where one of the two blocks is empty
        links, first = _links([t.encode() for t in group["text"]], group["block"].to_numpy(), both, group["copies"].to_numpy(), n, threshold)
        content = group["content"].to_numpy()
        return pd.DataFrame({"content": content, "linked": links, "first": content[first]})

    compared = (dealt.join(texts, "content").groupBy("task", "whole", "low", "high")
                .applyInPandas(compare, "content long, linked long, first long").filter("linked > 0").checkpoint())
    classes = connect(compared.select(F.col("content").alias("id"), F.col("first").alias("bucket")))
    linked = compared.groupBy("content").agg(F.sum("linked").alias("linked"))
    placed = (contents.join(classes, F.col("content") == F.col("id"), "left").join(linked, "content", "left")
              .select("content", "least_id", F.coalesce("label", "content").alias("label"),
                      (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    least = placed.groupBy("label").agg(F.min("least_id").alias("class_id"))
    found = placed.join(least, "label").select("content", "class_id", "n_links", F.col("label").alias("class_key"))
    return sketched.join(found, "content", "left").select(
        "doc_id", "text_key", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "class_key")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without their near duplicates: of every class the one with the smallest id stays.

    Columns are unchanged. Where several rows of a class have the smallest id,
    or no row has any, one of them stays. Documents without words all stay.
    """
    found = near_duplicates(docs, doc_id, text, **options).filter("n_links > 0").checkpoint()
    key = spare_name(docs.columns, "_class")

    def is_row(rows: DataFrame, other: DataFrame) -> Column:
        return (text_key(rows[text]) == other["found_key"]) & rows[doc_id].cast("long").eqNullSafe(other["found_id"])

    named = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "class_id", F.col("class_key").alias(key))
    spare, first = named.filter("not (found_id <=> class_id)"), named.filter("found_id <=> class_id")
    kept = docs.join(spare, is_row(docs, spare), "left_anti")
    crowded = first.groupBy(key).agg(F.count("*").alias("n"), F.min("found_key").alias("least")).filter("n > 1").checkpoint()
    if crowded.isEmpty():  # ids are unique: nothing is left to choose
        return kept
    rivals = first.join(crowded, key).select("found_id", "found_key", key, "least").distinct()
    chosen = rivals.filter("found_key = least").select("found_id", "found_key", key)
    one = docs.join(chosen, is_row(docs, chosen)).dropDuplicates([key]).select([docs[c] for c in docs.columns])
    return kept.join(rivals, is_row(kept, rivals), "left_anti").unionByName(one)
