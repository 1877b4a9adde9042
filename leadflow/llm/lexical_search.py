"""Ranked lexical search: the documents that best match the terms of a query, by Block-Max MaxScore.

The index has shards of some thousand documents. A shard keeps for each term
the list of its documents, cut into compressed blocks, with the highest impact
in every block. A search takes a query's lists in the order of the most they
can add to a score. Once all remaining lists together can't lift a new document
into the top, only documents found so far stay candidates; of the remaining
lists, blocks are decompressed only for candidates that the block's highest
impact could still lift into the top. Tasks keep their best documents of all
their shards, and Spark merges them.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.llm.text import slices
from leadflow.sources.storage import work_dir

#: Postings in a block, bytes of text in a shard, and queries that are answered in one pass over the index.
BLOCK, SHARD_BYTES, QUERIES_AT_ONCE = 128, 8_000_000, 10_000
#: Terms are runs of ASCII letters and digits and all characters outside ASCII; A to Z count as a to z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_INDEX = "shard long, term binary, n int, last array<int>, most array<int>, blocks array<binary>, ids array<long>, lengths array<long>"
_NO_ID = (1 << 63) - 1


def split_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, of long texts a part at a time."""
    plain, start = (text or "").encode().translate(_TERM_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + 1_000_000)
        yield plain[start : end if end > 0 else None].split()
        start = end if end > 0 else len(plain)


def count_terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs."""
    found: Counter[bytes] = Counter()
    for terms in split_terms(text):
        found.update(terms)
    return found


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much a term counts in a document, in millionths: more the more often it occurs, less the longer the document."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def _pack(gaps: np.ndarray, times: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Blocks of postings: the gaps between documents, then the times, all in 1 byte each, or in 4 where a block needs it."""
    sizes = np.diff([*starts, len(gaps)])
    width = np.where(np.maximum.reduceat(np.maximum(gaps, times), starts) < 256, 1, 4)
    ends = np.cumsum(2 * sizes * width)
    buffer = np.zeros(ends[-1], np.uint8)
    block = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(gaps)) - starts[block]
    for w in (1, 4):
        own = width[block] == w
        first = (ends - 2 * sizes * width)[block][own]
        for values, at in ((gaps, place[own]), (times, place[own] + sizes[block][own])):
            buffer[(first + w * at)[:, None] + np.arange(w)] = values[own].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :w]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])


def _unpack(block: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(block, np.uint8 if len(block) == 2 * n else "<u4").astype(np.int64)
    return np.cumsum(values[:n]), values[n:]


def _index_shard(batch: pa.RecordBatch, shard: int, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The lists of all terms of a few documents, after a row with the documents themselves."""
    counts = [count_terms(t) for t in batch.column("text").to_pylist()]
    ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
    length = 75 + 25 * np.array([c.total() for c in counts], np.int64) * n_docs // max(n_terms, 1)
    terms = pa.array(itertools.chain.from_iterable(counts), pa.binary()).dictionary_encode()
    times = np.fromiter(itertools.chain.from_iterable(c.values() for c in counts), np.int64)
    code, doc = terms.indices.to_numpy(), np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    order = np.argsort(code, kind="stable")
    code, doc, times = code[order], doc[order], times[order]
    df = np.bincount(code, minlength=len(terms.dictionary))
    place = np.arange(len(code)) - (np.cumsum(df) - df)[code]
    starts = np.flatnonzero(place % BLOCK == 0)
    header = [pa.array([shard]), pa.array([None], pa.binary()), pa.array([0], pa.int32()), *(pa.array([None], t) for t in (
        pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.binary()))), pa.array([ids]), pa.array([length])]
    if not len(starts):
        return pa.RecordBatch.from_arrays(header, names=_COLUMNS)
    gaps = np.where(place % BLOCK == 0, doc, doc - np.concatenate([[0], doc[:-1]]))  # a block starts with its document's number
    lists = [doc[np.append(starts[1:], len(doc)) - 1].astype(np.int32), np.maximum.reduceat(impact(times, length[doc]), starts).astype(np.int32)]
    offsets = pa.array(np.concatenate([[0], np.cumsum(-(-df // BLOCK))]).astype(np.int32))
    none = pa.nulls(len(df), pa.list_(pa.int64()))
    rows = [pa.array(np.full(len(df), shard)), terms.dictionary, pa.array(df.astype(np.int32)),
            *(pa.ListArray.from_arrays(offsets, x) for x in (*map(pa.array, lists), _pack(gaps, times, starts))), none, none]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]) for a, b in zip(header, rows)], names=_COLUMNS)


_COLUMNS = [field.split()[0] for field in _INDEX.split(", ")]


def index_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """An index of all documents, and the number of documents with a term.

    It is written once, to a folder of this run under ``spark.checkpoint.dir``.
    NULL and blank texts have no terms and are never found.
    """
    spark = docs.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sum(map(len, split_terms(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_pylist([{"docs": sum(n > 0 for n in terms), "terms": sum(terms)}])

    n_docs, n_terms = docs.select(F.col(text).alias("text")).mapInArrow(measure, "docs long, terms long").agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("docs", "terms")]).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                yield _index_shard(part, shard, n_docs, n_terms)
                shard += 1

    path = f"{work_dir(spark)}/leadflow/lexical_search/{uuid.uuid4().hex}"
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(index, _INDEX).write.parquet(path)
    return spark.read.schema(_INDEX).parquet(path), n_docs


def _search_shard(lists: dict[bytes, tuple], length: np.ndarray, weights: dict[bytes, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the best ``k``, and their scores; those below ``least`` are left out."""
    found = sorted(((w * max(lists[t][2]), w, *lists[t]) for t, w in weights.items() if t in lists and w), key=lambda x: -x[0])
    rest = np.append(np.cumsum([x[0] for x in found][::-1])[::-1], 0).tolist()
    scores, i = np.zeros(len(length), np.int64), 0

    def add(weight: int, n: int, last: list[int], blocks: list[bytes], wanted: np.ndarray | range) -> None:
        for b in wanted:
            doc, times = _unpack(blocks[b], min(BLOCK, n - b * BLOCK))
            scores[doc] += weight * impact(times, length[doc])

    def raise_least() -> int:
        return max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least

    while i < len(found) and rest[i] >= least:  # a document that only the lists from here on hold may still be among the best
        _, weight, n, last, _, blocks = found[i]
        add(weight, n, last, blocks, range(len(blocks)))
        i += 1
        least = raise_least()
    candidates = np.flatnonzero((scores > 0) & (scores + rest[i] >= least))
    for j in range(i, len(found)):
        _, weight, n, last, most, blocks = found[j]
        block = np.searchsorted(last, candidates)
        could_add = weight * np.append(most, 0)[block]
        stay = scores[candidates] + could_add + rest[j + 1] >= least
        candidates, block = candidates[stay], block[stay]
        add(weight, n, last, blocks, np.unique(block[block < len(blocks)]))
        least = max(least, int(np.partition(scores[candidates], -k)[-k])) if len(candidates) >= k else least
    candidates = candidates[scores[candidates] >= least]
    return candidates, scores[candidates]


def search(index: DataFrame, n_docs: int, queries: DataFrame, query_id: str = "item_id", text: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score adds up, over the terms of the query with their repeats,
    the weight of the term (higher the fewer documents hold it) times its
    impact. Of equal scores the smaller id comes first, NULL ids last. Documents
    that share no term of any weight with the query have no score and no rank.

    Repeated and NULL query ids are queries of their own; queries without terms
    find nothing. Queries are read and answered in blocks, so that their number
    may grow.
    """
    spark = index.sparkSession
    schema = f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, rank int, doc_id long, score long"
    answer = spark.createDataFrame([], schema)
    rows = queries.select(query_id, text).toLocalIterator()
    while block := [(r[0], count_terms(r[1])) for r in itertools.islice(rows, QUERIES_AT_ONCE)]:
        terms = spark.createDataFrame([(bytearray(t),) for t in {t for _, c in block for t in c}], "term binary")
        lists = index.join(F.broadcast(terms), "term", "left_semi")
        df = {bytes(r["term"]): r["df"] for r in lists.groupBy("term").agg(F.sum("n").alias("df")).collect()}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
        wanted = [{t: n * weight[t] for t, n in c.items() if t in weight} for _, c in block]
        best = lists.select(index.columns).unionByName(index.filter("term is null")).repartition("shard").sortWithinPartitions("shard", "term").mapInArrow(
            _searcher(wanted, k), "query int, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(block)], f"query int, {schema.split(', ')[0]}")
        answer = answer.unionByName(best.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "query").select(
            query_id, "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return answer


def _searcher(queries: list[dict[bytes, int]], k: int):
    """A function that reads shards, each a row of documents followed by lists, and returns the best documents for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.empty(0, np.int64) for _ in queries]
        scores = [np.empty(0, np.int64) for _ in queries]
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in _COLUMNS)))
        for _, shard in itertools.groupby(rows, key=lambda row: row[0]):
            *_, own_ids, length = next(shard)
            own_ids, length = np.array(own_ids), np.array(length)
            lists = {term: (n, last, most, blocks) for _, term, n, last, most, blocks, _, _ in shard}
            for q, weights in enumerate(queries):
                least = int(scores[q][-1]) if len(scores[q]) == k else 1
                doc, score = _search_shard(lists, length, weights, k, least)
                if len(doc):
                    doc, score = np.append(ids[q], own_ids[doc]), np.append(scores[q], score)
                    top = np.lexsort((doc, -score))[:k]
                    ids[q], scores[q] = doc[top], score[top]
        query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(x) for x in ids])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], names=["query", "doc_id", "score"])

    return run
