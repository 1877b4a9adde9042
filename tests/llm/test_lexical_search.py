"""Lexical search against scores worked out for every document. All texts are made up."""

import collections
import math
import random
import re

import pytest

from leadflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document's score by the formula, without an index."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, result = collections.Counter(t for _, c in counts for t in c), []
    for item, text in queries:
        found = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return result


@pytest.mark.parametrize("shard_bytes, block, at_once", [(8_000_000, 128, 10_000), (3000, 4, 7)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_bytes, block, at_once):
    for name, value in (("SHARD_BYTES", shard_bytes), ("BLOCK", block), ("QUERIES_AT_ONCE", at_once)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "Éabcd" for b in range(60)]
    usual = [1 / (i + 1) for i in range(len(vocabulary))]
    make = lambda n: rng.choice([" ", ", ", "\x00", "-"]).join(rng.choices(vocabulary, usual, k=n))
    docs = [(i, make(rng.randrange(1, 90))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(50)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,"), (None, docs[3][1]), (7, docs[7][1]), (2003, "c1 " * 70_000), (2004, make(5000))]
    queries = [(i, make(rng.randrange(1, 30))) for i in range(15)] + [(20, None), (21, "?"), (22, "unheard"), (None, "C1 c1 a0"), (3, docs[3][1]), (3, docs[3][1])]
    index, n_docs = lexical_search.index_texts(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3))
    got = lexical_search.search(index, n_docs, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(best(docs, queries, 20))


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    query = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert lexical_search.search(*lexical_search.index_texts(none), query).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.search(*lexical_search.index_texts(some), query.limit(0)).count() == 0


def test_long_text_is_counted_whole():
    text = "Ab cd " * 500_000
    assert lexical_search.count_terms(text) == {b"ab": 500_000, b"cd": 500_000}
