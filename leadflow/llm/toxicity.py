"""Toxicity: a chain of linear classifiers over the words of a text.

The labels of a document are predicted one after the other. Every classifier
sees the words and the probabilities of the labels before it. While learning,
those probabilities come from models that have not seen the document
(out-of-fold), so later classifiers learn how far the earlier ones can be
trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import extend, slices, spare_name, word_hashes

#: Labelled documents that the chain learns from at most: half of them positive for the last label, if there are enough.
SAMPLE = 12_000
_FEATURES = 1 << 18
_STEM_BYTES = 5
#: Word classes found in fewer texts of the sample are not learned.
_LEAST_TEXTS = 3
_NO_LETTER = re.compile(r"[\W\d_]+")


@dataclass
class Chain:
    """Weights of every label's classifier: one for each word class, for each earlier label, and a constant."""

    labels: list[str]
    weights: list[np.ndarray]


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word classes of every text, end to end, and where each text's start: whole words and word beginnings."""
    plain = [_NO_LETTER.sub(" ", (t or "").lower()).encode("utf-8", "replace") for t in texts]
    whole, bounds = word_hashes(plain)
    stem, _ = word_hashes(plain, _STEM_BYTES)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    half = np.uint64(_FEATURES // 2)
    both = np.concatenate([whole % half, stem % half + half]).astype(np.int64)
    pairs = np.unique(np.concatenate([text, text]) * _FEATURES + both)
    return pairs % _FEATURES, np.searchsorted(pairs // _FEATURES, np.arange(len(texts) + 1))


def _probability(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[features])])
    z = sums[bounds[1:]] - sums[bounds[:-1]] + earlier @ weights[_FEATURES:-1] + weights[-1]
    return 1 / (1 + np.exp(-z.clip(-30, 30)))


def _fit(features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, y: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Adam over the whole sample.

    Each word class enters with the size of its log-odds between the two groups
    of documents, and rare classes not at all. So words that tell the groups
    apart are learned from few documents, and chance words are not.
    """
    text = np.repeat(np.arange(len(y)), np.diff(bounds))
    inside, everywhere = np.bincount(features, y[text], _FEATURES), np.bincount(features, minlength=_FEATURES)
    odds = np.log((inside + 0.5) / (y.sum() + 1)) - np.log((everywhere - inside + 0.5) / (len(y) - y.sum() + 1))
    surely = np.abs(odds) > 2 / np.sqrt(np.minimum(inside, everywhere - inside) + 0.5 + np.abs(odds) / 4)
    scale = np.concatenate([np.where((everywhere >= _LEAST_TEXTS) & surely, np.abs(odds), 0), np.ones(earlier.shape[1] + 1)])
    weights = np.zeros_like(scale)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    for t in range(1, rounds + 1):
        error = (_probability(weights * scale, features, bounds, earlier) - y) * balance / len(y)
        gradient = np.concatenate([np.bincount(features, error[text], _FEATURES), error @ earlier, [error.sum()]]) * scale + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
    return weights * scale


def learn_chain(docs: DataFrame, labels: DataFrame, chain: list[str], doc_id: str = "doc_id", text: str = "text",
                sample: int = SAMPLE, folds: int = 3, seed: int = 0) -> Chain:
    """Fit the chain on at most ``sample`` labelled documents.

    ``labels`` has a 0/1 column for every name in ``chain``; rows where one of
    them or the id is NULL are left out. The sample is chosen by a hash of the
    id, so it does not depend on the order of the rows. Repeated label rows
    count once. Without labelled documents every probability is 0.5.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(chain)]).dropna().distinct()
    last = f"y{len(chain) - 1}"
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = known.filter(f"{last} = 1").orderBy(order).limit(sample // 2).unionByName(
        known.filter(f"{last} = 0").orderBy(order).limit(sample - sample // 2))  # at most ``sample`` rows of numbers

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, bounds = _features(part.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(features.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, lists], names=[*[f"y{i}" for i in range(len(chain))], "features"])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
            .select(*[f"y{i}" for i in range(len(chain))], "text")
            .mapInArrow(read, ", ".join([*[f"y{i} double" for i in range(len(chain))], "features array<int>"])).toArrow())
    if not rows.num_rows:
        return Chain(list(chain), [np.zeros(_FEATURES + i + 1) for i in range(len(chain))])
    column = rows.column("features").combine_chunks()
    bounds, features = column.offsets.to_numpy().astype(np.int64), column.flatten().to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    fold = np.random.default_rng(seed).permutation(rows.num_rows) % folds
    earlier, weights = np.zeros((rows.num_rows, 0)), []
    for i in range(len(chain)):
        y = rows.column(f"y{i}").to_numpy()
        weights.append(_fit(features, bounds, earlier, y))
        if i + 1 < len(chain):
            unseen = np.zeros(rows.num_rows)
            for k in range(folds):
                learn = np.flatnonzero(fold != k)
                own = np.repeat(fold != k, np.diff(bounds))
                part = np.concatenate([[0], np.cumsum(np.diff(bounds)[learn])])
                model = _fit(features[own], part, earlier[learn], y[learn]) if len(learn) else np.zeros(_FEATURES + i + 1)
                unseen[fold == k] = _probability(model, features, bounds, earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return Chain(list(chain), weights)


def score_toxicity(docs: DataFrame, model: Chain, text: str = "text") -> DataFrame:
    """Add ``p_<label>``, a probability from 0 to 1, for every label of the chain.

    NULL and wordless texts are scored by the classifiers' constants alone,
    and repeated rows alike. Columns of the added names are replaced.
    """
    added = [f"p_{c}" for c in model.labels]
    kept = [c for c in docs.columns if c.lower() not in {a.lower() for a in added}]
    prefix = spare_name(docs.columns, "_c")
    own = {c: f"{prefix}{i}" for i, c in enumerate(kept)}
    rows = docs.select([F.col(c).alias(own[c]) for c in kept])
    body, weights = own[text], [w.astype(np.float32) for w in model.weights]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, body):
                features, bounds = _features(part.column(body).to_pylist())
                earlier = np.zeros((part.num_rows, 0))
                for w in weights:
                    earlier = np.column_stack([earlier, _probability(w.astype(np.float64), features, bounds, earlier)])
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, earlier.T)], names=[*part.schema.names, *[f"p{i}" for i in range(len(weights))]])

    schema = extend(rows.schema, ", ".join(f"p{i} double" for i in range(len(weights))))
    return rows.mapInArrow(judge, schema).select([F.col(own[c]).alias(c) for c in kept] + [F.col(f"p{i}").alias(a) for i, a in enumerate(added)])
