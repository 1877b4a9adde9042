"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its three letters' vectors, each rotated by its place, so the order of the
letters counts. The sum of a text's trigram vectors is the text's profile, and
the sum over all texts of a language is the language's prototype. A text gets
the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import extend, slices, spare_name

#: The vector length. Cosines of unrelated profiles stay within about 1 / sqrt(DIMENSIONS) of 0.
DIMENSIONS = 1024
_LETTERS = 64
_NO_LETTER = re.compile(r"[\W\d_]+")

#: Language of texts without a letter.
UNDETERMINED = "und"


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, and the number of the text of each. Runs of other characters are one gap.

    The letters a to z have classes of their own; other letters share the remaining ones.
    """
    lettered = [t if any(map(str.isalpha, t or "")) else "" for t in texts]  # numbers such as a half are words to _NO_LETTER
    plain = [f" {_NO_LETTER.sub(' ', t.lower()).strip()} " for t in lettered]
    points = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    letters = np.where(points == 32, 0, np.where((points >= 97) & (points <= 122), points - 96, 27 + points * 2654435761 % 4294967296 % (_LETTERS - 27)))
    codes = (letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:]
    text = np.repeat(np.arange(len(plain)), [len(p) for p in plain])
    inside = (text[:-2] == text[2:]) & (letters[1:-1] + letters[:-2] + letters[2:] > 0)
    return codes[inside], text[:-2][inside]


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_LETTERS, DIMENSIONS))
    first, second, third = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors
    return first[codes // _LETTERS**2] * second[codes // _LETTERS % _LETTERS] * third[codes % _LETTERS]


def learn_prototypes(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, list[float]]:
    """The prototype vector of every language in ``docs``, scaled to length 1.

    All texts count in full. Rows without a language, and texts without a
    letter, teach nothing; without any usable row the result is empty. What
    reaches the driver is one vector for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, which = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
                codes, at = _trigrams(part.column("text").to_pylist())
                pairs, n = np.unique(which[at] * _LETTERS**3 + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[pairs // _LETTERS**3], pa.string()), pa.array(pairs % _LETTERS**3), pa.array(n)], names=["lang", "code", "n"])

    def bundle(group: pa.Table) -> pa.Table:
        codes, n = group.column("code").to_numpy(), group.column("n").to_numpy().astype(np.float64)
        total = np.zeros(DIMENSIONS)
        for a in range(0, len(codes), 10_000):
            total += n[a : a + 10_000] @ _trigram_vectors(codes[a : a + 10_000])
        return pa.table({"lang": group.column("lang")[:1], "vector": pa.array([total / max(np.linalg.norm(total), 1e-9)], pa.list_(pa.float64()))})

    counts = (docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
              .mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    return {r["lang"]: r["vector"] for r in counts.groupBy("lang").applyInArrow(bundle, "lang string, vector array<double>").collect()}


def identify_language(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the most similar language, and ``score``, its cosine (0 to 1).

    Texts that are NULL or have no letter get ``und`` and 0, as does every text
    if there are no prototypes. Ties go to the first language in alphabetical
    order. Columns named ``lang_pred`` or ``score`` are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    prefix = spare_name(docs.columns, "_c")
    own = {c: f"{prefix}{i}" for i, c in enumerate(kept)}
    rows = docs.select([F.col(c).alias(own[c]) for c in kept])
    body = own[text]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, body):
                codes, at = _trigrams(part.column(body).to_pylist())
                known, code = np.unique(codes, return_inverse=True)
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                if len(known) and names:
                    pairs, n = np.unique(at * len(known) + code, return_counts=True)
                    counts = np.zeros((part.num_rows, len(known)), np.float32)
                    counts.reshape(-1)[pairs] = n
                    profiles = counts @ _trigram_vectors(known).astype(np.float32)
                    length = np.linalg.norm(profiles, axis=1)
                    cosine = profiles @ matrix.T / np.maximum(length, 1e-9)[:, None]
                    lettered = counts.any(axis=1)
                    best = np.where(lettered, cosine.argmax(axis=1), -1)
                    score = np.where(lettered, cosine.max(axis=1).clip(0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([names[b] if b >= 0 else UNDETERMINED for b in best]), pa.array(score.astype(np.float64))],
                    names=[*part.schema.names, "lang_pred", "score"])

    schema = extend(rows.schema, "lang_pred string, score double")
    return rows.mapInArrow(judge, schema).select([F.col(own[c]).alias(c) for c in kept] + ["lang_pred", "score"])
