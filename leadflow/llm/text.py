"""Words of a text and their hashes, as Spark columns and as numpy arrays.

A *word* is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Other blanks, such as the
no-break space, belong to words. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order, as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS + "+"), "")


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text, NULL and empty texts apart. Together with an id it names a document."""
    return F.xxhash64(text, text.isNull())


def spare_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it (in any case)."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def extend(schema: T.StructType, fields: str) -> T.StructType:
    """A schema with more fields at its end, given as DDL text."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(fields).fields])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``most_bytes`` of text (at least one row each), to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def word_hashes(texts: list[bytes | None], first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts (or of the first bytes of each word), and where each text's words start.

    The second array has one entry more than there are texts: text ``i`` owns
    the hashes from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    parts = [t or b"" for t in texts]
    buffer = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    blank = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    edges = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    starts = np.flatnonzero(edges == -1)
    text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    lengths = np.flatnonzero(edges == 1) - starts
    first = np.cumsum(lengths) - lengths
    letters = buffer[~blank].astype(np.uint64)
    at = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
    values = (letters + np.uint64(1)) * powers[at]
    if first_bytes:
        values[at >= first_bytes] = 0
    return mix(np.add.reduceat(values, first)), bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` consecutive word hashes.

    A polynomial in an odd base modulo 2^64. Windows across two texts are
    included; callers drop them with :func:`window_starts`.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k : k + n]
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies inside one text, and the number of that text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - first[text] + bounds[:-1][text], text
