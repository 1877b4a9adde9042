"""Cross-tokenizer alignment: which tokens of two vocabularies stand for the same bytes of a text.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model. Both encode
a text with one space before it. Python tasks work on whole Arrow columns:
flattened token lists with the number of each token's text, running sums of the
token lengths within a text, and a hash join of both tokenizers' tokens on the
text and the byte where they end. Pairs of overlapping tokens are counted in
each batch, and Spark adds the counts up.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.llm.byte_bpe import SPLIT
from leadflow.llm.text import extend, slices
from leadflow.sources.storage import work_dir

#: Pairs whose counts every task may hold, some 30 bytes each. Counts of rarer pairs are joined by Spark.
FREQUENT_PAIRS = 250_000
#: Letters that are encoded and aligned at a time, and distinct words whose pieces a task remembers.
_PART_LETTERS, _REMEMBERED = 500_000, 300_000
#: No token of either kind reaches across a single space between two words.
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
#: The first space after another letter. A piece can hold spaces at its start only, so none reaches across.
#: A space that ends the text stays with its word, as no word after it would bring it back.
_PIECE_START = re.compile(r"(?<=[^ ]) (?!\Z)")


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE, from a tokenizer file in JSON on the driver.

    Ids must follow the order of the merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in model["added_tokens"]}
    vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    order = [vocabulary[left + right] for left, right in merges]
    if order != sorted(order):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[letter] for letter in token)
    return tokens


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; none for control signs. Pieces must hold spaces at their start only."""
    def token(i: int) -> bytes:
        if pieces.is_byte(i):
            return bytes([int(pieces.id_to_piece(i)[1:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    tokens = [token(i) for i in range(pieces.vocab_size())]
    if any(b" " in t.lstrip(b" ") for t in tokens):
        raise ValueError("a piece has a space after another letter")
    return tokens


class _Aligner:
    """Both tokenizers, and the alignment of a list of texts with them."""

    def __init__(self, tokens_a: list[bytes], model_b: bytes):
        self.bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens_a) if t}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.tokens = {"a": pa.array(tokens_a, pa.binary()), "b": pa.array(piece_tokens(self.pieces), pa.binary())}
        self.known: dict[str, bytes] = {}

    def encode_a(self, texts: list[str]) -> pa.ListArray:
        found = [self.bpe.encode_to_numpy(f" {t}") for t in texts]
        return _lists([len(f) for f in found], pa.array(np.concatenate(found).astype(np.int32)))

    def encode_b(self, texts: list[str]) -> pa.ListArray:
        """Words that a task remembers are not encoded again; the model puts the space before each word back."""
        found = []
        for text in texts:
            words = _PIECE_START.split(text)
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            new = [w for w in words if w not in self.known]
            self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.pieces.encode(new, num_threads=1)))
            found.append(b"".join([self.known[w] for w in words]))
        return _lists([len(f) // 4 for f in found], pa.array(np.frombuffer(b"".join(found), np.int32)))

    def ends(self, lists: pa.ListArray, spaced: pa.Array, name: str) -> tuple[pa.Table, pa.Array]:
        """Every token under its text and the byte where it ends there, and which texts the tokens spell out."""
        ids, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
        spelled = self.tokens[name].take(ids)
        total = pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64())).to_numpy()
        before = np.concatenate([[0], total])[lists.offsets.to_numpy()]
        same = pc.equal(pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelled), b""), spaced)
        key = pc.add(pc.shift_left(text, 40), pa.array(total - before[text.to_numpy()]))
        return pa.table({"end": key, name: ids}), same

    def align(self, texts: list[str]) -> tuple[pa.Table, np.ndarray]:
        """One row for every byte at which a token ends (``text``, ``a``, ``b``), and which texts are spelled out by both."""
        spaced = pa.array([f" {t}".encode() for t in texts], pa.binary())
        (ends_a, same_a), (ends_b, same_b) = self.ends(self.encode_a(texts), spaced, "a"), self.ends(self.encode_b(texts), spaced, "b")
        both = ends_a.join(ends_b, "end", join_type="full outer", use_threads=False).sort_by("end")
        return both.append_column("text", pc.shift_right(both["end"], 40)).drop_columns("end"), pc.and_(same_a, same_b).to_numpy(zero_copy_only=False)


def _lists(lengths: list[int] | np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)


def _parts(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts, and long texts in parts, a bounded number of letters at a time, with the number of each part's text.

    Parts can be encoded separately; the space between two parts belongs to the second.
    """
    owners, parts, letters = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = _BETWEEN_WORDS.search(text, start + _PART_LETTERS)
            owners.append(i)
            parts.append(text[start : cut.start()] if cut else text[start:])
            letters += len(parts[-1])
            start = cut.end() if cut else len(text)
            if letters >= _PART_LETTERS:
                yield owners, parts
                owners, parts, letters = [], [], 0
    if parts:
        yield owners, parts


def _groups(a: pa.Array, b: pa.Array, lengths: np.ndarray) -> tuple[pa.Array, ...]:
    """For every text its number of tokens of both kinds, its number of groups, and the groups.

    A group is what both tokenizers have between two bytes at which tokens of both end.
    """
    here = [x.is_valid().to_numpy(zero_copy_only=False) for x in (a, b)]
    before = [np.concatenate([[0], np.cumsum(valid)]) for valid in here]
    texts = np.concatenate([[0], np.cumsum(lengths)])
    bounds = np.concatenate([[0], np.flatnonzero(here[0] & here[1]) + 1])
    sides = [pc.binary_join(_lists(np.diff(n[bounds]), x.drop_null().cast(pa.string())), ",") for x, n in zip((a, b), before)]
    groups = np.diff(np.searchsorted(bounds, texts))
    written = pc.binary_join(_lists(groups, pc.binary_join_element_wise(*sides, "|")), ";")
    return *(pa.array(np.diff(n[texts])) for n in before), pa.array(groups), written


def _pairs(a: pa.Array, b: pa.Array, lengths: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """For every text, its distinct pairs of overlapping tokens, and how often each occurs.

    Two tokens overlap up to the byte where the first of them ends, so there is one pair for each such byte.
    """
    first, second = (pc.fill_null_backward(x).cast(pa.int64()) for x in (a, b))
    text = pa.array(np.repeat(np.arange(len(lengths)), lengths))
    found = pa.table({"text": text, "pair": pc.add(pc.shift_left(first, 32), second)}).group_by(["text", "pair"], use_threads=False).aggregate(
        [([], "count_all")]).sort_by("text").combine_chunks()
    sizes = np.bincount(found["text"].to_numpy(), minlength=len(lengths))
    return tuple(_lists(sizes, pa.concat_arrays([pa.array([], pa.int64()), *found[c].chunks])) for c in ("pair", "count_all"))


def _few(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of a bounded number of documents, because of their long lists."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts with both tokenizers and align the tokens.

    One row per document: ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``, the
    numbers of tokens and groups; ``groups``, the ids of both tokenizers between
    two bytes at which tokens of both end, such as ``1,2|3;4|5`` for the tokens 1
    and 2 of A beside 3 of B, then 4 beside 5; ``pairs``, the distinct pairs of
    tokens with a byte in common, each the id of A times 2^32 plus the id of B;
    and ``times``, how often each pair occurs in the text.

    NULL and empty texts have no tokens, nor have texts that one of the
    tokenizers does not spell out exactly. Repeated rows are rows of their own,
    and ids may be NULL. An empty table gives an empty result. A task needs
    about 50 bytes of memory for each byte of its longest text.
    """
    tokens_a = byte_level_tokens(byte_bpe_path)
    with open(piece_model_path, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(tokens_a, model)
        for batch in batches:
            for part in slices(batch, "text", _PART_LETTERS):
                owner, ends, wrong = [np.empty(0, np.int64)], [[pa.array([], pa.int32())], [pa.array([], pa.int32())]], []
                for owners, parts in _parts(part.column("text").to_pylist()):
                    found, same = aligner.align(parts)
                    owner.append(np.array(owners)[found["text"].to_numpy()])
                    ends[0] += found["a"].chunks
                    ends[1] += found["b"].chunks
                    wrong += np.array(owners)[~same].tolist()
                owner = np.concatenate(owner)
                right = ~np.isin(owner, wrong)
                lengths = np.bincount(owner[right], minlength=part.num_rows)
                a, b = (pa.concat_arrays(x).filter(pa.array(right)) for x in ends)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_groups(a, b, lengths), *_pairs(a, b, lengths)],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return given.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many documents two tokens overlap: ``pair``, ``n``, and ``best``.

    ``best`` marks the pairs with the highest count of their A token, ties included.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches, 5000):
            yield from pa.table({"pair": pc.list_flatten(batch.column("pairs"))}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]).rename_columns(["pair", "n"]).to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for every token of B
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_a))


def _least_frequent_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for size in sizes:
        total += size["count"]
        if total > most:
            break
        least = 1 << size["power"]
    return least


def score_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each document's token pairs are, instead of ``pairs`` and ``times``.

    ``n_links`` counts the pairs of overlapping tokens, repeats included, and
    ``count_sum`` adds up in how many documents each of them occurs. ``n_best``
    counts the links whose pair is the most usual one of its A token.

    The rows are first written, to a folder of this run under
    ``spark.checkpoint.dir``, so that texts are encoded once; leave out columns
    that are not needed. Counts of frequent pairs travel with the tasks. All
    others are joined by pair, and none of them has more than its even share of
    the rows.
    """
    spark = aligned.sparkSession
    path = f"{work_dir(spark)}/leadflow/token_alignment/{uuid.uuid4().hex}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.schema(extend(aligned.schema, "row long")).parquet(path)
    counts = count_pairs(aligned).checkpoint()
    least = _least_frequent_count(counts, FREQUENT_PAIRS)
    frequent, rare = counts.filter(F.col("n") >= least).toArrow(), counts.filter(F.col("n") < least)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.combine_chunks()
        for batch in _few(batches):
            rows, pairs = batch.column("row"), batch.column("pairs")
            links = pa.table({"row": rows.take(pc.list_parent_indices(pairs)), "pair": pc.list_flatten(pairs),
                              "times": pc.list_flatten(batch.column("times"))})
            at = pc.index_in(links["pair"], value_set=known["pair"])
            none = pa.array(np.zeros(len(rows), np.int64))  # a row for documents without links too
            sums = pa.concat_tables([
                pa.table({"row": rows, "n_links": none, "n_best": none, "count_sum": none}),
                pa.table({"row": links["row"], "n_links": links["times"], "n_best": pc.multiply(links["times"], known["best"].take(at).cast(pa.int64())),
                          "count_sum": pc.multiply(links["times"], known["n"].take(at))})],
            ).group_by("row", use_threads=False).aggregate([(c, "sum") for c in ("n_links", "n_best", "count_sum")])
            # A pair of its own for every document, so that these rows spread evenly over the join.
            yield from pa.table({"row": sums["row"], "pair": pc.subtract(-1, sums["row"]), "times": none, "n_links": sums["n_links_sum"],
                                 "n_best": sums["n_best_sum"], "count_sum": sums["count_sum_sum"]}).to_batches()
            others = links.filter(at.is_null())
            none = pa.array(np.zeros(len(others), np.int64))
            yield from pa.table([*others.columns, none, none, none], names=[*others.column_names, "n_links", "n_best", "count_sum"]).to_batches()

    parts = aligned.select("row", "pairs", "times").mapInArrow(score, "row long, pair long, times long, n_links long, n_best long, count_sum long")
    if not rare.isEmpty():
        parts = parts.join(rare, "pair", "left").select(
            "row", "n_links", (F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            (F.col("count_sum") + F.coalesce(F.col("n") * F.col("times"), F.lit(0))).alias("count_sum"))
    scores = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return aligned.drop("pairs", "times").join(scores, "row").drop("row")
