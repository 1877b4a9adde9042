"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The vocabulary is a rank file: one token and its rank on each line, the token
in base64. The driver turns it into a sentencepiece BPE model: every byte
becomes a letter, every token a piece, and a lower rank a higher score, so
sentencepiece merges in the order of the ranks. A text is first split by a
pattern, and each part is encoded separately. A batch of texts is cut into words
on whole Arrow columns, and only words that a task does not remember are split
and encoded. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import codecs
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from leadflow.llm.text import extend, slices

#: How the vocabularies split a text: word endings, letters, digits, other signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts that are encoded at a time, and bytes of words and of their tokens that a task remembers.
_BLOCK, _REMEMBERED = 50_000, 30_000_000
#: Bytes of text that are cut into words at a time, and rows that are decoded at a time.
_BATCH_BYTES, _DECODED_ROWS = 4_000_000, 500
_LETTERS = "".join(map(chr, range(0x100, 0x200)))
#: Whether a letter that starts with this byte is surely no white space. Some white space starts with C2, E1, E2 or E3.
_STARTS_WORD = np.isin(np.arange(256), [*range(0x21, 0x80), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from a rank file on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def as_letters(token: bytes) -> str:
    """One letter for every byte, none of them special to sentencepiece."""
    return codecs.charmap_decode(token, "strict", _LETTERS)[0]


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is the token with the ``i``-th smallest rank."""
    model = sentencepiece_model_pb2.ModelProto()
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=as_letters(token), score=-ranks[token], type=model.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class _Remembered:
    """A function from strings to lists of numbers that works out each distinct string once, while it remembers it."""

    def __init__(self, work_out: Callable[[pa.StringArray], pa.ListArray]):
        self.work_out = work_out
        self.strings, self.lists = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def __call__(self, strings: pa.StringArray) -> pa.ListArray:
        if self.strings.nbytes + self.lists.nbytes > _REMEMBERED:
            self.strings, self.lists = self.strings[:0], self.lists[:0]
        at = pc.index_in(strings, value_set=self.strings)
        new = strings.filter(at.is_null()).dictionary_encode()
        at = pc.replace_with_mask(at, at.is_null(), pc.add(new.indices, pa.scalar(len(self.strings), pa.int32())))
        self.lists = pa.concat_arrays([self.lists, self.work_out(new.dictionary)])
        self.strings = pa.concat_arrays([self.strings, new.dictionary])
        return self.lists.take(at)


def _lists(lengths: np.ndarray, values: np.ndarray | pa.Array, missing: pa.BooleanArray | None = None) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values), mask=missing)


def cut_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, each with the space before it, and the number of each text's first word.

    ``SPLIT`` always starts a part at a space before a letter, digit or sign, so
    it splits the words of a text as it splits the text. The second array has
    one entry more than there are texts.
    """
    joined, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
    letters = np.frombuffer(joined + b"\0", np.uint8).copy()
    letters[bounds[1:] - 1] = 0  # a space that ends a text starts no word
    spaces = np.flatnonzero(letters == 0x20)
    starts = np.zeros(len(letters), bool)
    starts[spaces[_STARTS_WORD[letters[spaces + 1]]]] = True
    starts[bounds] = True
    offsets = np.flatnonzero(starts)
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined))
    return words, np.searchsorted(offsets, bounds)


def text_encoder(model: bytes, pattern: str = SPLIT) -> Callable[[list[bytes]], pa.ListArray]:
    """A function from texts in UTF-8 to the numbers of their pieces.

    Texts are cut into words only for ``SPLIT``; another pattern splits whole texts.
    """
    split, pieces = regex.compile(pattern), sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode_parts(parts: pa.StringArray) -> pa.ListArray:
        found = pieces.encode([as_letters(part.encode()) for part in parts.to_pylist()], num_threads=1)
        return _lists(np.fromiter(map(len, found), np.int32), np.fromiter(itertools.chain.from_iterable(found), np.int32))

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        given = itertools.chain.from_iterable(words.slice(i, _BLOCK).to_pylist() for i in range(0, len(words), _BLOCK))
        parts = ((i, part.group()) for i, word in enumerate(given) for part in split.finditer(word))
        lengths, found = np.zeros(len(words), np.int64), [np.empty(0, np.int32)]
        while block := list(itertools.islice(parts, _BLOCK)):
            owners, texts = zip(*block)
            numbers = part_numbers(pa.array(texts, pa.string()))
            np.add.at(lengths, np.array(owners), numbers.value_lengths().to_numpy())
            found.append(numbers.flatten().to_numpy())
        return _lists(lengths, np.concatenate(found))

    part_numbers, word_numbers = _Remembered(encode_parts), _Remembered(encode_words)

    def encode(texts: list[bytes]) -> pa.ListArray:
        words, bounds = cut_words(texts) if pattern == SPLIT else (pa.array(texts, pa.binary()).cast(pa.string()), np.arange(len(texts) + 1))
        numbers = word_numbers(words)
        return pa.ListArray.from_arrays(numbers.offsets.take(pa.array(bounds)), numbers.values)

    return encode


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT, into: str = "token_ids") -> DataFrame:
    """Add the token ids of every text, as an array of integers.

    NULL and empty texts have no tokens. Strings of special tokens are plain
    text. A column of the added name is replaced. An empty table gives an empty
    result. Workers get the model, some 1 MB for 50,000 tokens, with the task.
    """
    ranks = read_ranks(ranks_path)
    model, ids = build_model(ranks), np.array(sorted(ranks.values()), np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = text_encoder(model, pattern)
        for batch in batches:
            for part in slices(batch, text, _BATCH_BYTES):
                found = encode_text([t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()])
                encoded = part.append_column(into, pa.ListArray.from_arrays(found.offsets, pa.array(ids[found.values.to_numpy()])))
                yield from slices(encoded, text)

    rows = docs.select([c for c in docs.columns if c.lower() != into.lower()])
    return rows.mapInArrow(encode, extend(rows.schema, f"`{into}` array<int>"))


def decode_ids(rows: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that every array of token ids stands for.

    A NULL array gives NULL, an empty one no bytes. An id that is NULL or not
    in the vocabulary fails the job. A column of the added name is replaced.
    """
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                given = part.column(ids)
                pieces = _lists(pc.fill_null(given.value_lengths(), 0).to_numpy(), table.take(given.flatten()), given.is_null())
                yield part.append_column(into, pc.binary_join(pieces, b""))

    kept = rows.select([c for c in rows.columns if c.lower() != into.lower()])
    return kept.mapInArrow(decode, extend(kept.schema, f"`{into}` binary"))
