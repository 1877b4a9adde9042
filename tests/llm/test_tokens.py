"""Byte-level BPE and token alignment against the tokenizers' own libraries and a walk over the bytes. All texts are made up."""

import collections
import os
import random

import pytest
import sentencepiece
import tiktoken
import tokenizers

from leadflow.llm import byte_bpe, token_alignment

SCHEMA = "doc_id long, text string, Token_ids string, decoded int"
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
_rng = random.Random(4)
TEXTS = [None, "", " ", "one", "one", "  two  spaces \n\n x\t", "it's 2024, we'll see!!", "naïve Œuvre Łódź 北京 нет १२ 😀́", "a▁b", "<|endoftext|> <s> <0x0A> \x00",
         "one space ends this ", "one after a line \n ",
         "x" * 5000, " " * 3000 + "end", " ".join("".join(_rng.choices("abcdeé ", k=7)) for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, docs, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_BLOCK", 1000)
    monkeypatch.setattr(byte_bpe, "_REMEMBERED", 500)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    got = found.collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        assert r.token_ids == known.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
    assert byte_bpe.decode_ids(spark.createDataFrame([(None,)], "token_ids array<int>"), RANKS).first().decoded is None


def test_every_token_encodes_to_itself():
    ranks = byte_bpe.read_ranks(RANKS)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=byte_bpe.build_model(ranks))
    tokens = sorted(ranks, key=ranks.get)
    assert pieces.encode([byte_bpe.as_letters(t) for t in tokens]) == [[i] for i in range(len(tokens))]


def test_a_batch_of_texts_is_encoded_at_once_and_each_part_only_once(monkeypatch):
    asked = []

    class Recorder(sentencepiece.SentencePieceProcessor):
        def encode(self, parts, **options):
            asked.append(sorted(parts))
            return super().encode(parts, **options)

    model = byte_bpe.build_model(byte_bpe.read_ranks(RANKS))
    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Recorder)
    encode = byte_bpe.text_encoder(model)
    assert len(encode([b"one two", b"", b"two, two one, two", b"one"])) == 4
    assert [parts for parts in asked if parts] == [sorted(byte_bpe.as_letters(part) for part in (b"one", b" two", b"two", b",", b" one"))]


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT, r"\w+ \w+|\s+|[^\s\w]+|\w+"])
def test_white_space_of_all_kinds_splits_like_tiktoken(pattern):
    """Short random texts, some of which end or start with white space where the next one goes on."""
    ranks = byte_bpe.read_ranks(RANKS)
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    letters = [*" " * 8, *"\n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\x00\x7f", *"ab'stre1,.!é«北か—😀\u0301"]
    texts = ["".join(_rng.choices(letters, k=_rng.randrange(12))) for _ in range(20_000)]
    ids = sorted(ranks.values())
    found = byte_bpe.text_encoder(byte_bpe.build_model(ranks), pattern)([t.encode() for t in texts]).to_pylist()
    assert [[ids[i] for i in numbers] for numbers in found] == [known.encode_ordinary(t) for t in texts]


def walk(text: str | None, a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> tuple[list, list]:
    """Groups and links of one text, byte by byte."""
    spaced = f" {text}".encode()
    if not text or any(b"".join(t[i] for i in ids) != spaced for ids, t in ((a, bytes_a), (b, bytes_b))):
        return [], []
    owner_a, owner_b = ([n for n, i in enumerate(ids) for _ in t[i]] for ids, t in ((a, bytes_a), (b, bytes_b)))
    links = sorted(set(zip(owner_a, owner_b)))
    groups, start = [], 0
    for at in range(1, len(spaced) + 1):
        if at == len(spaced) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            groups.append(tuple([ids[n] for n in sorted(set(owner[start:at]))] for ids, owner in ((a, owner_a), (b, owner_b))))
            start = at
    return groups, [(a[x], b[y]) for x, y in links]


@pytest.mark.parametrize("frequent_pairs", [token_alignment.FREQUENT_PAIRS, 50, 0])
def test_alignment(docs, monkeypatch, frequent_pairs):
    """Counts are the same whether pairs travel with the tasks or are joined, and long texts may be cut into parts."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent_pairs)
    monkeypatch.setattr(token_alignment, "_PART_LETTERS", 2000)
    first = tokenizers.Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tables = token_alignment.byte_level_tokens(BYTES), token_alignment.piece_tokens(second)
    want = [walk(t, first.encode(f" {t}", add_special_tokens=False).ids, second.encode(t or ""), *tables) for t in [*TEXTS, TEXTS[5]]]
    count = collections.Counter(pair for _, links in want for pair in set(links))
    best = collections.Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    expected = collections.Counter(
        (";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), len(groups), *(sum(len(g[k]) for g in groups) for k in (0, 1)),
         len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) for groups, links in want)
    rows = token_alignment.score_links(token_alignment.align_tokens(docs, BYTES, PIECES)).collect()
    assert collections.Counter((r.groups, r.n_groups, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) for r in rows) == expected


def test_alignment_of_no_documents(docs):
    assert token_alignment.score_links(token_alignment.align_tokens(docs.limit(0), BYTES, PIECES)).count() == 0
