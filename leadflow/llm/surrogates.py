"""Personal data: replace what identifies a person with surrogates of the same kind and format.

A surrogate is a keyed permutation of the original within all strings of its
format: digits become digits, vowels vowels, and letters stay in their script
and case. A permutation never gives two originals one surrogate, and gives one
original the same surrogate in every document, so people stay distinct and
mentions of one person stay connected without any table of entities. First
names change within a list of names of the same gender, and other names never
change into one of those. Phone numbers change alike however they are written.
Letters outside the listed classes change within their part of the Unicode
table, so names in any alphabet get a surrogate.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import extend, spare_name

#: First names by gender and script; a name is replaced by another one from its own list.
FIRST_NAMES = (
    ("james", "john", "robert", "michael", "david", "thomas", "peter", "paul", "carlos", "pierre", "hans", "luis", "jean", "karl"),
    ("mary", "anna", "linda", "susan", "laura", "julia", "maria", "carmen", "claire", "sophie", "petra", "elena", "marie", "ingrid"),
    ("иван", "алексей", "дмитрий", "сергей", "павел", "николай"),
    ("анна", "мария", "елена", "ольга", "наталья", "татьяна"),
)
#: Letters that may replace each other.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äëïöü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "0123456789",
)
#: Small words inside names, which stay as they are.
PARTICLES = frozenset("af al av bin da de del della den der des di do dos du el ibn la le ten ter van von zu zur".split())
#: Mail providers and reserved names: such a domain says nothing about a person, so it stays.
SHARED_DOMAINS = frozenset("aol example gmail gmx googlemail hotmail icloud live mail outlook proton protonmail qq web yahoo yandex".split())
#: Labels that stand before a country in a domain, as in co.uk.
_SECOND_LEVEL = frozenset("ac co com edu gov net org".split())
_CLASS = {letter: letters for letters in LETTERS for letter in letters}
_HEX = "0123456789abcdef"
_LISTED = {name for names in FIRST_NAMES for name in names}

#: Marks that may stand between the groups of a phone number in badly extracted text.
_GAP = r"[\s#*$%&|!.\-]{0,6}"
#: What may stand between the groups of a phone number that neither a plus nor brackets mark as one.
_SEPARATOR = r"(?: ?[.\-] ?| )"
_TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora"
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x590)) if c.isupper())}]"
_NAME_WORD = r"[^\W\d_]+(?:['’\-](?!s\b)[^\W\d_]+)*"
#: Initials, a first word, and up to three more words or initials with a capital, with particles between them.
_NAME = (rf"(?:{_CAPITAL}\. ?)*{_NAME_WORD}"
         rf"(?: (?:(?:{'|'.join(sorted(PARTICLES))}) ){{0,2}}(?!(?:{_TITLES})\b)(?:{_CAPITAL}\.(?= )|(?={_CAPITAL}){_NAME_WORD})){{0,3}}")
_ENTITY = re.compile(
    r"(?P<email>(?<![\w.+\-])[\w.+\-]+@[\w\-]+(?:\.[\w\-]+)+)"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<!\d)\d(?:[ \-]?\d){12,18}(?!\d))"
    rf"|(?=[\d+(])(?P<phone>\+\d{{1,3}}{_GAP}(?:\(0\){_GAP})?(?:\(?\d{{2,4}}\)?(?:{_GAP}\d{{2,4}}){{2,4}}|\d(?:{_GAP}\d{{2}}){{4}})(?!\d)"
    rf"|(?<!\d)\(\d{{3}}\){_GAP}\d{{3}}{_GAP}\d{{4}}(?!\d)"
    rf"|(?<![\d.\-])(?:1{_SEPARATOR})?\d{{3}}{_SEPARATOR}\d{{3}}{_SEPARATOR}\d{{4}}(?![\d\-]|\.\d)"
    # A leading 0 and 9 to 14 digits in groups with one kind of mark between them; dates have 8.
    r"|(?<![\d.\-])(?=0\d{1,4}(?P<mark>[ ./\-]))(?=0(?:(?P=mark)?\d){8,13}(?!(?P=mark)?\d))0\d{1,4}(?:(?P=mark)\d{2,8})+(?!\d))"
    r"|(?P<taxid>(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-]))"
    rf"|(?=[DFHMS])\b(?:{_TITLES})\.? (?:(?:{_TITLES})\.? )*(?P<name>{_NAME})")
_HINT = re.compile(r"[@\d]")
_WORD = re.compile(r"[^\W\d_]+")


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data in a text, in order.

    A name is found after a form of address. Its other mentions in the text,
    whole or in part, count too if they have a capital: `long` is not Mr Long.
    Single letters do not count, so that Dr A leaves the article alone, but
    initials right before such a mention do. Particles such as `van` stay.
    """
    if not _HINT.search(text) and not any(title in text for title in _TITLES.split("|")):
        return []
    found = [(m.lastgroup, *m.span(m.lastgroup)) for m in _ENTITY.finditer(text)]
    words = {word for kind, a, b in found if kind == "name" for word in _WORD.findall(text[a:b])}
    parts = {word for word in words if len(word) > 1 and word.lower() not in PARTICLES}
    if not parts:
        return found
    forms = {form for part in parts for form in (part[0].upper() + part[1:], part.capitalize(), part.upper())} - set(_TITLES.split("|"))
    every, at = [], 0
    for entity in [*found, ("", len(text), len(text))]:
        fresh = len(every)
        for m in _WORD.finditer(text, at, entity[1]):
            if m[0] in forms:
                start, free = m.start(), every[-1][2] if len(every) > fresh else at
                while start - 3 >= free and text[start - 2 : start] == ". " and text[start - 3] in words:
                    start -= 3
                joined = len(every) > fresh and text[free:start] in (" ", "-")
                every.append(("name", every.pop()[1] if joined else start, m.end()))
        every.append(entity)
        at = entity[2]
    return every[:-1]


def _permute(places: list[int], sizes: list[int], key: bytes, back: bool = False) -> list[int]:
    """A keyed permutation of all tuples with 0 <= places[i] < sizes[i], or its inverse: a Feistel network over the two halves."""
    half = len(places) // 2
    sides = [(places[:half], sizes[:half]), (places[half:], sizes[half:])]
    for turn in reversed(range(8)) if back else range(8):
        (other, _), (own, limits) = sides[turn % 2], sides[1 - turn % 2]
        noise = hashlib.shake_128(key + bytes([turn]) + repr((sizes, other)).encode()).digest(4 * len(own))
        step = [int.from_bytes(noise[4 * i : 4 * i + 4], "big") * (-1 if back else 1) for i in range(len(own))]
        sides[1 - turn % 2] = ([(x + s) % n for x, s, n in zip(own, step, limits)], limits)
    return sides[0][0] + sides[1][0]


def _other(places: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation that leaves no tuple as it is: permute, move one place on by a keyed step, and permute back."""
    if not places or max(sizes) < 2:
        return places
    at = max(range(len(sizes)), key=sizes.__getitem__)
    step = 1 + int.from_bytes(hashlib.shake_128(key + repr(sizes).encode()).digest(4), "big") % (sizes[at] - 1)
    new = _permute(places, sizes, key)
    new[at] = (new[at] + step) % sizes[at]
    return _permute(new, sizes, key, back=True)


@lru_cache(maxsize=100_000)
def _class(letter: str) -> str:
    """The letters that may replace a small letter: a listed class, or its neighbours of the same kind in the Unicode table."""
    if letter in _CLASS or not letter.isalpha():
        return _CLASS.get(letter, "")
    first = ord(letter) // 64 * 64
    near = "".join(c for c in map(chr, range(first, first + 64)) if c.isalpha() and c not in _CLASS and unicodedata.category(c) == unicodedata.category(letter)
                   and c.lower() == c and len(c.upper()) == 1 and c.upper().lower() == c)
    return near if letter in near else ""


def _letters(text: str, key: bytes, alphabet: str | None = None) -> str:
    """Permute the letters and digits of a string; case and marks stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    spots = [(i, own) for i, c in enumerate(low) if c in (own := alphabet or _class(c)) and own]
    new = _other([own.index(low[i]) for i, own in spots], [len(own) for _, own in spots], key)
    out = list(text)
    for (i, own), n in zip(spots, new):
        out[i] = own[n].upper() if text[i] != low[i] else own[n]
    return "".join(out)


def _check_digit(digits: str) -> int:
    double = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in double) % 10


_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_THREE_THREE_FOUR = re.compile(r"(?:1\D+)?(?:\(\d{3}\)\D*\d{3}\D*|\d{3}\D+\d{3}\D+)\d{4}")


def _phone(text: str) -> tuple[str, str]:
    """The country code and the number within the country, the same for all ways to write one phone number.

    Groups of 3, 3 and 4 digits without a country code are North American. The
    country of other numbers without a code is unknown; they have "0" for it.
    """
    digits = re.sub(r"\D", "", text)
    if _THREE_THREE_FOUR.fullmatch(text):
        return "1", digits[-10:]
    if text[0] != "+":
        if not digits.startswith("00"):
            return "0", digits.lstrip("0")
        digits = digits[2:]
    country = _COUNTRY.match(digits)[0]
    number = digits[len(country) :]
    if country == "1":
        return country, number
    short = number.lstrip("0")  # Italian numbers keep their 0 abroad, so it tells them apart
    return country + "0" * (len(number) - len(short)) * (country == "39"), short


def canonical(kind: str, text: str) -> str:
    """The same string for all ways to write one entity."""
    if kind == "phone":
        return "-".join(_phone(text))
    if kind == "address":
        return ".".join(str(int(part)) for part in text.split("."))
    return re.sub(r"\D", "", text) if kind == "card" else text.lower()


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of one entity."""
    key = key + kind.encode()
    if kind == "email":
        name, _, domain = text.partition("@")
        return f"{_letters(name, key)}@{_domain(domain, key)}"
    if kind == "secret":
        new = _letters(text.lower(), key, _HEX)
        return new.upper() if text != text.lower() else new
    if kind == "address":
        return ".".join(map(str, _other([int(p) for p in text.split(".")], [256] * 4, key)))
    if kind == "card":  # a valid check digit stays valid, an invalid one stays off by as much
        digits = re.sub(r"\D", "", text)
        body = _letters(digits[:-1], key)
        new = iter(body + str((_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10))
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "phone":
        country, number = _phone(text)
        least = 0 if country == "1" else 1  # elsewhere a 0 in front would not count as part of the number
        old = [int(d) - least * (i == 0) for i, d in enumerate(number)]
        changed = _other(old, [10 - least * (i == 0) for i in range(len(old))], key)
        kept = re.sub(r"\D", "", text)[: -len(old) or None]
        new = iter([*kept, *(str(d + least * (i == 0)) for i, d in enumerate(changed))])
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "name":
        return _WORD.sub(lambda m: _name_word(m, key), text)
    return _letters(text, key)


def _domain(domain: str, key: bytes) -> str:
    """Permute the labels of a domain, which may name a person or a small firm. Top levels and shared domains stay."""
    labels = domain.split(".")
    last = len(labels) - 1 - (len(labels) > 2 and labels[-2].lower() in _SECOND_LEVEL)
    if labels[last - 1].lower() in SHARED_DOMAINS:
        return domain
    new = [_letters(label, key) for label in labels[:last]]
    while new[-1].lower() in SHARED_DOMAINS:
        new[-1] = _letters(new[-1], key)
    return ".".join([*new, *labels[last:]])


def _name_word(word: re.Match, key: bytes) -> str:
    """The surrogate of one word of a name. Particles and the first letter of names like O'Brien stay."""
    follows = word.string[word.end() : word.end() + 1]
    if word[0].lower() in PARTICLES or len(word[0]) == 1 and follows in ("'", "’"):
        return word[0]
    return _first_name(word[0], key) or _last_name(word[0], key)


def _first_name(word: str, key: bytes) -> str | None:
    for names in FIRST_NAMES:
        if word.lower() in names:
            new = names[_other([names.index(word.lower())], [len(names)], key)[0]]
            return new.upper() if word.isupper() and len(word) > 1 else new.capitalize() if word[0].isupper() else new
    return None


def _last_name(word: str, key: bytes) -> str:
    """Permute the letters until the name is none of the listed first names: still a permutation of all others."""
    new = _letters(word, key)
    while new.lower() in _LISTED:
        new = _letters(new, key)
    return new


def _replace(docs: DataFrame, key: str, text: str, draws: dict[str, int]) -> DataFrame:
    """One pass over the texts. ``draws`` has how often the surrogates of some origins were drawn anew."""
    kept = [c for c in docs.columns if c.lower() != "entities"]
    prefix = spare_name(docs.columns, "_c")
    own = {c: f"{prefix}{i}" for i, c in enumerate(kept)}
    rows = docs.select([F.col(c).alias(own[c]) for c in kept])
    body, secret = own[text], hashlib.sha256(key.encode()).digest()
    entity = pa.struct([("kind", pa.string()), ("origin", pa.string()), ("surrogate", pa.string())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entities = [], []
            for value in batch.column(body).to_pylist():
                parts, found, at = [], [], 0
                for kind, start, end in find_entities(value or ""):
                    old = value[start:end]
                    origin = hashlib.blake2b(canonical(kind, old).encode(), key=secret, digest_size=12).hexdigest()
                    new = surrogate(kind, old, secret + b"again" * draws.get(origin, 0))
                    found.append({"kind": kind, "origin": origin, "surrogate": new})
                    parts += value[at:start], new
                    at = end
                texts.append("".join([*parts, value[at:]]) if found else value)
                entities.append(found)
            columns = [pa.array(texts, pa.string()) if c == body else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(entities, pa.list_(entity))], names=[*batch.schema.names, "entities"])

    schema = extend(rows.schema, "entities array<struct<kind:string,origin:string,surrogate:string>>")
    return rows.mapInArrow(replace, schema).select([F.col(own[c]).alias(c) for c in kept] + ["entities"])


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail addresses, phone, card and tax numbers, IP addresses, secrets and names in every text.

    Adds ``entities``, an array of (kind, origin, surrogate): ``origin`` is a
    keyed hash of the original, so that mentions can be counted without it. The
    same ``key`` gives the same surrogates in every run. A first pass checks that
    no two originals share a surrogate, and draws anew where they do.

    NULL texts stay NULL and texts without entities as they are, both with an
    empty array. Repeated rows are replaced alike. A column named ``entities``
    is replaced. :func:`find_entities` says which names are found.
    """
    draws: dict[str, int] = {}
    while clashing := [r.origin for r in surrogate_clashes(_replace(docs.select(text), key, text, draws)).collect()]:
        draws |= {origin: draws.get(origin, 0) + 1 for origin in clashing}
    return _replace(docs, key, text, draws)


def surrogate_clashes(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original, each with one of its origins: none in a result of :func:`replace_personal_data`."""
    each = replaced.select(F.explode("entities").alias("e")).select("e.kind", F.lower("e.surrogate").alias("surrogate"), "e.origin")
    return each.groupBy("kind", "surrogate").agg(F.min("origin").alias("low"), F.max("origin").alias("origin")).filter("low < origin").drop("low")
