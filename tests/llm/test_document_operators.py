"""The document operators against brute-force versions, on small tables with odd rows. All texts are made up."""

import collections
import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadflow.llm import (
    decontamination, language_id, mixing, near_duplicates, quality_rules, sharding, substring_dedup, surrogates, toxicity, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, Words string, _c0 int"


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


BASE, PASSAGE = prose(1, 120), prose(2, 60)
ROWS = [
    (0, BASE, "en"), (1, BASE, "en"), (2, BASE.replace("w", "v", 1), "en"), (3, f"{prose(3, 90)} {PASSAGE}", "de"),
    (4, f"{PASSAGE}\n{prose(4, 80)}\n{PASSAGE}", None), (5, None, "en"), (6, "", "en"), (7, " \t\n", "en"), (8, "three short words", "en"),
    (8, "three short words", "en"), (None, prose(5, 70), "fr"), (9, "a b " * 60, "en"), (9, prose(6, 25), "en"),
    (12, PASSAGE, "en"), (12, PASSAGE, "en"), (10, prose(7, 20_000), "en"), (11, "same line here\nsame line here\n\nother #$", "en"), (12, "x" * 100_000, "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, empty):
    got = {(r.doc_id, r.text): r.measures for r in quality_rules.measure_quality(docs).collect()}
    for doc_id, text, _ in ROWS:
        w = WORD.findall(text or "")
        grams = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        m = got[doc_id, text]
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert (m.word_chars, m.n_symbols) == (sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""))
    assert quality_rules.keep_good(empty).count() == 0
    kept = quality_rules.keep_good(docs, (quality_rules.Rule("n_words", least=3, most=3),))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [8, 8]


def test_substring_dedup(docs, empty):
    first, want = {}, collections.Counter()
    for doc_id, text, _ in sorted(set(ROWS), key=lambda r: (r[0] is None, r[0] or 0)):
        w, gone = WORD.findall(text or ""), set()
        for i in range(len(w) - 19):
            if first.setdefault(tuple(w[i : i + 20]), (doc_id, text, i)) != (doc_id, text, i):
                gone.update(range(i, i + 20))
        kept = None if text is None else " ".join(x for i, x in enumerate(w) if i not in gone)
        want[doc_id, kept, len(w), len(gone)] += ROWS.count((doc_id, text, _))
    got = substring_dedup.remove_repeats(docs)
    assert collections.Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_common_phrases_are_no_anchors(spark, monkeypatch):
    """One phrase in every document: its documents spread over many anchors, and the result stays that of brute force."""
    phrase = prose(50, 12)
    texts = [f"{prose(100 + i, 40)} {phrase} {prose(400 + i, 40)}" for i in range(200)] + [f"x {PASSAGE} y", f"z {PASSAGE}", " ".join(PASSAGE.split()[:30])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(substring_dedup, "COMMON_COUNT", 50)
    common = substring_dedup.common_phrases(rows, "text")
    assert 8 <= common.sum() < 20
    batch = pa.RecordBatch.from_pydict({"id": list(range(200)), "key": [0] * 200, "text": texts[:200]})
    most = [collections.Counter(substring_dedup._runs(batch, 20, c).column("anchor").to_pylist()).most_common(1)[0][1] for c in (common & False, common)]
    assert most[0] > 100 and most[1] < 20
    want = {r.doc_id: (r.text, r.n_removed) for r in substring_dedup.remove_repeats(rows).collect()}
    for count in (-1, 10**9):  # all phrases are common, or none
        monkeypatch.setattr(substring_dedup, "COMMON_COUNT", count)
        monkeypatch.setattr(substring_dedup, "COMMON_SHARE", 0 if count < 0 else 4)
        assert {r.doc_id: (r.text, r.n_removed) for r in substring_dedup.remove_repeats(rows).collect()} == want
    assert want[200][1] == 0 and want[201] == ("z", 60) and want[202] == ("", 30) and sum(n for _, n in want.values()) == 90


def test_near_duplicates(docs, empty):
    got = {(r.doc_id, r.n_links): r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i, 2] for i in (0, 1, 2)] == [0, 0, 0]
    assert got[8, 1] == 8 and got[5, 0] == 5 and got[6, 0] == 6 and got[None, 0] is None
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or -1 for r in kept.collect()).count(1) == 0
    assert kept.count() == len(ROWS) - 4  # copies 1 and 2, and one each of the repeated rows 8 and 12
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_stays_of_a_class_without_ids(spark):
    rows = spark.createDataFrame([(None, BASE, 1), (None, f"{BASE} end", 2), (None, PASSAGE, 3), (7, None, 4)], "doc_id long, text string, _class int")
    left = [r.text for r in near_duplicates.keep_one_of_each(rows).collect()]
    assert len(left) == 3 and PASSAGE in left and None in left


def test_near_duplicates_in_blocks_match_all_pairs(spark, monkeypatch):
    """A group larger than a block is compared block by block with the same links."""
    rng, texts = random.Random(0), []
    for _ in range(60):
        w = BASE.split()
        for _ in range(rng.randrange(6)):
            w[rng.randrange(len(w))] = f"n{rng.randrange(10_000)}"
        texts.append(" ".join(w))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    want = [sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 1500)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.n_links for r in got.orderBy("doc_id").collect()] == want


def test_pages_of_one_template_form_no_group(spark, monkeypatch):
    """Texts that share half their words meet in some band, but are not compared; near copies among them keep their links."""
    template = [prose(60 + i, 10) for i in range(6)]
    texts = [" ".join(f"{t} {prose(1000 + 7 * i + k, 10)}" for k, t in enumerate(template)) for i in range(600)]
    texts += [f"{t} end" for t in texts[:20]]
    groups = []
    monkeypatch.setattr(near_duplicates, "connect", lambda members, own=near_duplicates.connect: groups.append(own(members)) or groups[-1])
    for block in (near_duplicates.BLOCK_SIGNATURES, 2):
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
        got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.doc_id for r in got.filter("n_links = 1").collect()} == {*range(20), *range(600, 620)} and got.filter("n_links > 1").isEmpty()
        assert groups[-2].groupBy("label").count().agg(F.max("count")).first()[0] == 2


def test_signatures_reach_the_recall():
    least = near_duplicates.least_matches(0.8, 0.9995)
    rng = random.Random(1)
    assert 35 < least < 45 and sum(sum(rng.random() < 0.8 for _ in range(64)) < least for _ in range(20_000)) < 25


def test_an_empty_block_adds_no_links(spark, monkeypatch):
    """Two near copies that are too long for one block have one link each, also if they fall into the same block."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 150)
    texts = [t for i in range(12) for t in (prose(30 + i, 120), f"{prose(30 + i, 120)} end")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.n_links for r in got.orderBy("doc_id").collect()] == [1] * len(texts)


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= 200


@pytest.mark.parametrize("broadcast_rows", [0, decontamination.BROADCAST_ROWS])
def test_decontamination(spark, docs, empty, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    items = [(1, PASSAGE.upper()), (2, "three short"), (3, None), (4, prose(99, 40)), (None, BASE[:200]), (1, PASSAGE.upper())]
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids, r.contaminated) for r in found.collect()}
    assert got[3, 150] == (60, ["1"], True) and got[4, 200] == (120, ["1"], True)
    assert got[8, 3] == (2, ["2"], True) and got[5, 0] == (0, [], False) and got[10, 20_000] == (0, [], False)
    assert got[0, 120][0] > 0 and got[0, 120][1] == []
    assert found.count() == len(ROWS)
    items = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.find_benchmark_text(empty, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(ROWS)


def test_one_word_in_twenty_is_contaminated(spark):
    """The bound itself counts: 13 hit words of 260, but not of 261."""
    passage = prose(20, 13)
    rows = spark.createDataFrame([(n, f"{passage} {prose(21, n - 13)}") for n in (260, 261)], "doc_id long, text string")
    found = decontamination.find_benchmark_text(rows, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.contaminated) for r in found.collect()} == {260: (13, True), 261: (13, False)}


def test_sharding(docs, empty):
    got = sharding.shard_evenly(docs, 5).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert collections.Counter((r.doc_id, r.text, r.lang) for r in got) == collections.Counter(ROWS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4, 4]
    assert sharding.shard_evenly(empty, 5).count() == 0


def test_deal_matrix_keeps_both_margins():
    for sizes in ([7, 0, 12], [3_000_000_000, 5, 2_000_000_001]):
        matrix = sharding.deal_matrix(sizes, 4, seed=1)
        columns = [sum(row[j] for row in matrix) for j in range(4)]
        assert [sum(row) for row in matrix] == sizes and max(columns) - min(columns) <= 1


def test_url_filter(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PART_PAGES", 40)
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("a-b.com", "/", "block"), (None, "/", "block")]
    urls = [None, "", "no scheme", "https://EXAMPLE.com/en/x?q#f", "http://www.example.com/en/", "http://example.com/fr/", "ftp://notexample.com/en/",
            "http://x.a-b.com/1", "http://com/", "http://example.org/en/", "http://com"] + ["http://hot.example.com/en/1"] * 200
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        assert got[i] == (host, path, *max(fits, default=(0, None, "allow"))[1:])


def test_language(spark, docs, empty):
    rng = random.Random(3)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(i, make("aeioubcd" if i % 2 else "xyzwvuts", 30), "one" if i % 2 else "two") for i in range(40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_prototypes(known.filter("doc_id < 20"))
    got = language_id.identify_language(known.filter("doc_id >= 20"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, model).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" and len(odd) == 14
    signs = spark.createDataFrame([(1, "½ ² ٣ 7_"), (2, "½ a ²"), (3, "一")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify_language(signs, model).orderBy("doc_id").collect()] == [True, False, False]
    assert language_id.learn_prototypes(empty) == {} and language_id.identify_language(empty, {}).count() == 0


def test_toxicity(spark, empty):
    rng = random.Random(4)
    bad = ["grumble", "snarl", "growl", "hiss"]
    rows = [(i, " ".join([prose(i, 40, 200), *(rng.sample(bad, 2) if i % 5 == 0 else [])])) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    chain = toxicity.learn_chain(docs, labels, ["quality", "toxic"])
    got = {r.doc_id: r.p_toxic for r in toxicity.score_toxicity(docs, chain).collect()}
    right = sum((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195 and got[900] < 0.5 and got[901] < 0.5
    assert toxicity.score_toxicity(empty, toxicity.learn_chain(empty, labels, ["toxic"])).count() == 0


@pytest.mark.parametrize("driver_cells", [0, mixing.DRIVER_CELLS])
def test_raking_reaches_all_marginals(spark, docs, empty, monkeypatch, driver_cells):
    monkeypatch.setattr(mixing, "DRIVER_CELLS", driver_cells)
    cells = spark.createDataFrame([(s, t, 10.0 + 7 * i) for i, (s, t) in enumerate((s, t) for s in "abc" for t in "xy")], "s string, t string, tokens double")
    targets = {"s": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "s string, share double"),
               "t": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "t string, share double")}
    raked = mixing.rake(cells, targets).toPandas()
    total = raked["tokens"].sum()
    assert raked.groupby("s")["weight"].sum().div(total).round(2).tolist() == [0.5, 0.3, 0.2]
    assert raked.groupby("t")["weight"].sum().div(total).round(2).tolist() == [0.6, 0.4]
    sized = docs.withColumn("n", F.length("text"))
    mixed = mixing.mix_sources(sized, ["lang"], "n", power=1.0)  # the shares as they are: every document stays
    assert mixed.count() == len(ROWS) and {r.weight for r in mixed.select(F.round("weight", 6).alias("weight")).collect()} == {1.0}
    assert mixing.add_topic(empty, mixing.learn_topics(empty)).count() == 0
    assert mixing.mix_sources(empty.withColumn("n", F.lit(1)), ["lang"], "n").count() == 0


def test_topics_are_learned_from_all_documents(spark):
    """Copies of one text count as often as they occur, and only blank texts are left out."""
    text = F.when(F.col("id") % 3 == 0, "copied words").when(F.col("id") % 100 == 1, " ").otherwise(F.concat(F.lit("own word"), "id"))
    rows = spark.range(9000).select(text.alias("text"))
    assert sum(mixing.learn_topics(rows).summary.clusterSizes) == rows.filter("text != ' '").count() > 8900


def test_repeated_documents_reach_the_targets(spark):
    """A source with a tenth of the tokens gets half of them: its documents come 5 times, the others 5 times in 9."""
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(7).alias("n"))
    even = {"source": spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, share double")}
    got = {r.source: r["count"] for r in mixing.mix_sources(rows, ["source"], "n", even, repeat=True).groupBy("source").count().collect()}
    assert abs(got["small"] - 2000) < 50 and abs(got["large"] - 2000) < 150
    part = {"source": spark.createDataFrame([("small", 0.25), ("large", 0.75)], "source string, share double")}
    times = [r["count"] for r in mixing.mix_sources(rows, ["source"], "n", part, repeat=True).filter("source = 'small'").groupBy("id").count().collect()]
    assert len(times) == 400 and set(times) == {2, 3} and abs(sum(times) - 1000) < 50


def test_surrogates(spark, docs, empty):
    text = "Mail jo.12@mail.example.com or JO.12@mail.example.com, call +1 (555) 555-0100 or +1### (555)*** 555-0100, card 4111111111111111, host 10.1.2.3, Mrs Anna Weber."
    rows = spark.createDataFrame([(1, text), (2, "jo.12@mail.example.com jo.13@mail.example.com"), (3, None), (4, "plain 12 words"), (1, text)], "doc_id long, text string")
    replaced = surrogates.replace_personal_data(rows, "made-up key")
    got = replaced.orderBy("doc_id").collect()
    found = [(e.kind, e.surrogate) for e in got[0].entities]
    assert [k for k, _ in found] == ["email", "email", "phone", "phone", "card", "address", "name"]
    assert got[0] == got[1] and not any(x in got[0].text for x in ("jo.12", "JO.12", "555-0100", "4111111111111111", "10.1.2.3", "Anna", "Weber"))
    assert found[0][1].lower() == found[1][1].lower() == got[2].entities[0].surrogate != got[2].entities[1].surrogate
    assert re.sub(r"\D", "", found[2][1]) == re.sub(r"\D", "", found[3][1])
    assert surrogates._check_digit(found[4][1][:-1]) == int(found[4][1][-1])
    assert got[3].text is None and got[4].text == "plain 12 words"
    assert surrogates.surrogate_clashes(replaced).count() == 0
    assert surrogates.replace_personal_data(empty, "k").count() == 0
    assert surrogates.replace_personal_data(docs, "k").columns == [*docs.columns, "entities"]


def test_every_mention_of_a_name_is_replaced(spark):
    """People and numbers are made up."""
    texts = ["Weber? Mrs Anna Weber called. Anna Weber left; WEBER is back, Anna's long web too.", "Anna met Herr Dr. Long for long.", "Weber alone"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    first, last = rows[0].entities[1].surrogate.split(" ")
    assert rows[0].text == f"{last}? Mrs {first} {last} called. {first} {last} left; {last.upper()} is back, {first}'s long web too."
    assert "Long" not in rows[1].text and rows[1].text.startswith("Anna met Herr Dr. ") and rows[1].text.endswith(" for long.")
    assert rows[2].text == texts[2] and len(rows[0].entities) == 5


@pytest.mark.parametrize("text, kept", [
    ("Mr O'Brien called", "Mr O'{} called"),
    ("Mrs Anna Maria Weber called", "Mrs {} {} {} called"),
    ("Dr Anna-Maria Weber-Klein's car", "Dr {}-{} {}-{}'s car"),
    ("Mr. J. Smith left. Smith or J. Smith", "Mr. {}. {} left. {} or {}. {}"),
    ("Herr Ludwig van der Berg rief an", "Herr {} van der {} rief an"),
    ("Mr John F. Kerry Mrs Weber", "Mr {} {}. {} Mrs {}"),
    ("Mr 王伟 called", "Mr {} called"),
    ("Mr Łukasz Żak called", "Mr {} {} called"),
    ("张伟@example.com", "{}@example.com"),
    ("anna@annaweber.com", "{}@{}.com"),
    ("anna@shop.annaweber.co.uk", "{}@{}.{}.co.uk"),
])
def test_whole_names_are_replaced(text, kept):
    """People are made up. What stands for ``{}`` changes in every letter group; the rest stays."""
    new, at = "", 0
    for kind, a, b in surrogates.find_entities(text):
        new, at = f"{new}{text[at:a]}{surrogates.surrogate(kind, text[a:b], b'key')}", b
    new += text[at:]
    form = re.escape(kept).replace(r"\{\}", r"([^\W\d_]+)")
    old, changed = re.fullmatch(form, text).groups(), re.fullmatch(form, new).groups()
    assert all(a != b and len(a) == len(b) or a.lower() in surrogates._LISTED and a != b for a, b in zip(old, changed)), new
    assert len(set(zip(old, changed))) == len(set(old))


def test_letters_of_all_alphabets_are_permuted():
    """One-letter strings of every letter class: no two share a surrogate."""
    for start in (0x100, 0x4E00, 0x5D0, 0x3040, 0x10A0, 0xAC00):
        letters = [c for c in map(chr, range(start, start + 128)) if c.isalpha() and c.lower() == c]
        new = [surrogates._letters(c, b"key") for c in letters]
        assert len(set(new)) == len(letters) and sum(a != b for a, b in zip(letters, new)) > 0.8 * len(letters)


def test_phone_numbers_without_plus_or_brackets():
    """Numbers are made up."""
    phones = ["504-555-2652", "504 555 2652", "504.555.2652", "1-504-555-2652", "030 1234567", "06 12 34 56 78", "0171/2345678", "0049 30 123456", "+33 1 23 45 67 89", "+49 (0)30 1234567"]
    for phone in phones:
        text = f"Call {phone}, or not."
        assert [(k, text[a:b]) for k, a, b in surrogates.find_entities(text)] == [("phone", phone)]
    for other in ("2024-01-15", "01-02-2024 12:30", "01.02.2024", "100 200 300", "0.1234567890", "$100 $200 $3000"):
        assert surrogates.find_entities(f"On {other}, or not.") == []


def test_surrogates_never_meet():
    names = [f"{a}{b}" for a in "abcdefgh" for b in "0123456789"]
    assert len({surrogates.surrogate("email", f"{n}@x.org", b"key") for n in names}) == len(names)
    assert all(surrogates.surrogate("address", f"10.0.{i}.1", b"key") != f"10.0.{i}.1" for i in range(256))


def test_one_phone_number_has_one_surrogate():
    """Numbers are made up."""
    for ways in (["+1 (504) 555-2652", "+15045552652", "504-555-2652", "(504) 555-2652", "1 504 555 2652"], ["+49 30 1234567", "+49 (0)30 1234567", "0049 30 1234567", "030 1234567"]):
        new = [surrogates.surrogate("phone", way, b"key") for way in ways]
        assert len({surrogates._phone(n)[1] for n in new}) == 1 and surrogates._phone(new[0]) != surrogates._phone(ways[0])
        assert [re.sub(r"\d", "0", n) for n in new] == [re.sub(r"\d", "0", w) for w in ways]
        assert len({surrogates.canonical("phone", way) for way in ways if way[:2] != "03"}) == 1


def test_surrogates_are_a_permutation_without_fixed_points():
    """Over all strings of a format, for many keys: also where a plain permutation would leave neighbours as they are."""
    for key in range(300):
        for sizes in ([5], [2, 3], [3, 2, 2]):
            every = [list(t) for t in itertools.product(*map(range, sizes))]
            new = [surrogates._other(t, sizes, bytes([key % 256, key // 256])) for t in every]
            assert sorted(new) == every and all(a != b for a, b in zip(new, every))


def test_other_names_never_become_listed_first_names():
    """Over all names of the shape of Paul, of which one is listed."""
    shape = [surrogates._CLASS[c] for c in "paul"]
    others = {"".join(t) for t in itertools.product(*shape)} - surrogates._LISTED
    assert {surrogates.surrogate("name", name, b"key") for name in others} == others


def test_clashing_surrogates_are_drawn_anew(spark, monkeypatch):
    """The addresses are made up, and so is the first draw, which gives all of them one surrogate."""
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, text, key: real(kind, text, key) if key.endswith(b"again") else "same@x.org")
    rows = spark.createDataFrame([("ann@x.org bob@x.org",), ("cid@x.org bob@x.org",)], "text string")
    replaced = surrogates.replace_personal_data(rows, "k")
    assert len({e.surrogate for r in replaced.collect() for e in r.entities}) == 3 and surrogates.surrogate_clashes(replaced).count() == 0


def test_labels(docs, empty):
    """The same texts have a topic as with a model learned before."""
    named = docs.withColumn("topic", F.lit("clash"))
    want = mixing.add_topic(docs, mixing.learn_topics(docs)).select("doc_id", "text", "topic")
    got = mixing.label_documents(named)
    assert got.columns == [*docs.columns, "n_tokens", "topic"]
    blank = {r.text for r in got.collect() if r.topic is None}
    assert blank == {r.text for r in want.collect() if r.topic is None} == {None, ""}
    assert all(r.n_tokens == len(WORD.findall(r.text or "")) for r in got.collect())
    assert "text" not in mixing.label_documents(docs, keep_text=False).columns and mixing.label_documents(empty).count() == 0


def test_raking_says_when_targets_contradict_each_other(spark, caplog):
    cells = spark.createDataFrame([("a", "x", 10.0), ("b", "y", 10.0)], "s string, l string, tokens double")
    target = lambda d, one, two: spark.createDataFrame([(one[0], one[1]), (two[0], two[1])], f"{d} string, share double")
    mixing.rake(cells, {"s": target("s", ("a", 0.9), ("b", 0.1)), "l": target("l", ("x", 0.9), ("y", 0.1))})
    assert not caplog.records
    mixing.rake(cells, {"s": target("s", ("a", 0.9), ("b", 0.1)), "l": target("l", ("x", 0.5), ("y", 0.5))})
    assert "missed a target" in caplog.text
