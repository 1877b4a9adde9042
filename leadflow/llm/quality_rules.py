"""Quality rules: a table of thresholds compiled into one projection over the documents.

Every rule bounds one measure of a text (its length, the symbols per word, the
share of stop words, the share of repeated lines and so on). The measures are
built-in Spark expressions, so a document is judged where it is read, without
a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import BLANKS, spare_name, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "with", "be", "by", "are", "this",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht", "ein", "eine",
    "le", "la", "les", "et", "de", "du", "un", "une", "que", "est", "pour", "qui", "dans", "au", "sur",
    "el", "los", "en", "y", "las", "se", "por", "con", "una", "del", "no", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """One row of the threshold table: the measure must lie between ``least`` and ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that hold for running prose in any of the stop-word languages.
PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.5),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
    Rule("repeated_word_share", most=0.5),
)

_WINDOW = 3
_PLACE_BITS = 26


def _repeated_words(grams: DataFrame, w: str, out: str) -> DataFrame:
    """Add the number of words that lie in a 3-word window found twice or more in the text.

    Each window is packed into one number, hash bits above its place, so that
    sorting brings equal windows together. Windows with an equal neighbour are
    then compared word by word, so hash collisions never count.
    """
    packed, near, same = (spare_name(grams.columns, n) for n in ("_packed", "_near", "_same"))

    def gram(i):
        return [F.get(F.col(w), i + k) for k in range(_WINDOW)]

    def twin(array, value, part):
        """Whether the element at a place equals its neighbour before or after it."""
        def test(x, k):
            return F.coalesce(value(F.get(F.col(array), k - 1)) == part(x), F.lit(False)) | F.coalesce(
                value(F.get(F.col(array), k + 1)) == part(x), F.lit(False))
        return test

    high = lambda x: F.shiftright(x, _PLACE_BITS)
    text = lambda x: x["gram"]
    place = F.lit((1 << _PLACE_BITS) - 1)
    df = grams.withColumn(packed, F.when(F.size(w) >= _WINDOW, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - _WINDOW, F.lit(0))),
        lambda i: F.shiftleft(F.xxhash64(*gram(i)), _PLACE_BITS).bitwiseOR(i.cast("long")),
    ))).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn(near, F.filter(packed, twin(packed, high, high)))
    df = df.withColumn(same, F.sort_array(F.transform(near, lambda x: F.struct(
        F.concat_ws(" ", *gram(x.bitwiseAND(place).cast("int"))).alias("gram"), x.bitwiseAND(place).cast("int").alias("at")))))
    places = F.sort_array(F.transform(F.filter(same, twin(same, text, text)), lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, p: F.struct((acc["n"] + p + _WINDOW - F.greatest(p, acc["end"])).alias("n"), (p + _WINDOW).alias("end")),
        lambda acc: acc["n"].cast("long"),
    )
    return df.withColumn(out, covered).drop(packed, near, same)


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``measures`` with the counts and ratios that rules can bound.

    Counts are exact over the whole text. NULL and blank texts measure 0
    everywhere. An existing column named ``measures`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "measures"]
    w, repeated = (spare_name(docs.columns, n) for n in ("_words", "_repeated"))
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(BLANKS.replace("[", "[^")))
    df = _repeated_words(docs.select(*kept, words(F.col(text)).alias(w)), w, repeated)
    stop = F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS)))
    df = df.select(*kept, repeated, F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        stop.cast("long").alias("n_stop_words"),
    ).alias("measures"))
    m = F.col("measures")
    share = lambda part, total: F.when(total > 0, part / total).otherwise(0.0)
    return df.select(*kept, m.withField("n_repeat_words", F.col(repeated))
                     .withField("mean_word_chars", share(m["word_chars"], m["n_words"]))
                     .withField("symbols_per_word", share(m["n_symbols"], m["n_words"]))
                     .withField("stop_word_share", share(m["n_stop_words"], m["n_words"]))
                     .withField("repeated_line_share", share(m["n_dup_lines"], m["n_lines"]))
                     .withField("repeated_word_share", share(F.col(repeated), m["n_words"])).alias("measures"))


def passes(rules: tuple[Rule, ...], measures: Column) -> Column:
    """The threshold table as one condition on a ``measures`` struct."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict = verdict & (measures[rule.measure] >= rule.least)
        if rule.most is not None:
            verdict = verdict & (measures[rule.measure] <= rule.most)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    NULL, empty and very short texts fail the length rule. Repeated rows are
    judged alike and all stay or all go. An empty table gives an empty result.
    """
    given = spare_name(docs.columns, "_given")
    judged = measure_quality(docs.withColumnsRenamed({c: f"{given}{c}" for c in docs.columns}), f"{given}{text}")
    # The row number keeps Spark from moving the filter below the measures, where it would compute them once for every rule.
    numbered = judged.withColumn(given, F.monotonically_increasing_id())
    return numbered.filter((F.col(given) >= 0) & passes(rules, F.col("measures"))).select(
        *[F.col(f"{given}{c}").alias(c) for c in docs.columns])
