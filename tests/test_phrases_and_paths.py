"""Refusal wordings against all-pairs comparison, a hand-solved funnel, and leads reached in a period. All rows are made up."""

import collections
import datetime as dt
import itertools
import os
import random
import shutil
import tempfile

import pytest
from leadflow.plans import journeys, phrases
from leadflow.sources.tables import CALLS_SCHEMA, OBJECTIONS_SCHEMA


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_phrase_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = ["too expensive now", "no time für kurse", "other: 😀😀 emoji text", "short one", "shorter 1", "exactly 10", "exactly 1", "z" * 300]
    for _ in range(150):
        t = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(t))
            t[at : at + rng.randrange(2)] = rng.choice(["", "e", "é", "xy"[: rng.randrange(1, 3)]])
        texts.append("".join(t))
    given = [(1, t.upper() if i % 7 == 0 else t, f"  {t}" if i % 5 == 0 else None, " " if i % 3 else None) for i, t in enumerate(texts)]
    count = collections.Counter(" ".join(t.split()) for row in given for t in row[1:] if t and t.strip() for t in [t.lower()])
    group = {t: {t} for t in count}
    for a, b in itertools.combinations(count, 2):
        if min(len(a), len(b)) >= 10 and edits(a, b) <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for t in group[b]:
                group[t] = group[a]
    want = {(t, n, min(group[t], key=lambda g: (-count[g], g)), sum(count[g] for g in group[t])) for t, n in count.items()}
    got = phrases.refusal_phrase_groups(spark.createDataFrame(given, OBJECTIONS_SCHEMA)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert phrases.refusal_phrase_groups(spark.createDataFrame([], OBJECTIONS_SCHEMA)).count() == 0


def call(lead, day, reason, status="successful"):
    return (None, lead, "J1", "lead", status, reason, dt.date(2024, 1, day), None)


def test_step_removal_of_a_hand_solved_funnel(spark):
    """Of four leads two convert: one after a demo, one straight from the introduction."""
    intro, demo, won = "lead_introduction", "demo_schedule", "successful_conversion"
    rows = [call(1, 1, intro), call(1, 1, intro), call(1, 2, demo), call(1, 3, won), call(1, 4, intro), call(2, 1, intro), call(2, 2, intro), call(2, 5, won),
            call(3, 1, intro), call(3, 2, demo), call(4, 1, intro), call(None, 1, demo), call(5, 1, intro, "unsuccessful"), call(6, 1, "callback")]
    got = {r.step: tuple(r)[1:] for r in journeys.step_removal_effect(spark.createDataFrame(rows, CALLS_SCHEMA)).collect()}
    assert len(got) == 7 and got[intro] == (4, 0.0, 1.0) and got["demo_not_attended"] == (0, pytest.approx(0.5), pytest.approx(0.0))
    # From the introduction 2 of 4 move to a demo, half of which converts, and 1 of 4 converts at once.
    assert got[demo] == (2, pytest.approx(0.25), pytest.approx(0.5))
    empty = journeys.step_removal_effect(spark.createDataFrame([], CALLS_SCHEMA)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0.0, None)}
