"""Consecutive pairs per key against a brute-force pairing in Python.

Random rows with a hot key, repeated dates and ids spread over several runs;
the run size is varied down to two ids, so most pairs cross run boundaries.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from leadflow.operators.sequence import consecutive_pairs
from leadflow.plans.insights import stage_transition_counts
from leadflow.sources.tables import CALLS_SCHEMA

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("d", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("v", T.StringType()),
])


def brute_force(rows):
    by_key = defaultdict(list)
    for k, d, i, v in rows:
        by_key[k].append((d, i, v))
    pairs = Counter()
    for k, items in by_key.items():
        items.sort()
        for (_, _, a), (_, _, b) in zip(items, items[1:]):
            pairs[(k, a, b)] += 1
    return pairs


def random_rows(seed, n):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 50_000), n)
    rows = []
    for i in ids:
        # Key 1 holds about half the rows; a few rows carry a NULL value.
        k = 1 if rnd.random() < 0.5 else rnd.randint(2, 20)
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 5))
        v = None if rnd.random() < 0.05 else rnd.choice(["lead", "awareness", "consideration", "conversion"])
        rows.append((k, d, i, v))
    return rows


@pytest.mark.parametrize("seed,run_bits", [(1, 1), (2, 4), (3, 10), (4, 40)])
def test_pairs_match_brute_force(spark, seed, run_bits):
    rows = random_rows(seed, 400)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in consecutive_pairs(df, "k", ["d", "id"], "v", run_bits=run_bits).collect())
    assert got == brute_force(rows)


def test_single_row_keys_have_no_pairs(spark):
    rows = [(k, dt.date(2024, 1, 1), k, "lead") for k in range(1, 6)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert consecutive_pairs(df, "k", ["d", "id"], "v", run_bits=1).count() == 0


@pytest.mark.parametrize("run_bits", [1, 40])
def test_copies_of_a_row_count_once(spark, run_bits):
    rows = random_rows(5, 200)
    df = spark.createDataFrame(rows + rows[:90] + rows[:30], SCHEMA)
    got = Counter(tuple(r) for r in consecutive_pairs(df, "k", ["d", "id"], "v", run_bits=run_bits).collect())
    assert got == brute_force(rows)


def test_stage_transitions_pass_over_copies_and_incomplete_calls(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    calls = [(1, 10, "lead", "successful", first), (2, 10, "awareness", "successful", first), (1, 10, "lead", "successful", first), (2, 10, "awareness", "successful", first),
             (3, 10, "lead", "successful", second), (3, 10, "lead", "successful", second), (4, 10, "conversion", None, second), (5, 10, None, "successful", second),
             (6, 10, "awareness", "successful", None), (7, 10, "awareness", "successful", second), (8, None, "lead", "successful", first), (9, None, "awareness", "successful", first),
             (None, 11, "lead", "successful", first), (None, 11, "lead", "successful", first), (10, 11, "awareness", "successful", second), (11, 12, "lead", "successful", first)]
    table = spark.createDataFrame([(i, lead, "A", stage, status, None, day, dt.datetime(2024, 1, 3)) for i, lead, stage, status, day in calls], CALLS_SCHEMA)
    assert {tuple(r) for r in stage_transition_counts(table).collect()} == {("lead", "awareness", 2, 1), ("awareness", "lead", 1, 1)}
    assert stage_transition_counts(table.limit(0)).count() == 0


def test_stage_transitions_shuffle_no_more_to_find_copies(spark, capsys):
    stage_transition_counts(spark.createDataFrame([], CALLS_SCHEMA).union(spark.createDataFrame([], CALLS_SCHEMA))).explain()
    assert "hashpartitioning(lead_id" in (plan := capsys.readouterr().out)
    assert not [line for line in plan.splitlines() if "hashpartitioning(" in line and "call_id" in line]
