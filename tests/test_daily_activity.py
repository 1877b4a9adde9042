"""Calls per junior and day on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from leadflow.plans.insights import junior_activity_daily
from leadflow.sources.tables import CALLS_SCHEMA

FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def calls_of(spark, *rows):
    """Calls from (call_id, lead, junior, day, status)."""
    return spark.createDataFrame([(i, lead, j, "lead", s, None, d, dt.datetime(2024, 1, 3)) for i, lead, j, d, s in rows], CALLS_SCHEMA)


def test_copies_and_missing_values(spark):
    calls = calls_of(
        spark, (1, 10, "A", FIRST, "successful"), (2, 10, "A", FIRST, "unsuccessful"), (1, 10, "A", FIRST, "successful"), (3, 11, "A", FIRST, None),
        (4, None, "A", FIRST, "successful"), (5, None, "A", FIRST, "Successful"), (4, None, "A", FIRST, "successful"), (None, 12, "A", FIRST, "successful"),
        (6, 10, "A", SECOND, None), (6, 10, "A", SECOND, "successful"), (7, 10, None, SECOND, "successful"), (8, 10, None, SECOND, None),
        (9, None, "B", None, None), (None, None, "C", FIRST, None))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in junior_activity_daily(calls).collect()}
    assert got == {("A", FIRST): (5, 2, 3), ("A", SECOND): (1, 1, 1), (None, SECOND): (2, 1, 1), ("B", None): (1, 0, 0), ("C", FIRST): (0, 0, 0)}
    assert junior_activity_daily(calls_of(spark)).count() == 0


def test_calls_are_shuffled_once(spark, capsys):
    junior_activity_daily(calls_of(spark, (1, 10, "A", FIRST, None))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
