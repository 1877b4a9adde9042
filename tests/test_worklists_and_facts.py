"""Work lists, conversion credit, tidy tables, call facts and the lead score on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.operators import parts
from leadflow.plans import activity, facts, journeys, scoring, worklists
from leadflow.sources.storage import read_latest
from leadflow.sources.tables import ASSIGNMENTS_SCHEMA, CALLS_SCHEMA, DEMOS_SCHEMA, LEADS_SCHEMA, OBJECTIONS_SCHEMA, FunnelTables

WON, CONVERTED = "successful", "successful_conversion"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def at(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def calls_of(spark, *rows):
    """Calls from (call_id, lead, junior, day, status, reason)."""
    return spark.createDataFrame([(i, l, j, "lead", s, r, day(d), at(d)) for i, l, j, d, s, r in rows], CALLS_SCHEMA)


def assignments_of(spark, *rows):
    """Assignments from (senior, junior, lead, day)."""
    return spark.createDataFrame([(s, j, 1, l, day(d)) for s, j, l, d in rows], ASSIGNMENTS_SCHEMA)


def leads_of(spark, *rows):
    """Lead versions from (lead, age, city, moment); the lead registered at that moment."""
    return spark.createDataFrame([(l, a, None, c, None, None, "ads", t, t) for l, a, c, t in rows], LEADS_SCHEMA)


def test_credit_is_shared_by_calls_up_to_the_first_conversion(spark):
    calls = calls_of(
        spark, (1, 1, "A", 0, WON, "lead_introduction"), (1, 1, "A", 0, WON, "lead_introduction"), (2, 1, "A", 1, WON, None),
        (3, 1, "B", 2, WON, CONVERTED), (4, 1, None, 2, WON, "callback"), (5, 1, "C", 3, WON, CONVERTED), (6, 1, "C", 0, "unsuccessful", None),
        (7, 2, "B", 5, WON, CONVERTED), (8, 3, "A", 5, WON, "callback"), (9, None, "A", 5, WON, CONVERTED))
    got = {r.jnr_sm_id: (r.credit, r.leads) for r in worklists.conversion_credit(calls).collect()}
    assert got == {"A": (0.5, 1), "B": (1.25, 2), None: (0.25, 1)}


def test_call_list_puts_uncalled_leads_first_and_refusals_last(spark):
    assignments = assignments_of(
        spark, ("S", "A", 1, 0), ("S", "A", 2, 0), ("S", "A", 3, 0), ("S", "A", 4, 0), ("S", "A", 4, 0), ("S", "A", 5, 0),
        ("S", "B", 5, 9), ("S", "C", 5, 9), ("S", "A", 6, 0))
    calls = calls_of(spark, (1, 1, "Z", 4, "unsuccessful", None), (2, 2, "A", 3, WON, "demo_schedule"), (3, 6, "A", 1, WON, CONVERTED))
    objections = spark.createDataFrame([(3, "price", None, None), (None, "price", None, None)], OBJECTIONS_SCHEMA)
    got = Counter(tuple(r) for r in worklists.junior_call_list(assignments, calls, objections).collect())
    assert got == Counter([
        ("A", 1, 4, None, None, False), ("A", 2, 2, day(3), "lead", False), ("A", 3, 1, day(4), None, False), ("A", 4, 3, None, None, True),
        ("B", 1, 5, None, None, False), ("C", 1, 5, None, None, False)])


def test_call_list_keeps_to_the_order_of_calls_without_date_stage_or_reason(spark):
    rows = [(1, None, "late", WON, CONVERTED[:3]), (1, 3, "first", WON, None), (1, 3, "first", WON, None), (1, 3, None, WON, "callback"), (1, 4, "x", None, CONVERTED),
            (2, None, "undated", WON, "callback"), (2, None, None, WON, "demo_schedule"), (3, None, "x", "unsuccessful", None), (4, 2, "b", WON, "callback"),
            (4, 2, "c", WON, "demo_schedule"), (4, 1, "a", WON, "interested_for_conversion"), (None, 9, "x", WON, CONVERTED)]
    calls = spark.createDataFrame([(i, lead, "A", stage, status, reason, None if d is None else day(d), at(0)) for i, (lead, d, stage, status, reason) in enumerate(rows)], CALLS_SCHEMA)
    given = assignments_of(spark, *[("S", "A", i, 0) for i in range(1, 5)])
    got = worklists.junior_call_list(given, calls, spark.createDataFrame([], OBJECTIONS_SCHEMA)).collect()
    assert {r.lead_id: (r.position, r.last_call_date, r.latest_stage) for r in got} == {
        2: (1, None, None), 3: (2, None, None), 4: (3, day(2), "c"), 1: (4, day(4), "first")}


def test_ordered_parts_keep_keys_together_and_cut_large_ones(spark, monkeypatch):
    """Summing up by lead after dealing sends little more than a row per lead on, and no part gets a busy lead whole."""
    monkeypatch.setattr(parts, "PART_ROWS", 500)
    calls = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 400).alias("lead_id"), (F.col("id") % 331).alias("day"))
    dealt = parts.spread(calls, calls, "lead_id", "day", in_order=True).groupBy(F.spark_partition_id().alias("part"), "lead_id").count().collect()
    assert sum(r["count"] for r in dealt) == 4000
    assert len(dealt) <= 200 + 9
    assert max(r["count"] for r in dealt) < 1000


@pytest.mark.parametrize("waiting", [0, 1, 2, 3, 7, 40])
def test_waiting_leads_even_out_the_loads(spark, waiting):
    assignments = assignments_of(spark, *[("S", "A", i, 0) for i in range(5)], *[(None, "B", 10 + i, 0) for i in range(2)], ("S", "C", 20, 0), ("R", "C", 20, 0))
    calls = calls_of(spark, (1, 20, "C", 1, WON, CONVERTED), (2, 99, "C", 1, WON, CONVERTED))
    leads = leads_of(spark, *[(100 + i, 20, None, at(0)) for i in range(waiting)] * 2, (99, 20, None, at(0)), (None, 20, None, at(0)), (0, 20, None, at(0)))
    got = worklists.assign_waiting_leads(leads, assignments, calls).collect()
    assert sorted(r.lead_id for r in got) == [100 + i for i in range(waiting)]
    new = Counter(r.jnr_sm_id for r in got)
    load = {j: n + new[j] for j, n in {"A": 5, "B": 2, "C": 0}.items()}
    assert all(load[j] <= min(load.values()) + 1 for j in new)
    assert {(r.jnr_sm_id, r.snr_sm_id) for r in got} <= {("A", "S"), ("B", None), ("C", "R")}


def test_waiting_leads_without_juniors_stay(spark):
    assert worklists.assign_waiting_leads(leads_of(spark, (1, 20, None, at(0))), assignments_of(spark), calls_of(spark)).count() == 0


def test_call_facts_take_the_state_of_the_day(spark):
    calls = calls_of(spark, (1, 1, "A", 0, WON, None), (2, 1, "A", 5, WON, None), (2, 1, "A", 5, WON, None), (3, 1, "A", 9, WON, None), (4, None, "A", 9, None, None), (5, 7, "A", 9, None, None))
    assignments = assignments_of(spark, ("S2", "A", 1, 5), ("S1", "B", 1, 5), (None, "A", 1, 5), ("S3", "C", 1, 6))
    leads = leads_of(spark, (1, 20, "Avon", at(5, 23)), (1, 30, "Bexley", at(5, 8)), (1, None, "Corby", at(9)), (1, 40, None, at(9)), (1, 50, "Avon", at(10, 0)))
    rows = facts.call_facts(calls, leads, assignments).collect()
    got = {r.call_id: (r.snr_sm_id, r.assigned_jnr_sm_id, r.age, r.current_city) for r in rows}
    none = (None,) * 4
    assert len(rows) == 5 and got == {1: none, 2: ("S1", "B", 20, "Avon"), 3: ("S3", "C", 40, None), 4: none, 5: none}


def test_tidy_tables_merge_spellings_and_are_stable(spark, tmp_path):
    cities = ["Orléans", "orléans", " ORLÉANS ", "New  York", "new york", "　", "", None, "new york"]
    leads = leads_of(spark, *[(i, 20, c, at(0)) for i, c in enumerate(cities)])
    assignments = assignments_of(spark, ("S1 ", " JNR1", 1, 0), ("S1", "JNR1", 1, 0))
    tables = FunnelTables(leads=leads, assignments=assignments)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in facts.tidy_tables(tables, f"{tmp_path}/out").collect()}
    assert got["leads", "current_city"] == (7, 8, 2) and got["leads", "gender"] == (0, 0, 0)
    assert got["assignments", "jnr_sm_id"] == got["assignments", "snr_sm_id"] == (1, 2, 1)
    written = FunnelTables(**{n: read_latest(spark, f"{tmp_path}/out/{n}") for n in ("leads", "assignments")})
    assert Counter(r.current_city for r in written.leads.collect()) == Counter({"orléans": 3, "new york": 3, None: 3})
    assert {r.jnr_sm_id for r in written.assignments.collect()} == {"JNR1"}
    assert facts.tidy_tables(written, f"{tmp_path}/again").agg(F.sum("changed_rows")).first()[0] == 0


def test_score_looks_at_the_first_fortnight_only(spark):
    old = [(i, 20, None, at(0)) for i in range(40)]
    new = [(i, 20, None, at(100)) for i in range(100, 106)]
    calls = [(i, i, "A", 3, WON, "interested_for_conversion") for i in range(0, 40, 2)] + [(50 + i, i, "A", 20, WON, CONVERTED) for i in range(0, 36, 2)]
    calls += [(200, 100, "A", 103, WON, "interested_for_conversion"), (201, 101, "A", 114, WON, "interested_for_conversion"),
              (202, 102, "A", 105, WON, CONVERTED), (203, 103, "A", 189, WON, CONVERTED), (204, 104, "A", 190, WON, CONVERTED)]
    demos = spark.createDataFrame([(105, day(114), "en", 80)], DEMOS_SCHEMA)
    leads = leads_of(spark, *old, *new)
    got = {r.lead_id: (r.score, r.converted) for r in scoring.lead_conversion_score(leads, calls_of(spark, *calls), demos, day(90)).collect()}
    assert {i: c for i, (_, c) in got.items()} == {100: False, 101: False, 103: True, 104: False, 105: False}
    assert got[100][0] > 0.6 > got[101][0] == got[103][0] == got[104][0] == got[105][0]
    nothing = scoring.lead_conversion_score(leads, calls_of(spark), demos, day(90)).collect()
    assert {r.score for r in nothing} == {0.0}


@pytest.mark.parametrize("query", ["conversion_effort", "junior_activity_shifts", "call_facts", "junior_call_list"])
def test_calls_are_dealt_into_more_parts_as_they_grow(spark, monkeypatch, capsys, query):
    """What a task holds does not grow with the table, and the parts change nothing in the result."""
    calls = calls_of(spark, *[(i, i % 7 or None, "AB"[i // 30 % 2], i % 30 + 30 * (i >= 60), WON, CONVERTED if i % 7 < 4 and i % 5 == 0 else None)
                              for i in range(300)])
    given = assignments_of(spark, *[("S", "AB"[i % 2], i, i) for i in range(1, 12)])
    leads, refused = leads_of(spark, (1, 20, "x", at(0)), (2, 30, None, at(3))), spark.createDataFrame([], OBJECTIONS_SCHEMA)
    run = {
        "conversion_effort": lambda: journeys.conversion_effort(calls),
        "junior_activity_shifts": lambda: activity.junior_activity_shifts(calls),
        "call_facts": lambda: facts.call_facts(calls, leads, given),
        "junior_call_list": lambda: worklists.junior_call_list(given, calls, refused),
    }[query]
    want = Counter(run().collect())
    monkeypatch.setattr(parts, "PART_ROWS", 25)
    found = run()
    found.explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert Counter(found.collect()) == want != Counter()


def test_leads_are_scored_from_written_measures(spark, capsys):
    """Learning and scoring do not go through the calls again."""
    leads, demos = leads_of(spark, (1, 20, None, at(0)), (2, 20, None, at(100))), spark.createDataFrame([], DEMOS_SCHEMA)
    scoring.lead_conversion_score(leads, calls_of(spark, (1, 2, "A", 101, WON, None)), demos, day(90)).explain()
    plan = capsys.readouterr().out
    assert "lead_scores" in plan and "ExistingRDD" not in plan
