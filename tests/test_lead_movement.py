"""Lead movement analyses on hand-built rows.

Time between stages, the effect of a junior change, refusals per channel,
who called the assigned leads, the calls it took to convert, conversion by
registration month, by how much of the demo a lead watched, by demo language
and by re-entry, the gaps between a junior's calls to a lead, how soon
juniors call the leads assigned to them, leads that fell behind their furthest
stage, each senior's conversion trend over cycles, refusals
against demo viewing, each cycle's mix of channels, and how
evenly each cycle's leads spread over juniors.

The rows are small and made up for these tests; each carries one of the odd
cases the reports must handle: re-sent copies, NULL keys and dates, status
variants, out-of-order stages, leads absent from the lead table.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from leadflow.plans import journeys, quality, teams
from leadflow.sources.tables import (
    ASSIGNMENTS_SCHEMA,
    CALLS_SCHEMA,
    DEMOS_SCHEMA,
    LEADS_SCHEMA,
    OBJECTIONS_SCHEMA,
)
from tests.conftest import CALLS_ROWS, build_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


STAGE_CALLS = [
    (1, "J1", 1, "lead", "successful", "lead_introduction"),
    *[(1, "J1", 1, "lead", "successful", "lead_introduction")] * 5,  # re-sent copies
    (1, "J1", 3, "awareness", "successful", "demo_schedule"),
    (1, "J1", None, "awareness", "successful", "demo_schedule"),  # no date: ignored
    (2, "J1", 1, "lead", "successful", "lead_introduction"),
    (2, "J1", 5, "awareness", "successful", "demo_schedule"),
    (3, "J2", 2, "lead", "successful", "lead_introduction"),
    (3, "J2", 7, "awareness", "successful", "demo_schedule"),
    (4, "J2", 1, "lead", "successful", "lead_introduction"),
    (4, "J2", 2, "awareness", "unsuccessful", "demo_schedule"),  # failed: ignored
    (4, "J2", 2, "awareness", "Successful", "demo_schedule"),  # status variant: ignored
    (4, "J2", 10, "awareness", "successful", "demo_schedule"),
    (5, "J3", 5, "lead", "successful", "lead_introduction"),
    (5, "J3", 3, "awareness", "successful", "demo_schedule"),  # reached awareness first
    (None, "J3", 1, "lead", "successful", "lead_introduction"),
    (None, "J3", 2, "awareness", "successful", "demo_schedule"),
    (6, "J4", 1, "awareness", "successful", "demo_schedule"),
    (6, "J4", 2, None, "successful", "demo_schedule"),
]


def test_stage_conversion_time_spans_medians_and_out_of_order_leads(spark):
    t = build_tables(spark, calls=STAGE_CALLS)
    got = rows(journeys.stage_conversion_time(t.calls))
    # Spans lead -> awareness: 2, 4, 5 and 9 days; lead 5 goes backwards.
    assert got == Counter({
        ("lead", "awareness", 4, 4.5, 5.0, 1): 1,
        ("awareness", "consideration", 0, None, None, 0): 1,
        ("consideration", "conversion", 0, None, None, 0): 1,
    })


def test_stage_conversion_time_on_the_golden_leads(golden):
    got = rows(journeys.stage_conversion_time(golden.calls))
    # Lead 6 needs 2 days to awareness; lead 4 reaches consideration and
    # conversion on one day; lead 2 converts before its consideration call.
    assert got == Counter({
        ("lead", "awareness", 1, 2.0, 2.0, 0): 1,
        ("awareness", "consideration", 0, None, None, 0): 1,
        ("consideration", "conversion", 1, 0.0, 0.0, 1): 1,
    })


def test_junior_reassignment_effect_groups_leads_by_assignment_path(spark):
    assignments = [
        ("S1", "J1", 1, 1), ("S1", "J2", 2, 1),  # another junior next cycle
        ("S1", "J1", 1, 2), ("S1", "J1", 3, 2),  # same junior, later cycle
        ("S1", "J1", 1, 3), ("S1", "J1", 1, 3),  # a copied row
        ("S2", "J2", 1, 4),
        ("S2", None, 1, 5),  # no junior named: left out
        ("S2", "J3", 1, 6), ("S2", None, 2, 6),
        ("S1", "J1", 1, None),
        ("S1", "J1", None, 7), ("S1", "J1", 2, 7),
    ]
    calls = [
        (1, "J2", 5, "conversion", "successful", "successful_conversion"),
        (3, "J1", 4, "conversion", "successful", "successful_conversion"),
        (2, "J1", 4, "conversion", "Successful", "successful_conversion"),  # not exact: no conversion
    ]
    t = build_tables(spark, calls=calls, assignments=assignments)
    got = rows(teams.junior_reassignment_effect(t.assignments, t.calls))
    assert got == Counter({
        ("changed_junior", 1, 1, 100): 1,
        ("kept_junior", 1, 0, 0): 1,
        ("single_cycle", 4, 1, 25): 1,
    })


def test_objection_by_source_tidies_reasons_and_counts_refusals_and_leads(spark):
    t = build_tables(spark)
    objections = spark.createDataFrame([
        (1, "Price", None, None),
        (1, "Price", None, None),  # a copied row
        (2, " price  ", "Too  far", None),
        (3, "price", None, None),
        (4, None, None, None),
        (None, "price", None, None),
        (99, "price", None, None),  # lead absent from the lead table
        # Made-up free text for this test.
        (7, "Other: the fee is too high — can’t afford", None, None),
    ], OBJECTIONS_SCHEMA)
    got = rows(journeys.objection_by_source(t.leads, objections))
    assert got == Counter({
        ("search", "demo", "price", 3, 2): 1,
        ("search", "consider", "too far", 1, 1): 1,
        ("ads", "demo", "price", 1, 1): 1,
        ("ads", "demo", "other: the fee is too high — can’t afford", 1, 1): 1,
    })


def test_assignment_follow_through_splits_assignments_by_who_called(spark):
    assignments = [
        ("S1", "J1", 1, 1), ("S1", "J1", 1, 1),  # a copied row
        ("S1", "J1", 1, 2),  # called by another junior only
        ("S1", "J2", 1, 3),  # never called
        ("S1", "J2", 1, 4),  # called without a junior only
        ("S1", "J1", 2, 2),
        (None, "J3", None, 5),
        ("S1", None, 1, 6),
        ("S1", "J1", 1, None),
    ]
    calls = [
        (1, "J1", 1, "lead", "unsuccessful", "lead_introduction"),
        (2, "J2", 1, "lead", "successful", "lead_introduction"),
        (4, None, 1, "lead", "successful", "lead_introduction"),
        (5, "J3", None, "lead", "successful", "lead_introduction"),
        (None, "J2", 1, "lead", "successful", "lead_introduction"),
    ]
    t = build_tables(spark, calls=calls, assignments=assignments)
    got = rows(teams.assignment_follow_through(t.assignments, t.calls))
    assert got == Counter({
        ("S1", 1, 4, 1, 2, 1): 1,
        ("S1", 2, 1, 0, 1, 0): 1,
        (None, None, 1, 1, 0, 0): 1,
    })


def test_conversion_effort_counts_distinct_calls_on_earlier_days(spark):
    ts = dt.datetime(2024, 2, 1)
    raw = [
        (1, 1, "J1", "lead", "successful", "lead_introduction", 1),
        (1, 1, "J1", "lead", "successful", "lead_introduction", 1),  # a re-sent copy
        (2, 1, "J1", "awareness", "unsuccessful", "demo_schedule", 1),
        (3, 1, "J2", "awareness", "successful", "demo_schedule", 3),
        (4, 1, "J2", "conversion", "successful", "successful_conversion", 5),
        (5, 1, "J2", "conversion", "unsuccessful", "followup_for_conversion", 5),  # same day: not before
        (6, 1, "J2", "conversion", "successful", "successful_conversion", 9),
        (7, 1, "J1", "lead", "successful", "callback", None),
        (8, 2, "J1", "conversion", "successful", "successful_conversion", 2),
        (9, 3, "J1", "lead", "successful", "lead_introduction", 1),
        (10, 3, "J1", "conversion", "Successful", "successful_conversion", 2),
        (11, None, "J1", "conversion", "successful", "successful_conversion", 1),
        (12, 4, "J1", "conversion", "successful", "successful_conversion", None),
    ]
    calls = spark.createDataFrame(
        [(*r[:6], None if r[6] is None else dt.date(2024, 1, r[6]), ts) for r in raw], CALLS_SCHEMA
    )
    got = rows(journeys.conversion_effort(calls))
    assert got == Counter({
        (1, dt.date(2024, 1, 5), 3, 2, 2): 1,
        (2, dt.date(2024, 1, 2), 0, 0, 0): 1,
    })


def _calls(spark, raw):
    """Call rows ``(call_id, lead_id, status, reason, day in 2024 or None)`` in the call schema."""
    ts = dt.datetime(2024, 12, 1)
    return spark.createDataFrame(
        [(cid, lead, "J1", "conversion", status, reason, day, ts) for cid, lead, status, reason, day in raw],
        CALLS_SCHEMA,
    )


def test_registration_cohort_conversion_counts_each_current_lead_once(spark):
    at = dt.datetime
    lead_rows = [
        (1, at(2024, 1, 10, 9), at(2024, 1, 10, 9)),
        (1, at(2024, 2, 3, 9), at(2024, 2, 5, 9)),  # newer version: registered in February
        (2, at(2024, 1, 31, 23, 30), at(2024, 1, 31, 23, 30)),
        (3, at(2024, 1, 5), at(2024, 1, 5)),
        (4, at(2024, 1, 20), at(2024, 1, 20)),
        (5, at(2024, 1, 2), at(2024, 1, 2)),
        (6, at(2024, 1, 2), at(2024, 1, 2)), (6, at(2024, 1, 2), at(2024, 1, 2)),  # a copied row
        (None, at(2024, 1, 2), at(2024, 1, 2)),
        (7, at(2024, 2, 10), at(2024, 2, 10)),
    ]
    leads = spark.createDataFrame(
        [(i, 30, "other", "Avon", "graduate", "business", "search", r, u) for i, r, u in lead_rows], LEADS_SCHEMA
    )
    conversion = ("successful", "successful_conversion")
    calls = _calls(spark, [
        (1, 1, *conversion, dt.date(2024, 3, 1)),  # 27 days after registering
        (2, 2, *conversion, dt.date(2024, 4, 15)),  # 75 days
        (3, 3, *conversion, None),  # converted, date unknown
        (4, 4, *conversion, dt.date(2024, 1, 10)),  # before registering
        (5, 5, "Successful", "successful_conversion", dt.date(2024, 1, 3)),
        (6, 7, *conversion, dt.date(2024, 9, 1)),
        (7, 8, *conversion, dt.date(2024, 1, 3)),  # not in the lead table
    ])
    got = rows(journeys.registration_cohort_conversion(leads, calls))
    assert got == Counter({
        (dt.date(2024, 1, 1), 5, 1, 2, 3, 60): 1,
        (dt.date(2024, 2, 1), 2, 1, 1, 2, 100): 1,
    })


def test_demo_watch_conversion_bands_leads_by_their_largest_share(spark):
    day = dt.date(2024, 1, 10)
    demos = spark.createDataFrame([
        (1, day, "en", 10), (1, day, "en", 80),
        (2, day, "en", None),
        (3, day, "en", 24),
        (4, day, "en", 25),
        (5, day, "en", 150), (5, day, "en", None),
        (6, day, "en", 100),
        (7, day, "en", -5),
        (None, day, "en", 50),
        (8, day, "en", 74), (8, day, "en", 49), (8, day, "en", 250),  # an impossible share hides no valid one
    ], DEMOS_SCHEMA)
    calls = _calls(spark, [(n, lead, "successful", "successful_conversion", day) for n, lead in enumerate((1, 3, 5))])
    got = rows(journeys.demo_watch_conversion(demos, calls))
    assert got == Counter({
        ("75-100", 2, 1, 50): 1,
        ("unknown", 1, 0, 0): 1,
        ("0-24", 1, 1, 100): 1,
        ("25-49", 1, 0, 0): 1,
        ("invalid", 2, 1, 50): 1,
        ("50-74", 1, 0, 0): 1,
    })


def test_call_cadence_by_junior_measures_gaps_between_call_days(spark):
    calls = [
        (1, "J1", 1, "lead", "successful", "lead_introduction"),
        (1, "J1", 1, "lead", "unsuccessful", "callback"),  # same day: one call day
        (1, "J1", 4, "awareness", "successful", "demo_schedule"),
        (1, "J1", 10, "awareness", "unsuccessful", "demo_not_attended"),
        (1, "J1", None, "awareness", "successful", "demo_schedule"),
        (2, "J1", 2, "lead", "successful", "lead_introduction"),
        (2, "J1", 3, "awareness", "successful", "demo_schedule"),
        (3, "J1", 5, "lead", "successful", "lead_introduction"),  # one day: no gap
        (1, "J2", 1, "lead", "successful", "lead_introduction"),
        (1, "J2", 8, "awareness", "successful", "demo_schedule"),
        (None, "J2", 1, "lead", "successful", "lead_introduction"),
        (None, "J2", 2, "lead", "successful", "lead_introduction"),
        (4, None, 1, "lead", "successful", "lead_introduction"),
        (4, None, 2, "lead", "successful", "lead_introduction"),
        (5, "J3", 3, "lead", "successful", "lead_introduction"),
    ]
    t = build_tables(spark, calls=calls)
    got = rows(teams.call_cadence_by_junior(t.calls))
    assert got == Counter({
        ("J1", 2, 3, 3.0, 10 / 3, 6): 1,
        ("J2", 1, 1, 7.0, 7.0, 7): 1,
    })


def test_demo_language_conversion_merges_spelling_variants(spark):
    demos = [
        (1, "English", 50), (1, " english ", 60),
        (2, "english", None),
        (3, "Hindi", 10), (3, "english", 20),
        (4, None, 30),
        (None, "english", 30),
    ]
    calls = [
        (1, "J1", 4, "conversion", "successful", "successful_conversion"),
        (3, "J1", 4, "conversion", "successful", "successful_conversion"),
    ]
    t = build_tables(spark, demos=demos, calls=calls)
    got = rows(journeys.demo_language_conversion(t.demos, t.calls))
    assert got == Counter({
        ("english", 3, 2, 66): 1,
        ("hindi", 1, 1, 100): 1,
        (None, 1, 0, 0): 1,
    })


def test_lead_reentry_conversion_ignores_copied_rows(spark):
    at = dt.datetime
    lead_rows = [
        (1, at(2024, 1, 1)), (1, at(2024, 2, 1)),  # came back a month later
        (2, at(2024, 1, 1)), (2, at(2024, 1, 1)),  # a copied row
        (3, at(2024, 1, 1)),
        (4, None), (4, at(2024, 1, 1)),
        (None, at(2024, 1, 1)), (None, at(2024, 3, 1)),
    ]
    leads = spark.createDataFrame(
        [(i, 30, "other", "Avon", "graduate", "business", "search", at(2024, 1, 1), u) for i, u in lead_rows],
        LEADS_SCHEMA,
    )
    calls = _calls(spark, [(1, 1, "successful", "successful_conversion", dt.date(2024, 3, 1)),
                           (2, 3, "successful", "successful_conversion", dt.date(2024, 3, 1))])
    got = rows(journeys.lead_reentry_conversion(leads, calls))
    assert got == Counter({(True, 1, 1, 100): 1, (False, 3, 1, 33): 1})


def test_junior_response_time_counts_days_to_the_assigned_juniors_first_call(spark):
    raw = [
        ("S1", "J1", 1, 1, 1), ("S1", "J1", 1, 1, 1),  # a copied row
        ("S1", "J1", 2, 1, 10),  # reassigned to the same junior later
        ("S1", "J2", 1, 2, 4),
        ("S1", "J2", 1, 3, 4),
        ("S1", None, 1, 4, 1),
        ("S1", "J2", 1, 5, None),
        ("S2", "J3", 1, 6, 1),
    ]
    assignments = spark.createDataFrame(
        [(*r[:4], None if r[4] is None else dt.date(2024, 1, r[4])) for r in raw], ASSIGNMENTS_SCHEMA
    )
    calls = build_tables(spark, calls=[
        (1, "J1", 3, "lead", "unsuccessful", "lead_introduction"),
        (1, "J1", 5, "lead", "successful", "lead_introduction"),
        (1, "J1", 12, "awareness", "successful", "demo_schedule"),
        (2, "J2", 2, "lead", "successful", "lead_introduction"),  # before the assignment
        (2, "J1", 6, "lead", "successful", "lead_introduction"),  # another junior
        (3, "J2", 4, "lead", "successful", "lead_introduction"),  # the same day
        (3, "J2", None, "lead", "successful", "lead_introduction"),
    ]).calls
    got = rows(teams.junior_response_time(assignments, calls))
    assert got == Counter({
        ("J1", 2, 2, 2.0, 2.0): 1,
        ("J2", 2, 1, 0.0, 0.0): 1,
        ("J3", 1, 0, None, None): 1,
    })


def test_stage_regression_leads_finds_leads_behind_their_furthest_stage(spark):
    extra = [
        (10, "J1", 1, "lead", "successful", "lead_introduction"),
        (10, "J1", 2, "awareness", "successful", "demo_schedule"),
        (10, "J1", 3, None, "successful", "callback"),  # latest call without a stage: left out
        (11, "J1", 1, "consideration", "successful", "followup_for_consideration"),
        (11, "J1", 2, "Lead", "successful", "callback"),  # not a funnel stage: left out
        (12, "J1", 1, "consideration", "successful", "followup_for_consideration"),
        (12, "J1", 2, "lead", "successful", "callback"),
        (12, "J1", 3, "conversion", "unsuccessful", "successful_conversion"),  # failed: ignored
    ]
    t = build_tables(spark, calls=CALLS_ROWS + extra)
    got = rows(journeys.stage_regression_leads(t.calls))
    # Lead 2 converts, then is called again at consideration.
    assert got == Counter({
        (2, "conversion", "consideration", dt.date(2024, 1, 6)): 1,
        (12, "consideration", "lead", dt.date(2024, 1, 2)): 1,
    })


def test_senior_cycle_trend_compares_each_cycle_with_the_seniors_previous_one(spark):
    assignments = [
        ("S1", "J1", 1, 1), ("S1", "J1", 1, 2),
        ("S1", "J1", 3, 3), ("S1", "J2", 3, 4),  # no cycle 2 for this senior
        ("S1", "J2", None, 5),  # no cycle: left out
        ("S2", "J3", 2, 6),
        (None, "J4", 1, 7),
    ]
    calls = [(lead, "J1", 4, "conversion", "successful", "successful_conversion") for lead in (1, 3, 4)]
    t = build_tables(spark, calls=calls, assignments=assignments)
    got = rows(teams.senior_cycle_trend(t.assignments, t.calls))
    assert got == Counter({
        ("S1", 1, 2, 1, 50, None, None): 1,
        ("S1", 3, 2, 2, 100, 1, 50): 1,
        ("S2", 2, 1, 0, 0, None, None): 1,
        (None, 1, 1, 0, 0, None, None): 1,
    })


def test_empty_tables_give_empty_analyses(spark):
    t = build_tables(spark, leads=[], demos=[], calls=[], objections=[], assignments=[])
    assert rows(journeys.stage_conversion_time(t.calls)) == Counter({
        ("lead", "awareness", 0, None, None, 0): 1,
        ("awareness", "consideration", 0, None, None, 0): 1,
        ("consideration", "conversion", 0, None, None, 0): 1,
    })
    for df in (
        journeys.objection_by_source(t.leads, t.objections),
        journeys.conversion_effort(t.calls),
        journeys.registration_cohort_conversion(t.leads, t.calls),
        journeys.demo_watch_conversion(t.demos, t.calls),
        journeys.demo_language_conversion(t.demos, t.calls),
        journeys.lead_reentry_conversion(t.leads, t.calls),
        journeys.stage_regression_leads(t.calls),
        teams.junior_reassignment_effect(t.assignments, t.calls),
        teams.assignment_follow_through(t.assignments, t.calls),
        teams.call_cadence_by_junior(t.calls),
        teams.junior_response_time(t.assignments, t.calls),
        teams.senior_cycle_trend(t.assignments, t.calls),
    ):
        assert df.collect() == []


def test_objection_after_demo_splits_refusals_by_demo_viewing(spark):
    objections = spark.createDataFrame([
        (1, "Price", None, None),
        (1, "Price", None, None),  # a copied row
        (2, "price", "Too far", None),
        (3, None, None, "Timing"),
        (None, "price", None, None),
    ], OBJECTIONS_SCHEMA)
    t = build_tables(spark, demos=[(1, "en", 40), (1, "en", 90), (None, "en", 10)])
    got = rows(journeys.objection_after_demo(objections, t.demos))
    assert got == Counter({
        (True, "demo", "price", 2, 1): 1,
        (False, "demo", "price", 1, 1): 1,
        (False, "consider", "too far", 1, 1): 1,
        (False, "convert", "timing", 1, 1): 1,
    })


def test_source_cycle_mix_shares_each_cycles_leads_over_channels(spark):
    assignments = [
        ("S1", "J1", 1, 1), ("S1", "J1", 1, 2), ("S1", "J1", 1, 3), ("S1", "J2", 1, 4),
        ("S2", "J3", 2, 5), ("S2", "J3", 2, 7), ("S2", "J5", 2, 8),
        ("S3", "J4", 3, 6), ("S3", "J4", 3, 6),  # a copied row
        ("S3", "J4", 3, 99),  # a lead absent from the lead table
    ]
    t = build_tables(spark, assignments=assignments)
    got = rows(teams.source_cycle_mix(t.assignments, t.leads))
    assert got == Counter({
        (1, "search", 2, 50.0): 1, (1, "ads", 2, 50.0): 1,
        (2, "referral", 2, 66.67): 1, (2, "ads", 1, 33.33): 1,
        (3, "search", 1, 50.0): 1, (3, None, 1, 50.0): 1,
    })


def test_junior_load_balance_spreads_distinct_leads_over_juniors(spark):
    assignments = [
        ("S1", "J1", 1, 1), ("S1", "J1", 1, 2), ("S1", "J1", 1, 3),
        ("S1", "J1", 1, 3),  # a copied row counts once
        ("S1", "J2", 1, 4),
        ("S2", "J3", 1, 5), ("S2", "J3", 1, 6),
        ("S1", None, 1, 7),
        ("S2", "J3", 2, 8),
        ("S2", "J4", None, 9),
    ]
    t = build_tables(spark, assignments=assignments)
    got = rows(teams.junior_load_balance(t.assignments))
    assert got == Counter({
        (1, 3, 3, 2.0, 1): 1,
        (2, 1, 1, 1.0, 1): 1,
        (None, 1, 1, 1.0, 1): 1,
    })


def test_lead_touch_sequence_merges_equal_neighbours_and_counts_paths(spark):
    t = build_tables(spark, calls=[
        (1, "J1", 1, "lead", "successful", "lead_introduction"),
        (1, "J1", 2, "lead", "successful", "lead_introduction"),  # the same step again: one entry
        (1, "J1", 5, "conversion", "successful", "successful_conversion"),
        (1, "J1", 5, "lead", "successful", "demo_schedule"),  # the same day: funnel order
        (2, "J1", 3, "conversion", "successful", "successful_conversion"),
        (2, "J1", 4, "lead", "successful", "demo_schedule"),  # after the conversion
        (2, "J1", 4, "lead", "successful", "callback"),
        (3, "J1", 3, "conversion", "successful", "successful_conversion"),
        (3, "J1", 4, "lead", "successful", "demo_schedule"),
        (4, "J1", 1, "lead", "successful", "lead_introduction"),  # never converted
        (None, "J1", 1, "conversion", "successful", "successful_conversion"),
    ])
    assert rows(journeys.lead_touch_sequence(t.calls)) == Counter([
        ("lead_introduction>demo_schedule>successful_conversion", 3, 1), ("successful_conversion>demo_schedule", 2, 2)])


def test_orphan_calls_of_a_lead_with_most_of_the_log(spark):
    calls = [(77, "J1", 1, "lead", "successful", "callback")] * 200 + [(1, "J1", 1, "lead", "successful", "callback"), (None, "J1", 1, "lead", None, None)]
    t = build_tables(spark, calls=calls)
    copied = t.calls.unionByName(t.calls.where("call_id <= 50"))
    got = quality.orphan_calls(copied, t.leads).collect()
    assert sorted(r.call_id for r in got) == list(range(1, 201)) and {r.lead_id for r in got} == {77}
