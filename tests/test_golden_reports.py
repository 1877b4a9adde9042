"""The 22 funnel reports on a nine-lead fixture whose answers were worked out by hand.

What each lead exercises:

1. three failed calls (two identical) push drop-off over 100; two demo rows count once
2. converts, then is called again: ever converted but not currently
3. never reached, yet weighs on its junior in the senior's mean aging
4. an unlisted reason ties with its conversion, so the two latest-call rules disagree
5. converts on the day of its introduction: a date tie and zero aging
6. its city, cycle and team have no conversion: 0, NULL or no row, depending on the report
7. converted with a NULL city and age
8. its junior has no conversion inside a team that has some
9. never assigned or called; lead 99 is an orphan demo row
"""

from __future__ import annotations

from collections import Counter

import pytest

from leadflow.operators.funnel import team_lead_counts
from leadflow.plans import business, leadership, managers
from tests.conftest import CALLS_ROWS, build_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def ordered(df):
    return [tuple(r) for r in df.collect()]


CASES = {
    "call_reasons": (lambda t: business.call_reasons(t.calls), [
        ("callback",), ("demo_not_attended",), ("followup_for_consideration",), ("lead_introduction",),
        ("post_demo_followup",), ("successful_conversion",)]),
    "conversion_count": (lambda t: business.conversion_count(t.calls), [(5,)]),
    "current_conversions": (lambda t: business.current_conversions(t.calls), [("conversion", 3)]),
    "stage_success_rate": (lambda t: business.stage_success_rate(t.calls), [
        ("lead", 87), ("awareness", 50), ("consideration", 100), ("conversion", 100)]),
    "demo_coverage": (lambda t: business.demo_coverage(t.leads, t.demos), [(6, 3)]),
    "stage_drop_off_rate": (lambda t: business.stage_drop_off_rate(t.calls), [
        ("awareness", 150), ("lead", 12), ("consideration", 0), ("conversion", 0)]),
    "demo_watch_by_language": (lambda t: business.demo_watch_by_language(t.demos), [
        ("en", 62), ("es", 33), ("fr", None)]),
    "lead_volume_by_source": (lambda t: business.lead_volume_by_source(t.leads), [
        (4, "search"), (3, "ads"), (2, "referral")]),
    "city_conversion_rate": (lambda t: business.city_conversion_rate(t.leads, t.calls), [
        ("Avon", 66), ("Bexley", 66), (None, 0), ("Corby", 0)]),
    "objection_counts": (lambda t: business.objection_counts(t.objections), [
        (7, None), (3, "price"), (2, "timing")]),
    "funnel_stage_counts": (lambda t: business.funnel_stage_counts(t.calls), [
        ("conversion", 4), ("consideration", 1), ("awareness", 1), ("lead", 1)]),
    "team_performance": (lambda t: leadership.team_performance(t.calls, t.assignments), [
        ("S1", 4, 3, 75), ("S2", 3, 2, 66), ("S3", 1, None, None)]),
    "cycle_conversions": (lambda t: leadership.cycle_conversions(t.assignments, t.calls), [
        (1, 4, 3), (2, 3, 2), (3, 1, None)]),
    "age_conversion_share": (lambda t: leadership.age_conversion_share(t.leads, t.calls), [
        (20, 50.0), (25, 50.0), (None, 25.0)]),
    "senior_aging": (lambda t: leadership.senior_aging(t.calls, t.assignments), [("S1", 5), ("S2", 3)]),
    "junior_aging_rank": (lambda t: leadership.junior_aging_rank(t.calls), [
        ("J1", 3, 1), ("J3", 3, 1), ("J2", 12, 2)]),
    "best_juniors": (lambda t: leadership.best_juniors(t.calls), [("J1",), ("J3",)]),
    "team_score": (lambda t: managers.team_score(t.calls, t.assignments), [("S1", 15), ("S2", 22)]),
    "team_contribution": (lambda t: managers.team_contribution(t.calls, t.assignments), [
        ("S1", 60.0), ("S2", 40.0)]),
    "city_lead_distribution": (lambda t: managers.city_lead_distribution(t.leads, t.calls), [
        ("Avon", 3, 2, 66), ("Bexley", 3, 2, 66), (None, None, 1, None)]),
    "follow_up_attempts": (lambda t: managers.follow_up_attempts(t.calls, t.assignments), [
        ("S1", 5), ("S2", 3), ("S3", 2)]),
    "top_juniors": (lambda t: managers.top_juniors(t.calls, t.assignments), [
        ("S1", "J1", 2, 1), ("S1", "J2", 1, 2), ("S2", "J3", 2, 1)]),
}

ORDERED = {"stage_drop_off_rate", "lead_volume_by_source", "city_conversion_rate"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report(golden, name):
    build, expected = CASES[name]
    df = build(golden)
    assert rows(df) == Counter(expected)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(golden, name):
    build, _ = CASES[name]
    got = ordered(build(golden))
    column = {"stage_drop_off_rate": 1, "lead_volume_by_source": 0, "city_conversion_rate": 1}[name]
    values = [r[column] for r in got]
    assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))


def test_null_demo_key_defeats_not_in(spark):
    from tests.conftest import DEMOS_ROWS
    t = build_tables(spark, demos=DEMOS_ROWS + [(None, "en", 10)])
    assert rows(business.demo_coverage(t.leads, t.demos)) == Counter([(0, 3)])


def test_junior_in_two_teams(spark):
    t = build_tables(spark, calls=CALLS_ROWS + [(8, "J1", 9, "conversion", "successful", "successful_conversion")])
    assert rows(leadership.team_performance(t.calls, t.assignments)) == Counter(
        [("S1", 4, 4, 100), ("S2", 4, 5, 125), ("S3", 1, None, None)])
    assert rows(managers.team_score(t.calls, t.assignments)) == Counter([("S1", 20), ("S2", 41)])
    assert rows(leadership.junior_aging_rank(t.calls)) == Counter([("J1", 3, 1), ("J3", 3, 1), ("J2", 12, 2)])


def test_nobody_currently_converted(spark):
    t = build_tables(spark, calls=[r for r in CALLS_ROWS if r[0] == 2])
    assert rows(leadership.age_conversion_share(t.leads, t.calls)) == Counter([(20, None)])


def test_empty_tables(spark):
    t = build_tables(spark, leads=[], demos=[], calls=[], objections=[], assignments=[])
    assert rows(business.conversion_count(t.calls)) == Counter([(0,)])
    assert rows(business.demo_coverage(t.leads, t.demos)) == Counter([(0, 0)])
    for name, (build, _) in CASES.items():
        if name not in ("conversion_count", "demo_coverage"):
            assert build(t).collect() == [], name


def test_calls_without_status_count_no_conversion(spark):
    # A conversion reason with a NULL status is no conversion, and the team still counts 0, not NULL.
    t = build_tables(spark, calls=[(1, "J1", 1, "conversion", None, "successful_conversion")],
                     assignments=[("S1", "J1", 1, 1)])
    assert rows(team_lead_counts(t.calls, t.assignments)) == Counter([("S1", "J1", 1, 0)])


def test_stage_held_by_calls_without_a_lead_only(spark):
    """Such calls are ranked like those of a lead, but count as no lead."""
    calls = build_tables(spark, calls=[(1, "J1", 1, "lead", "successful", "lead_introduction"), (None, "J1", 1, "lead", "successful", "callback"),
                                       (None, "J1", 2, "conversion", "successful", "successful_conversion")]).calls
    assert {tuple(r) for r in business.funnel_stage_counts(calls).collect()} == {("lead", 1), ("conversion", 0)}
    assert [tuple(r) for r in business.current_conversions(calls).collect()] == [("conversion", 0)]
    assert business.conversion_count(calls).first()[0] == 0
