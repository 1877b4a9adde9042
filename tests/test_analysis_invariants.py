"""Invariants of the lead movement and team analyses on the odd-row tables and the smallest scale.

Each check ties an analysis to a plain count over its input or to another
analysis, so it holds whatever the data: parts add up to their whole,
counts nest, and every lead is counted once.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators.funnel import converted_leads
from leadflow.plans import journeys, teams
from leadflow.sources.tables import read_tables


@pytest.fixture(scope="module", params=("odd", "sf0.001"))
def tables(request, spark, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return read_tables(spark, folder)


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_every_demo_viewer_falls_in_one_watch_band(tables):
    viewers = tables.demos.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    bands = journeys.demo_watch_conversion(tables.demos, tables.calls)
    assert total(bands, "leads") == viewers.count()
    assert total(bands, "converted") == viewers.join(converted_leads(tables.calls), "lead_id").count()


def test_every_assigned_lead_takes_one_assignment_path(tables):
    a = tables.assignments
    assigned = a.where(F.col("lead_id").isNotNull() & F.col("jnr_sm_id").isNotNull()).select("lead_id").distinct()
    paths = teams.junior_reassignment_effect(a, tables.calls)
    assert total(paths, "leads") == assigned.count()
    assert paths.select("assignment_path").distinct().count() == paths.count()


def test_follow_through_parts_add_up_to_the_assignments(tables):
    rows = teams.assignment_follow_through(tables.assignments, tables.calls).collect()
    for r in rows:
        assert r.called_by_assigned + r.called_by_others_only + r.never_called == r.assignments


def test_calls_before_conversion_nest(tables):
    rows = journeys.conversion_effort(tables.calls).collect()
    assert len(rows) == len({r.lead_id for r in rows})
    for r in rows:
        assert 0 <= r.successful_calls_before <= r.calls_before
        assert r.call_days_before <= r.calls_before


def test_cohort_counts_nest_and_cover_every_lead(tables):
    cohorts = journeys.registration_cohort_conversion(tables.leads, tables.calls)
    for r in cohorts.collect():
        assert r.converted_by_day_30 <= r.converted_by_day_90 <= r.converted <= r.leads
    leads = tables.leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().count()
    assert total(cohorts, "leads") == leads


def test_regressed_leads_stand_behind_their_furthest_stage(tables):
    order = {"lead": 1, "awareness": 2, "consideration": 3, "conversion": 4}
    rows = journeys.stage_regression_leads(tables.calls).collect()
    assert len(rows) == len({r.lead_id for r in rows})
    for r in rows:
        assert order[r.current_stage] < order[r.furthest_stage]


def test_cycle_trend_changes_follow_the_percentages(tables):
    rows = teams.senior_cycle_trend(tables.assignments, tables.calls).collect()
    by_key = {(r.snr_sm_id, r.cycle): r for r in rows}
    for r in rows:
        if r.previous_cycle is None:
            assert r.change_pct is None
            continue
        before = by_key[(r.snr_sm_id, r.previous_cycle)]
        assert before.cycle < r.cycle
        if r.conversion_pct is not None and before.conversion_pct is not None:
            assert r.change_pct == r.conversion_pct - before.conversion_pct


def test_response_times_cover_the_answered_assignments(tables):
    for r in teams.junior_response_time(tables.assignments, tables.calls).collect():
        assert 0 <= r.answered <= r.assignments
        assert (r.median_days is None) == (r.answered == 0)
        if r.answered:
            assert r.median_days >= 0 and r.avg_days >= 0
