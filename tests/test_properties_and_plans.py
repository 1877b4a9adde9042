"""Invariants between reports, the order of the sorted reports, and the shape of the plans.

The invariants run on the odd-row tables and on random call logs; the plan
checks read the physical plan Spark chooses for each report.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.functions.vocabulary import REASON_PRIORITY
from leadflow.operators.funnel import lead_junior_calls
from leadflow.operators.shared import CallReductions
from leadflow.plans import business, leadership, managers
from leadflow.sources.tables import CALLS_SCHEMA, read_table, read_tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_dir(test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return read_tables(spark, odd_dir)


def scalar(df):
    return df.first()[0]


def reached_leads(calls):
    return calls.where((F.col("call_status") == "successful") & F.col("lead_id").isNotNull()) \
        .select("lead_id").distinct().count()


def test_current_conversions_never_exceed_conversions(odd):
    current = sum(r.lead_count for r in business.current_conversions(odd.calls).collect())
    assert current <= scalar(business.conversion_count(odd.calls))


def test_success_rates_are_percentages(odd):
    rates = [r.success_rate for r in business.stage_success_rate(odd.calls).collect()]
    assert all(r is None or 0 <= r <= 100 for r in rates)


def test_objection_counts_cover_three_values_per_row(odd):
    total = sum(r.cnt for r in business.objection_counts(odd.objections).collect())
    assert total == 3 * odd.objections.count()


def test_funnel_stage_counts_cover_every_reached_lead(odd):
    total = sum(r.lead_count for r in business.funnel_stage_counts(odd.calls).collect())
    assert total == reached_leads(odd.calls)


def test_city_reports_agree_on_shared_cities(odd):
    rate = {r.current_city: r.conversion_rate_in_percentage
            for r in business.city_conversion_rate(odd.leads, odd.calls).collect() if r.current_city is not None}
    dist = {r.current_city: r.conv_percent
            for r in managers.city_lead_distribution(odd.leads, odd.calls).collect() if r.current_city is not None}
    assert dist
    for city, pct in dist.items():
        assert rate[city] == pct


@pytest.mark.parametrize("report", ["current_conversions", "team_performance", "stage_transition_counts",
                                    "city_conversion_rate", "lead_profile", "senior_aging"])
def test_row_order_and_partitioning_do_not_change_results(spark, odd_dir, report, tmp_path):
    # Rewrite the tables shuffled into a different number of files, then compare.
    shuffled = str(tmp_path)
    for name in ("leads", "calls", "demos", "assignments"):
        read_table(spark, odd_dir, name).orderBy(F.rand(seed=7)).repartition(5) \
            .write.parquet(f"{shuffled}/{name}.parquet")
    assert bag(getattr(jobs, report)(spark, shuffled)) == bag(getattr(jobs, report)(spark, odd_dir))


def descending(values):
    present = [v for v in values if v is not None]
    nulls_last = all(v is None for v in values[len(present):])
    return present == sorted(present, reverse=True) and nulls_last


def test_sorted_reports_come_highest_first(odd):
    assert descending([r.drop_off_rate for r in business.stage_drop_off_rate(odd.calls).collect()])
    assert descending([r.lead_count for r in business.lead_volume_by_source(odd.leads).collect()])
    assert descending([r.conversion_rate_in_percentage
                       for r in business.city_conversion_rate(odd.leads, odd.calls).collect()])


STAGES = ["lead", "awareness", "consideration", "conversion", None]
STATUSES = ["successful", "unsuccessful", "Successful", None]
REASONS = [*REASON_PRIORITY, "callback", None]

call_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["J1", "J2", None]),
        st.sampled_from(STAGES),
        st.sampled_from(STATUSES),
        st.sampled_from(REASONS),
        st.integers(0, 4),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=call_rows)
def test_invariants_hold_on_random_call_logs(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    data = [(n, lead, junior, stage, status, reason, dt.date(2024, 1, 1) + dt.timedelta(days=day), ts)
            for n, (lead, junior, stage, status, reason, day) in enumerate(rows, start=1)]
    calls = spark.createDataFrame(data, CALLS_SCHEMA)
    converted = scalar(business.conversion_count(calls))
    current = sum(r.lead_count for r in business.current_conversions(calls).collect())
    assert current <= converted
    rates = [r.success_rate for r in business.stage_success_rate(calls).collect()]
    assert all(r is None or 0 <= r <= 100 for r in rates)
    assert sum(r.lead_count for r in business.funnel_stage_counts(calls).collect()) == reached_leads(calls)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian_product_in_any_report(spark, odd_dir):
    # city_name_variants alone needs Python: Spark has no Unicode normalization.
    for name in ("team_score", "team_performance", "age_conversion_share", "demo_coverage",
                 "team_contribution", "lead_profile", "stage_transition_counts", "current_conversions"):
        plan = physical_plan(getattr(jobs, name)(spark, odd_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_city_name_variants_runs_python_on_distinct_spellings_only(spark, odd_dir):
    plan = physical_plan(jobs.city_name_variants(spark, odd_dir))
    python_at = plan.index("ArrowEvalPython")
    aggregate_at = plan.index("HashAggregate")
    # The plan string lists parents first: the Python step sits above the grouping.
    assert python_at < aggregate_at


@pytest.mark.parametrize("name,table", [("lead_aging", "calls"), ("objection_counts", "objections"),
                                        ("team_performance", "calls"), ("stage_transition_counts", "calls")])
def test_one_scan_of_the_table(spark, odd_dir, name, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count(f"{table}.parquet") == 1


def test_reports_on_written_shared_reductions_do_not_scan_the_call_log(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir)
    shared = CallReductions(tables.calls, tables.assignments).written(str(tmp_path / "shared"))
    plans = {
        "conversion_count": business.conversion_count(tables.calls, shared),
        "current_conversions": business.current_conversions(tables.calls, shared),
        "stage_success_rate": business.stage_success_rate(tables.calls, shared),
        "stage_drop_off_rate": business.stage_drop_off_rate(tables.calls, shared),
        "funnel_stage_counts": business.funnel_stage_counts(tables.calls, shared),
        "age_conversion_share": leadership.age_conversion_share(tables.leads, tables.calls, shared),
        "best_juniors": leadership.best_juniors(tables.calls, shared),
        "team_score": managers.team_score(tables.calls, tables.assignments, shared),
        "team_contribution": managers.team_contribution(tables.calls, tables.assignments, shared),
        "top_juniors": managers.top_juniors(tables.calls, tables.assignments, shared=shared),
    }
    for name, df in plans.items():
        assert "calls.parquet" not in physical_plan(df), name
        assert bag(df) == bag(getattr(jobs, name)(spark, odd_dir)), name


def test_team_counts_need_the_assignments(spark, odd_dir):
    calls = read_tables(spark, odd_dir).calls
    with pytest.raises(ValueError):
        CallReductions(calls).team_counts


def test_reductions_from_the_lead_junior_summary_equal_the_operators(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    direct = CallReductions(tables.calls, tables.assignments)
    summary = lead_junior_calls(tables.calls, with_latest=True)
    derived = CallReductions(tables.calls, tables.assignments, summary)
    for name in ("converted", "latest", "latest_first", "team_counts", "aging"):
        assert bag(getattr(derived, name)) == bag(getattr(direct, name)), name
