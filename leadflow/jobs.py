"""Runnable entry points: one ``(spark, tables_dir) -> DataFrame`` function per query.

``tables_dir`` holds the funnel tables as ``<name>.parquet`` (leads, calls,
demos, objections, assignments). Report functions are lazy and return the
report's DataFrame. Jobs that write (ingest, snapshot, streams, refresh) put
their output under the session's ``spark.checkpoint.dir``, in a folder per
job and source, run to completion, and return the written result read back.

From the command line::

    python -m leadflow.jobs city_conversion_rate /data/funnel /data/out/city_rate
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from leadflow import operators
from leadflow.plans import (
    activity,
    approximate,
    business,
    effects,
    facts,
    insights,
    journeys,
    leadership,
    managers,
    phrases,
    quality,
    refresh,
    scoring,
    teams,
    worklists,
)
from leadflow.sources import ingest
from leadflow.sources.storage import job_dir, write_new_version
from leadflow.sources.tables import read_table, read_tables, table_path
from leadflow.streaming import calls as call_streams
from leadflow.streaming import follow_ups
from leadflow.streaming import leads as lead_streams
from leadflow.streaming import reach, show_ups, team_counts


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Business team reports.

def call_reasons(spark, tables_dir):
    return business.call_reasons(_t(spark, tables_dir, "calls"))


def conversion_count(spark, tables_dir):
    return business.conversion_count(_t(spark, tables_dir, "calls"))


def current_conversions(spark, tables_dir):
    return business.current_conversions(_t(spark, tables_dir, "calls"))


def stage_success_rate(spark, tables_dir):
    return business.stage_success_rate(_t(spark, tables_dir, "calls"))


def demo_coverage(spark, tables_dir):
    return business.demo_coverage(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "demos"))


def stage_drop_off_rate(spark, tables_dir):
    return business.stage_drop_off_rate(_t(spark, tables_dir, "calls"))


def demo_watch_by_language(spark, tables_dir):
    return business.demo_watch_by_language(_t(spark, tables_dir, "demos"))


def lead_volume_by_source(spark, tables_dir):
    return business.lead_volume_by_source(_t(spark, tables_dir, "leads"))


def city_conversion_rate(spark, tables_dir):
    return business.city_conversion_rate(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def objection_counts(spark, tables_dir):
    return business.objection_counts(_t(spark, tables_dir, "objections"))


def funnel_stage_counts(spark, tables_dir):
    return business.funnel_stage_counts(_t(spark, tables_dir, "calls"))


# Business leads reports.

def team_performance(spark, tables_dir):
    return leadership.team_performance(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def cycle_conversions(spark, tables_dir):
    return leadership.cycle_conversions(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def age_conversion_share(spark, tables_dir):
    return leadership.age_conversion_share(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def senior_aging(spark, tables_dir):
    return leadership.senior_aging(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def junior_aging_rank(spark, tables_dir):
    return leadership.junior_aging_rank(_t(spark, tables_dir, "calls"))


def best_juniors(spark, tables_dir):
    return leadership.best_juniors(_t(spark, tables_dir, "calls"))


# Manager reports.

def team_score(spark, tables_dir):
    return managers.team_score(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def team_contribution(spark, tables_dir):
    return managers.team_contribution(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def city_lead_distribution(spark, tables_dir):
    return managers.city_lead_distribution(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def follow_up_attempts(spark, tables_dir):
    return managers.follow_up_attempts(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def top_juniors(spark, tables_dir):
    return managers.top_juniors(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


# Funnel operators on their own.

def converted_leads(spark, tables_dir):
    return operators.converted_leads(_t(spark, tables_dir, "calls"))


def latest_successful_call(spark, tables_dir):
    return insights.latest_successful_call(_t(spark, tables_dir, "calls"))


def team_lead_counts(spark, tables_dir):
    return operators.team_lead_counts(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "assignments"))


def lead_aging(spark, tables_dir):
    return operators.lead_aging(_t(spark, tables_dir, "calls"))


def conversion_by_source(spark, tables_dir):
    return insights.conversion_by_source(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


# Further analyses.

def call_outcomes_by_reason(spark, tables_dir):
    return insights.call_outcomes_by_reason(_t(spark, tables_dir, "calls"))


def funnel_reach_counts(spark, tables_dir):
    return insights.funnel_reach_counts(_t(spark, tables_dir, "calls"))


def lead_time_to_conversion(spark, tables_dir):
    return insights.lead_time_to_conversion(_t(spark, tables_dir, "calls"))


def junior_activity_daily(spark, tables_dir):
    return insights.junior_activity_daily(_t(spark, tables_dir, "calls"))


def junior_conversion_summary(spark, tables_dir):
    return insights.junior_conversion_summary(_t(spark, tables_dir, "calls"))


def monthly_conversions(spark, tables_dir):
    return insights.monthly_conversions(_t(spark, tables_dir, "calls"))


def cycle_senior_conversions(spark, tables_dir):
    return insights.cycle_senior_conversions(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def demo_engagement_by_city(spark, tables_dir):
    return insights.demo_engagement_by_city(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "demos"))


def objection_counts_by_step(spark, tables_dir):
    return insights.objection_counts_by_step(_t(spark, tables_dir, "objections"))


def stage_transition_counts(spark, tables_dir):
    return insights.stage_transition_counts(_t(spark, tables_dir, "calls"))


def demo_to_conversion(spark, tables_dir):
    return insights.demo_to_conversion(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "demos"),
                                       _t(spark, tables_dir, "calls"))


def assignment_history(spark, tables_dir):
    return insights.assignment_history(_t(spark, tables_dir, "assignments"))


def senior_team_roster(spark, tables_dir):
    return insights.senior_team_roster(_t(spark, tables_dir, "assignments"))


def source_funnel_reach(spark, tables_dir):
    return insights.source_funnel_reach(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def junior_stage_success(spark, tables_dir):
    return insights.junior_stage_success(_t(spark, tables_dir, "calls"))


def stage_conversion_time(spark, tables_dir):
    return journeys.stage_conversion_time(_t(spark, tables_dir, "calls"))


def junior_reassignment_effect(spark, tables_dir):
    return teams.junior_reassignment_effect(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def objection_by_source(spark, tables_dir):
    return journeys.objection_by_source(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "objections"))


def assignment_follow_through(spark, tables_dir):
    return teams.assignment_follow_through(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def conversion_effort(spark, tables_dir):
    return journeys.conversion_effort(_t(spark, tables_dir, "calls"))


def registration_cohort_conversion(spark, tables_dir):
    return journeys.registration_cohort_conversion(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def demo_watch_conversion(spark, tables_dir):
    return journeys.demo_watch_conversion(_t(spark, tables_dir, "demos"), _t(spark, tables_dir, "calls"))


def call_cadence_by_junior(spark, tables_dir):
    return teams.call_cadence_by_junior(_t(spark, tables_dir, "calls"))


def demo_language_conversion(spark, tables_dir):
    return journeys.demo_language_conversion(_t(spark, tables_dir, "demos"), _t(spark, tables_dir, "calls"))


def lead_reentry_conversion(spark, tables_dir):
    return journeys.lead_reentry_conversion(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def junior_response_time(spark, tables_dir):
    return teams.junior_response_time(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def stage_regression_leads(spark, tables_dir):
    return journeys.stage_regression_leads(_t(spark, tables_dir, "calls"))


def senior_cycle_trend(spark, tables_dir):
    return teams.senior_cycle_trend(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "calls"))


def objection_after_demo(spark, tables_dir):
    return journeys.objection_after_demo(_t(spark, tables_dir, "objections"), _t(spark, tables_dir, "demos"))


def source_cycle_mix(spark, tables_dir):
    return teams.source_cycle_mix(_t(spark, tables_dir, "assignments"), _t(spark, tables_dir, "leads"))


def lead_touch_sequence(spark, tables_dir):
    return journeys.lead_touch_sequence(_t(spark, tables_dir, "calls"))


def junior_load_balance(spark, tables_dir):
    return teams.junior_load_balance(_t(spark, tables_dir, "assignments"))


def lead_profile(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("leads", "calls", "demos", "assignments"))
    return insights.lead_profile(t.leads, t.calls, t.demos, t.assignments)


# Work lists, credits and scores.

def junior_call_list(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("assignments", "calls", "objections"))
    return worklists.junior_call_list(t.assignments, t.calls, t.objections)


def assign_waiting_leads(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("leads", "assignments", "calls"))
    return worklists.assign_waiting_leads(t.leads, t.assignments, t.calls)


def conversion_credit(spark, tables_dir):
    return worklists.conversion_credit(_t(spark, tables_dir, "calls"))


def lead_conversion_score(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("leads", "calls", "demos"))
    return scoring.lead_conversion_score(t.leads, t.calls, t.demos)


# What makes leads convert.

def conversion_survival(spark, tables_dir):
    return effects.conversion_survival(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def demo_effect(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("leads", "demos", "calls"))
    return effects.demo_effect(t.leads, t.demos, t.calls)


def step_removal_effect(spark, tables_dir):
    return journeys.step_removal_effect(_t(spark, tables_dir, "calls"))


def refusal_phrase_groups(spark, tables_dir):
    return phrases.refusal_phrase_groups(_t(spark, tables_dir, "objections"))


def junior_activity_shifts(spark, tables_dir):
    return activity.junior_activity_shifts(_t(spark, tables_dir, "calls"))


# Load checks, profiles and validation outputs.

def table_row_counts(spark, tables_dir):
    return quality.table_row_counts(read_tables(spark, tables_dir))


def column_null_counts(spark, tables_dir):
    return quality.column_null_counts(read_tables(spark, tables_dir))


def orphan_calls(spark, tables_dir):
    return quality.orphan_calls(_t(spark, tables_dir, "calls"), _t(spark, tables_dir, "leads"))


def duplicate_call_events(spark, tables_dir):
    return quality.duplicate_call_events(_t(spark, tables_dir, "calls"))


def leads_without_calls(spark, tables_dir):
    return quality.leads_without_calls(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "calls"))


def juniors_in_two_teams(spark, tables_dir):
    return quality.juniors_in_two_teams(_t(spark, tables_dir, "assignments"))


def reassigned_leads(spark, tables_dir):
    return quality.reassigned_leads(_t(spark, tables_dir, "assignments"))


def city_name_variants(spark, tables_dir):
    return quality.city_name_variants(_t(spark, tables_dir, "leads"))


def table_scan_leads(spark, tables_dir):
    return _t(spark, tables_dir, "leads")


def table_scan_calls(spark, tables_dir):
    return _t(spark, tables_dir, "calls")


def table_scan_demos(spark, tables_dir):
    return _t(spark, tables_dir, "demos")


def table_scan_objections(spark, tables_dir):
    return _t(spark, tables_dir, "objections")


def table_scan_assignments(spark, tables_dir):
    return _t(spark, tables_dir, "assignments")


# Approximate counts.

def approx_conversion_count(spark, tables_dir):
    return approximate.approx_conversion_count(_t(spark, tables_dir, "calls"))


def approx_lead_volume_by_source(spark, tables_dir):
    return approximate.approx_lead_volume_by_source(_t(spark, tables_dir, "leads"))


def approx_demo_watch_quantiles(spark, tables_dir):
    return approximate.approx_demo_watch_quantiles(_t(spark, tables_dir, "demos"))


# Ingest and snapshot jobs (they write under spark.checkpoint.dir).

def ingest_leads(spark, tables_dir):
    return ingest.ingest_leads(spark, table_path(tables_dir, "leads"), job_dir(spark, "ingest", tables_dir))


def ingest_calls(spark, tables_dir):
    return ingest.ingest_calls(spark, table_path(tables_dir, "calls"), job_dir(spark, "ingest", tables_dir))


def ingest_demos(spark, tables_dir):
    return ingest.ingest_demos(spark, table_path(tables_dir, "demos"), job_dir(spark, "ingest", tables_dir))


def ingest_objections(spark, tables_dir):
    return ingest.ingest_objections(spark, table_path(tables_dir, "objections"),
                                    job_dir(spark, "ingest", tables_dir))


def ingest_assignments(spark, tables_dir):
    return ingest.ingest_assignments(spark, table_path(tables_dir, "assignments"),
                                     job_dir(spark, "ingest", tables_dir))


def leads_current(spark, tables_dir):
    leads = ingest.read_conformed(spark, table_path(tables_dir, "leads"), "leads")
    return ingest.refresh_lead_snapshot(spark, leads, f"{job_dir(spark, 'leads_current', tables_dir)}/snapshot")


def funnel_report_refresh(spark, tables_dir):
    return refresh.write_reports(spark, read_tables(spark, tables_dir), job_dir(spark, "reports", tables_dir))


def tidy_tables(spark, tables_dir):
    return facts.tidy_tables(read_tables(spark, tables_dir), job_dir(spark, "tidy_tables", tables_dir))


def call_facts(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("calls", "leads", "assignments"))
    rows = facts.call_facts(t.calls, t.leads, t.assignments)
    return spark.read.schema(rows.schema).parquet(write_new_version(rows, job_dir(spark, "call_facts", tables_dir)))


# Streaming jobs: the table file is read as a stream, to completion.

def _call_stream(spark, tables_dir):
    return call_streams.read_call_stream(spark, tables_dir, file_glob="calls.parquet")


def calls_stream_ingest(spark, tables_dir):
    work = job_dir(spark, "calls_stream_ingest", tables_dir)
    call_streams.await_all(call_streams.start_calls_ingest(_call_stream(spark, tables_dir), work,
                                                           f"{work}/_checkpoints"))
    return call_streams.read_ingested_calls(spark, work)


def stream_conversion_count(spark, tables_dir):
    work = job_dir(spark, "stream_conversion_count", tables_dir)
    call_streams.await_all(call_streams.start_conversion_count(_call_stream(spark, tables_dir),
                                                               f"{work}/result", f"{work}/_checkpoint"))
    return call_streams.read_conversion_count(spark, f"{work}/result")


def stream_daily_call_counts(spark, tables_dir):
    work = job_dir(spark, "stream_daily_call_counts", tables_dir)
    call_streams.await_all(call_streams.start_daily_call_counts(_call_stream(spark, tables_dir),
                                                                f"{work}/result", f"{work}/_checkpoint"))
    return call_streams.read_daily_call_counts(spark, f"{work}/result")


def stream_latest_lead_state(spark, tables_dir):
    work = job_dir(spark, "stream_latest_lead_state", tables_dir)
    call_streams.await_all(call_streams.start_latest_lead_state(_call_stream(spark, tables_dir),
                                                                f"{work}/result", f"{work}/_checkpoint"))
    return call_streams.read_latest_lead_state(spark, f"{work}/result")


def stream_overdue_follow_ups(spark, tables_dir):
    work = job_dir(spark, "stream_overdue_follow_ups", tables_dir)
    call_streams.await_all(follow_ups.start_overdue_follow_ups(_call_stream(spark, tables_dir), f"{work}/result", f"{work}/_checkpoint"))
    return follow_ups.read_overdue_follow_ups(spark, f"{work}/result")


def incremental_team_counts(spark, tables_dir):
    work = job_dir(spark, "incremental_team_counts", tables_dir)
    call_streams.await_all(team_counts.start_team_counts(team_counts.read_changes(spark, tables_dir), f"{work}/result", f"{work}/_checkpoint"))
    return team_counts.read_team_counts(spark, f"{work}/result")


def period_reach(spark, tables_dir):
    work = job_dir(spark, "period_reach", tables_dir)
    call_streams.await_all(reach.start_daily_reach(_call_stream(spark, tables_dir), f"{work}/result", f"{work}/_checkpoint"))
    return reach.month_reach(reach.read_summaries(spark, f"{work}/result"))


def stream_demo_show_ups(spark, tables_dir):
    work = job_dir(spark, "stream_demo_show_ups", tables_dir)
    call_streams.await_all(show_ups.start_demo_show_ups(show_ups.read_demo_facts(spark, tables_dir), f"{work}/result", f"{work}/_checkpoint"))
    return show_ups.read_demo_show_ups(spark, f"{work}/result")


def leads_cdc_merge(spark, tables_dir):
    work = job_dir(spark, "leads_cdc_merge", tables_dir)
    stream = lead_streams.read_lead_stream(spark, tables_dir, file_glob="leads.parquet")
    call_streams.await_all(lead_streams.start_leads_cdc_merge(stream, work, f"{work}/_checkpoints"))
    return lead_streams.read_lead_snapshot(spark, work)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print("usage: python -m leadflow.jobs QUERY TABLES_DIR OUTPUT_DIR", file=sys.stderr)
        return 2
    name, tables_dir, output = argv
    job = globals().get(name)
    # Only the query functions defined here, not the names this module imports.
    if not callable(job) or getattr(job, "__module__", None) != __name__ or name.startswith("_") or name == "main":
        print(f"unknown query {name!r}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"leadflow-{name}").getOrCreate()
    job(spark, tables_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
