"""Queries against their DuckDB SQL on random small tables.

Hypothesis builds tables full of what real data holds in small doses: re-sent
copies of a call, NULL leads, juniors, stages, statuses and dates, status and
city spellings that are not exact, repeated lead rows, and many calls of a
lead on one day. The first test varies the call log alone, with NULL dates
as well, for the call-log analyses; the second varies all five tables, within
the columns the data always fills, for every query that has SQL. The tables
are written as Parquet; the Spark query and its SQL read the same files.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import leadflow
from leadflow import jobs
from leadflow.functions.vocabulary import REASON_PRIORITY
from leadflow.sources.tables import CALLS_SCHEMA, SCHEMAS
from tests.test_queries_match_sql import _bag

QUERIES = (
    "stage_conversion_time",
    "conversion_effort",
    "call_cadence_by_junior",
    "stage_regression_leads",
    "junior_activity_daily",
    "stage_transition_counts",
)
SQL = {name: next(Path(leadflow.__file__).resolve().parent.rglob(f"{name}.sql")).read_text() for name in QUERIES}

call_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 4, None]),
        st.sampled_from(["J1", "J2", None]),
        st.sampled_from(["lead", "awareness", "consideration", "conversion", None]),
        st.sampled_from(["successful", "successful", "unsuccessful", "Successful", None]),
        st.sampled_from([*REASON_PRIORITY, "callback", None]),
        st.sampled_from([0, 1, 2, 5, 9, None]),
        st.integers(1, 2),
    ),
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=call_rows)
def test_call_log_analyses_match_sql_on_random_logs(spark, rows):
    ts = dt.datetime(2024, 2, 1)
    data = []
    for call_id, (lead, junior, stage, status, reason, day, copies) in enumerate(rows, start=1):
        date = None if day is None else dt.date(2024, 1, 1) + dt.timedelta(days=day)
        data += [(call_id, lead, junior, stage, status, reason, date, ts)] * copies
    folder = tempfile.mkdtemp(prefix="random-calls-")
    spark.createDataFrame(data, CALLS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "calls.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW calls AS SELECT * FROM read_parquet('{folder}/calls.parquet/*.parquet')")
    try:
        for name in QUERIES:
            got = getattr(jobs, name)(spark, folder)
            expected = con.execute(SQL[name]).fetchall()
            assert _bag(got.collect()) == _bag(expected), name
    finally:
        con.close()


# Jobs that write tables or run streams are checked elsewhere; every other query with SQL runs here.
WRITING_JOBS = ("ingest_", "stream_", "calls_stream_ingest", "leads_current", "leads_cdc_merge")
REPORTS = sorted(
    p.stem for p in Path(leadflow.__file__).resolve().parent.rglob("*.sql") if not p.stem.startswith(WRITING_JOBS)
)

LEAD_IDS = st.sampled_from([1, 2, 3, 4, 5, None])
MOMENTS = st.sampled_from([dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 20, 23, 30), dt.datetime(2024, 3, 2)])
tables = st.fixed_dictionaries({
    "leads": st.lists(st.tuples(
        LEAD_IDS, st.sampled_from([20, 30, 999, None]), st.sampled_from(["Avon", "avon ", None]),
        st.sampled_from(["ads", "search", None]), MOMENTS, MOMENTS,
    ), max_size=10),
    "calls": st.lists(st.tuples(
        LEAD_IDS, st.sampled_from(["J1", "J2", "J3", None]),
        st.sampled_from(["lead", "awareness", "consideration", "conversion", None]),
        st.sampled_from(["successful", "successful", "unsuccessful", "Successful", None]),
        st.sampled_from([*REASON_PRIORITY, "callback", None]),
        st.sampled_from([0, 1, 3, 40, 120]), st.integers(1, 2),
    ), max_size=30),
    "demos": st.lists(st.tuples(
        LEAD_IDS, st.sampled_from(["en", " EN", None]), st.sampled_from([0, 30, 100, 180, None]),
    ), max_size=8),
    "objections": st.lists(st.tuples(
        LEAD_IDS, *[st.sampled_from(["price", "Price ", "other: too far", None])] * 3,
    ), max_size=6),
    "assignments": st.lists(st.tuples(
        st.sampled_from(["S1", "S2", None]), st.sampled_from(["J1", "J2", "J3"]),
        st.sampled_from([1, 2, 3, None]), st.sampled_from([1, 2, 3, 4, 5]), st.sampled_from([0, 2, 30]),
    ), max_size=10),
})


def _write_tables(spark, t, folder):
    start = dt.date(2024, 1, 1)
    rows = {
        "leads": [(i, a, "other", c, "graduate", "business", s, r, u) for i, a, c, s, r, u in t["leads"]],
        "calls": [row for n, (lead, j, stage, status, reason, day, copies) in enumerate(t["calls"], start=1)
                  for row in [(n, lead, j, stage, status, reason, start + dt.timedelta(days=day),
                               dt.datetime(2024, 6, 1))] * copies],
        "demos": [(i, start, lang, pct) for i, lang, pct in t["demos"]],
        "objections": list(t["objections"]),
        "assignments": [(s, j, c, i, start + dt.timedelta(days=d)) for s, j, c, i, d in t["assignments"]],
    }
    for name, data in rows.items():
        df = spark.createDataFrame(data, SCHEMAS[name]).coalesce(1)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
