"""Jobs whose result SQL cannot state exactly: approximate counts, the report refresh, the lead snapshot.

Approximate counts are checked against exact counts within their error
bounds; the refresh against the reports it writes; the snapshot by rerunning
it and by merging older rows on top of it.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow.functions.columns import conversion_call
from leadflow.plans import approximate, refresh
from leadflow.sources import ingest
from leadflow.sources.storage import list_children, work_dir
from leadflow.sources.tables import read_table, read_tables, table_path


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_dir(test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


def test_approx_conversion_count_is_within_five_percent(spark, odd_dir):
    calls = read_table(spark, odd_dir, "calls")
    exact = calls.where(conversion_call() & F.col("lead_id").isNotNull()).select("lead_id").distinct().count()
    approx = approximate.approx_conversion_count(calls).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_lead_volume_by_source_keeps_every_channel(spark, odd_dir):
    leads = read_table(spark, odd_dir, "leads")
    exact = dict(leads.groupBy("lead_gen_source").agg(F.count_distinct("lead_id")).collect())
    approx = {r.lead_gen_source: r.lead_count for r in approximate.approx_lead_volume_by_source(leads).collect()}
    assert set(approx) == set(exact)
    for source, n in exact.items():
        assert abs(approx[source] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_are_values_near_the_exact_rank(spark, odd_dir):
    demos = read_table(spark, odd_dir, "demos")
    values = defaultdict(list)
    for r in demos.where(F.col("watched_percentage").isNotNull()).collect():
        values[r.language].append(r.watched_percentage)
    result = approximate.approx_demo_watch_quantiles(demos).collect()
    assert {r.language for r in result} == set(values)
    for r in result:
        vs = sorted(values[r.language])
        n = len(vs)
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            target = math.ceil(q * n)
            lowest = sum(1 for x in vs if x < v) + 1
            highest = sum(1 for x in vs if x <= v)
            assert lowest - slack <= target <= highest + slack


def test_refresh_writes_every_report_and_replaces_the_last_run(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="reports-")
    first = dict(refresh.write_reports(spark, tables, out).collect())
    second = dict(refresh.write_reports(spark, tables, out).collect())
    assert first == second
    # Each run removes the scratch folder it wrote its shared reductions to.
    assert list_children(spark, f"{work_dir(spark)}/leadflow/refresh-shared") == []
    assert set(first) == {name for name, _ in refresh.REPORTS}
    # The written reports read the shared reductions; each must equal the
    # report built straight from the tables.
    for name, build in refresh.REPORTS:
        assert bag(spark.read.parquet(f"{out}/{name}")) == bag(build(tables, None)), name


def test_call_ingest_splits_clean_calls_and_quarantine_in_one_output(spark, odd_dir):
    raw = read_table(spark, odd_dir, "calls")
    out = tempfile.mkdtemp(prefix="ingest-")
    clean = ingest.ingest_calls(spark, table_path(odd_dir, "calls"), out)
    _, quarantine_path = ingest.split_paths("calls", out)
    quarantine = ingest.read_clean(spark, "calls", quarantine_path)
    assert clean.where(F.col("lead_id").isNull()).count() == 0
    assert quarantine.where(F.col("lead_id").isNotNull()).count() == 0
    # One row per call id on each side; together they hold every call id of the input.
    for side in (clean, quarantine):
        assert side.count() == side.select("call_id").distinct().count()
    assert bag(quarantine) == bag(raw.where(F.col("lead_id").isNull()).distinct())
    assert clean.count() + quarantine.count() == raw.select("call_id").distinct().count()
