"""Shared fixtures: one local Spark session and the small hand-checked funnel tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from leadflow.sources.tables import (
    ASSIGNMENTS_SCHEMA,
    CALLS_SCHEMA,
    DEMOS_SCHEMA,
    LEADS_SCHEMA,
    OBJECTIONS_SCHEMA,
    FunnelTables,
)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="leadflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("leadflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


# Nine leads, each chosen to exercise one rule of the reports; see the test
# module docstring for what each lead covers.
LEADS_ROWS = [
    (1, 20, "Avon", "search"),
    (2, 20, "Avon", "search"),
    (3, 22, "Avon", "ads"),
    (4, 25, "Bexley", "ads"),
    (5, 25, "Bexley", "referral"),
    (6, 30, "Corby", "search"),
    (7, None, None, "ads"),
    (8, 22, "Bexley", "referral"),
    (9, 30, "Corby", "search"),
]

DEMOS_ROWS = [
    (1, "en", 80),
    (1, "en", 45),
    (2, "en", None),
    (4, "es", 33),
    (99, "fr", None),
]

CALLS_ROWS = [
    (1, "J1", 1, "lead", "successful", "lead_introduction"),
    (1, "J1", 2, "awareness", "unsuccessful", "demo_not_attended"),
    (1, "J1", 2, "awareness", "unsuccessful", "demo_not_attended"),
    (1, "J1", 3, "awareness", "unsuccessful", "post_demo_followup"),
    (1, "J1", 4, "conversion", "successful", "successful_conversion"),
    (2, "J1", 1, "lead", "successful", "lead_introduction"),
    (2, "J1", 5, "conversion", "successful", "successful_conversion"),
    (2, "J1", 6, "consideration", "successful", "followup_for_consideration"),
    (3, "J1", 1, "lead", "unsuccessful", "lead_introduction"),
    (4, "J2", 1, "lead", "successful", "lead_introduction"),
    (4, "J2", 13, "conversion", "successful", "successful_conversion"),
    (4, "J2", 13, "consideration", "successful", "callback"),
    (5, "J3", 2, "lead", "successful", "lead_introduction"),
    (5, "J3", 2, "conversion", "successful", "successful_conversion"),
    (6, "J4", 1, "lead", "successful", "lead_introduction"),
    (6, "J4", 3, "awareness", "successful", "post_demo_followup"),
    (7, "J3", 1, "lead", "successful", "lead_introduction"),
    (7, "J3", 4, "conversion", "successful", "successful_conversion"),
    (8, "J5", 1, "lead", "successful", "lead_introduction"),
]

OBJECTIONS_ROWS = [
    ("price", None, None),
    (None, "price", None),
    (None, None, "timing"),
    ("price", "timing", None),
]

ASSIGNMENTS_ROWS = [
    ("S1", "J1", 1, 1),
    ("S1", "J1", 1, 2),
    ("S1", "J1", 1, 3),
    ("S1", "J2", 1, 4),
    ("S2", "J3", 2, 5),
    ("S3", "J4", 3, 6),
    ("S2", "J3", 2, 7),
    ("S2", "J5", 2, 8),
]


def build_tables(spark, leads=None, demos=None, calls=None, objections=None, assignments=None) -> FunnelTables:
    """Funnel tables in the declared schemas from compact rows (the unused columns are filled in)."""
    leads = LEADS_ROWS if leads is None else leads
    demos = DEMOS_ROWS if demos is None else demos
    calls = CALLS_ROWS if calls is None else calls
    objections = OBJECTIONS_ROWS if objections is None else objections
    assignments = ASSIGNMENTS_ROWS if assignments is None else assignments
    ts = dt.datetime(2024, 1, 1, 9, 0)
    lead_rows = [(i, a, "other", c, "graduate", "business", s, ts, ts) for i, a, c, s in leads]
    demo_rows = [(i, _d(10), lang, p) for i, lang, p in demos]
    call_rows = [
        (n, i, j, stage, status, reason, _d(day) if day is not None else None, ts)
        for n, (i, j, day, stage, status, reason) in enumerate(calls, start=1)
    ]
    objection_rows = [(n, a, b, c) for n, (a, b, c) in enumerate(objections, start=1)]
    assignment_rows = [(s, j, c, i, _d(1)) for s, j, c, i in assignments]
    return FunnelTables(
        leads=spark.createDataFrame(lead_rows, LEADS_SCHEMA),
        demos=spark.createDataFrame(demo_rows, DEMOS_SCHEMA),
        calls=spark.createDataFrame(call_rows, CALLS_SCHEMA),
        objections=spark.createDataFrame(objection_rows, OBJECTIONS_SCHEMA),
        assignments=spark.createDataFrame(assignment_rows, ASSIGNMENTS_SCHEMA),
    )


@pytest.fixture(scope="session")
def golden(spark) -> FunnelTables:
    return build_tables(spark)
