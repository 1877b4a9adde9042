"""Every query that has a ``<query>.sql`` beside its code gives the same rows as that SQL in DuckDB.

The SQL states each query with plain joins and windows, independently of the
one-pass rewrites in the library. Both run over the same Parquet tables: the
small table set full of NULLs, copies and repeated keys, and the smallest
scale. Rows are compared as multisets; floats to six places.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import leadflow
from leadflow import jobs

TABLES = ("leads", "calls", "demos", "objections", "assignments")
SQL_FILES = {p.stem: p for p in sorted(Path(leadflow.__file__).resolve().parent.rglob("*.sql"))}
DATASETS = ("odd", "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_every_sql_file_names_a_query():
    assert SQL_FILES
    missing = [name for name in SQL_FILES if not callable(getattr(jobs, name, None))]
    assert not missing


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    rel = con.execute(SQL_FILES[name].read_text())
    expected = rel.fetchall()
    assert df.columns == [d[0] for d in rel.description]
    assert _bag(df.collect()) == _bag(expected)
