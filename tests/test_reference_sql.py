"""Compare queries with the DuckDB reference SQL on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from hopdelta.plans import jobs
from hopdelta.plans.reference_sql import QUERIES

TABLES = ["traceroutes", "probes", "measurements", "traceroute_lines"]
JOBS = {
    name: getattr(jobs, f"{name}_job")
    for name in QUERIES
}


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return c


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, con, sf, name):
    df = JOBS[name](spark, sf)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(QUERIES[name]).fetchall()), key=key)
    assert len(got) == len(want)
    assert got == want
