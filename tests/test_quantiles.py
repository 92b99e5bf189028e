"""Exact order statistics against sorting in Python, with awkward values and a hot group."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hopdelta.operators import quantiles
from hopdelta.operators.quantiles import exact_order_stats, value_bucket, value_ranks


def _rows():
    rng = random.Random(7)
    odd = [0.0, -0.0, 7.0, 7.0, -1e-9, 5e-324, 1e300, -1e300, math.inf, -math.inf, 8.25, 8.25]
    rows = []
    for g in range(40):
        size = rng.choice([1, 2, 3, 4, 5, 11, 60])
        for _ in range(size):
            v = rng.choice([rng.uniform(-80.0, 80.0), round(rng.uniform(0.0, 5.0), 3), rng.choice(odd)])
            rows.append((g % 6, None if g == 5 else g, v))
    # One hot group holding most rows, spread over many values and buckets.
    rows += [(99, 99, round(rng.gauss(20.0, 4.0), 3)) for _ in range(3000)]
    return rows


def _sorted_groups(rows):
    groups = {}
    for a, b, v in rows:
        groups.setdefault((a, b), []).append(v)
    return {k: sorted(vs) for k, vs in groups.items()}


@pytest.fixture(scope="module")
def sample(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, "a int, b int, v double")


def test_order_stats_match_sorting(sample):
    rows, df = sample
    ranks = {"third": lambda n: F.lit(2), "last": lambda n: n - 1, "before_first": lambda n: F.lit(-1)}
    got = {(r.a, r.b): r for r in exact_order_stats(df, ["a", "b"], "v", ranks, minimum="lo", maximum="hi").collect()}
    want = _sorted_groups(rows)
    assert set(got) == set(want)
    for key, vs in want.items():
        n = len(vs)
        median = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
        r = got[key]
        assert r.n == n
        assert r.median == median or (math.isnan(median) and math.isnan(r.median))
        assert r.third == (vs[2] if n > 2 else None)
        assert r.last == vs[-1]
        assert r.before_first is None
        assert (r.lo, r.hi) == (vs[0], vs[-1])


def test_value_ranks_cover_each_rank_once(sample):
    rows, df = sample
    want = _sorted_groups(rows)
    seen = {}
    for r in value_ranks(df, ["a", "b"], "v").collect():
        vs = want[(r.a, r.b)]
        assert r.n == len(vs)
        assert vs[r.first_rank] == r.v and vs[r.last_rank] == r.v
        assert r.last_rank - r.first_rank + 1 == r.cnt
        seen.setdefault((r.a, r.b), set()).update(range(r.first_rank, r.last_rank + 1))
    assert all(seen[k] == set(range(len(vs))) for k, vs in want.items())


def test_buckets_never_decrease_with_the_value(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e6, 1e6) for _ in range(5000)]
    values += [10.0**e for e in range(-300, 301, 7)] + [-(10.0**e) for e in range(-300, 301, 7)]
    values += [0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, math.inf, -math.inf, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", value_bucket(F.col("v")).alias("b")).orderBy("v").collect()
    buckets = [r.b for r in got]
    assert all(x <= y for x, y in zip(buckets, buckets[1:]))


def test_hot_group_spans_many_buckets(sample):
    rows, df = sample
    hot = df.where("a = 99").select(value_bucket(F.col("v")).alias("b")).distinct().count()
    assert hot > 100


def test_small_and_large_groups_give_the_same_statistics(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LARGE_GROUP", 6)
    values = [(g, float((7 * i * g) % 5) - 1.5) for g in range(1, 13) for i in range(g)] + [(None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(values, "g int, v double")
    ranks = {"low": lambda n: F.floor(n / F.lit(4)), "outside": lambda n: n}
    got = quantiles.small_group_order_stats(df, ["g"], "v", ranks)
    want = quantiles.exact_order_stats(df, ["g"], "v", ranks).select(*got.columns)
    assert got.count() == 13
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
