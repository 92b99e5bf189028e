"""Approximate queries stay within their stated error bounds of the exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from hopdelta.operators.approx import approx_distinct_probes_per_link
from hopdelta.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_links_per_bin(spark, sf):
    got = {r.bin: r for r in jobs.approx_distinct_links_per_bin_job(spark, sf).collect()}
    s = jobs.link_samples_job(spark, sf)
    exact = s.groupBy("bin").agg(F.count("*").alias("n"), F.countDistinct("ip1", "ip2").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.bin].n_samples == r.n
        assert abs(got[r.bin].links_approx - r.d) <= 0.05 * r.d


def test_distinct_probes_per_link(spark, sf):
    got = {(r.ip1, r.ip2): r for r in jobs.approx_distinct_probes_per_link_job(spark, sf).collect()}
    exact = jobs.link_samples_job(spark, sf).groupBy("ip1", "ip2").agg(
        F.count("*").alias("n"), F.countDistinct("prb_id").alias("d")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.ip1, r.ip2)]
        assert g.n_samples == r.n and abs(g.probes_approx - r.d) <= 0.05 * r.d


def test_heavy_links(spark, sf):
    got = {(r.ip1, r.ip2): r.est_count for r in jobs.approx_heavy_links_job(spark, sf).collect()}
    counts = jobs.link_samples_job(spark, sf).groupBy("ip1", "ip2").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        key = (r.ip1, r.ip2)
        if r["count"] >= 0.01 * total:
            assert key in got
        if r["count"] < 0.005 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["count"]) <= 0.005 * total


def rank_ok(values, v, q):
    n = len(values)
    below = bisect.bisect_left(values, v)
    above = n - bisect.bisect_right(values, v)
    return below <= q * n + 0.01 * n + 1 and above <= (1 - q) * n + 0.01 * n + 1


def test_link_bin_median(spark, sf):
    got = {(r.ip1, r.ip2, r.bin): r for r in jobs.approx_link_bin_median_job(spark, sf).collect()}
    for r in jobs.link_bin_samples_job(spark, sf).collect():
        g = got[(r.ip1, r.ip2, r.bin)]
        assert g.n == r.n and rank_ok(r.rtt_diffs, g.median_approx, 0.5)


def test_link_quantiles(spark, sf):
    got = jobs.approx_link_quantiles_job(spark, sf).collect()
    s = jobs.link_samples_job(spark, sf).select(
        "ip1", "ip2", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"), "rtt_diff"
    )
    exact = {
        (r.ip1, r.ip2, r.day): r.v
        for r in s.groupBy("ip1", "ip2", "day").agg(F.sort_array(F.collect_list("rtt_diff")).alias("v")).collect()
    }
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.ip1, r.ip2, r.day)]
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, v, q)


def test_small_probe_sets_are_estimated_closely(spark):
    # 20,000 made-up links with 15 probes each.
    probes = spark.range(300_000).select(
        (F.col("id") % 20_000).cast("string").alias("ip1"), F.lit("b").alias("ip2"), (F.col("id") * 7919).alias("prb_id")
    )
    off = approx_distinct_probes_per_link(probes).where("abs(probes_approx - 15) > 0.75")
    assert off.isEmpty()
