"""Daily profiles and their clusters on links with known shapes (made-up samples)."""

import math
import statistics

from hopdelta.operators.profiles import daily_profiles, link_profile_clusters


def shaped_samples(spark, n_links, peak_hour, base, day=1788220800):
    rows = []
    for i in range(n_links):
        for h in range(24):
            level = base + i + (10.0 if h == peak_hour else 0.0) + 0.01 * ((h * 7 + i) % 5)
            for rep in range(3):
                rows.append((f"198.51.100.{peak_hour}", f"203.0.113.{i}", day + h * 3600 + rep, level + rep * 0.001))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        [(a, b, 0, ts, 1, 1, v) for a, b, ts, v in rows],
        "ip1 string, ip2 string, bin bigint, timestamp bigint, prb_id bigint, msm_id bigint, rtt_diff double",
    )


def test_profile_matches_brute_force(spark):
    rows = shaped_samples(spark, 1, 5, 2.0)
    got = daily_profiles(frame(spark, rows)).first()
    hourly = [statistics.median(v for _, _, ts, v in rows if (ts % 86400) // 3600 == h) for h in range(24)]
    mu = sum(hourly) / 24
    sd = math.sqrt(sum((x - mu) ** 2 for x in hourly) / 24)
    assert got.hours_observed == 24
    assert all(abs(a - (b - mu) / sd) < 1e-9 for a, b in zip(got.profile, hourly))


def test_two_shapes_separate(spark):
    rows = shaped_samples(spark, 6, 3, 1.0) + shaped_samples(spark, 6, 15, 50.0)
    got = link_profile_clusters(frame(spark, rows), k=2).collect()
    by_shape = {}
    for r in got:
        by_shape.setdefault(r.ip1, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_shape.values())
    assert len(set.union(*by_shape.values())) == 2


def test_links_seen_in_few_hours_stay_without_a_cluster(spark):
    rows = shaped_samples(spark, 3, 3, 1.0)
    thin = [("192.0.2.1", "192.0.2.2", 1788220800, 4.0)]
    got = {r.ip1: r for r in link_profile_clusters(frame(spark, rows + thin), k=2).collect()}
    assert got["192.0.2.1"].cluster is None and got["192.0.2.1"].hours_observed == 1
    assert got["198.51.100.3"].cluster is not None
    assert link_profile_clusters(frame(spark, thin)).first().cluster is None
