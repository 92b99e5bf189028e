"""Graphs of routers, their networks and daily cycles, against plain loops.  All addresses are made up."""

import ipaddress
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from hopdelta.operators.cycles import link_daily_cycle
from hopdelta.operators.graph import connected_components, core_levels
from hopdelta.operators.networks import router_networks


def random_graph(r, n, m):
    return [(f"n{r.randrange(n)}", f"n{r.randrange(n)}") for _ in range(m)]


def frames(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(n,) for e in edges for n in e], "ip string")


def test_components_match_a_search(spark):
    r = random.Random(3)
    edges = random_graph(r, 120, 80) + [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("alone", "alone")]
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    want = set()
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        want.add((node, min(seen), len(seen)))
    assert {tuple(row) for row in connected_components(*frames(spark, edges)).collect()} == want


def test_core_levels_match_peeling(spark):
    r = random.Random(5)
    clique = [(f"k{i}", f"k{j}") for i in range(6) for j in range(i)]
    edges = random_graph(r, 60, 170) + clique + clique[:3] + [("k1", "tail"), ("alone", "alone")]
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    core, left = {}, {n: set(s) for n, s in near.items()}
    for k in range(100):
        while gone := [n for n, s in left.items() if len(s) <= k]:
            for n in gone:
                core[n] = k
                for other in left.pop(n):
                    if other in left:
                        left[other].discard(n)
    got = {row.ip: (row.degree, row.core) for row in core_levels(*frames(spark, edges)).collect()}
    assert got == {n: (len(s), core[n]) for n, s in near.items()} and max(core.values()) >= 5


def test_networks_match_a_comparison_with_every_probe(spark):
    r = random.Random(6)
    v4 = lambda: f"198.51.{r.choice([100, 101, 7])}.{r.randrange(256)}"
    v6 = lambda: str(ipaddress.ip_address((0x20010DB8 << 96) | (r.randrange(4) << r.choice([60, 90])) | r.randrange(9)))
    probes = [(r.choice([1, 2, 3, None]), r.choice([v4(), None, "no address"]), r.choice([v6(), None])) for _ in range(80)]
    routers = [v4() for _ in range(60)] + [v6() for _ in range(60)] + ["203.0.113.9", "2001:0DB8::0001", "198.51.100.1.9", "1::%a", ""]
    number = lambda t, size: int(a) if t and "%" not in t and (a := parse(t)) and a.max_prefixlen == size else None

    def parse(text):
        try:
            return ipaddress.ip_address(text)
        except ValueError:
            return None

    want = set()
    for ip in routers:
        found = defaultdict(Counter)
        for size, least, column in ((32, 16, 1), (128, 32, 2)):
            own = number(ip, size)
            for probe in probes:
                other = number(probe[column], size)
                if own is not None and other is not None and probe[0] is not None:
                    shared = size - (own ^ other).bit_length()
                    if shared >= least:
                        found[shared][probe[0]] += 1
        best = found[max(found)] if found else {}
        asn = min(best, key=lambda a: (-best[a], a)) if best else None
        want.add((ip, asn, max(found) if found else None, best[asn] if best else 0))
    table = spark.createDataFrame(probes, "asn_v4 long, address_v4 string, address_v6 string")
    got = router_networks(spark.createDataFrame([(ip,) for ip in routers], "ip string"), table)
    assert {tuple(row) for row in got.collect()} == want


def test_daily_cycles_match_least_squares(spark):
    r = np.random.default_rng(1)
    rows, want = [], {}
    for link in range(20):
        hours = np.sort(r.choice(24 * 14, 24 + 5 * link, replace=False))
        t = 2 * np.pi * hours / 24
        y = 500.0 * (link % 3) + link * np.cos(t - link) + r.normal(size=len(t))
        waves = np.stack([np.ones(len(t)), np.cos(t), np.sin(t)], 1)
        (_, a, b), rest = np.linalg.lstsq(waves, y)[:2]
        left = rest[0] / ((y - y.mean()) ** 2).sum()
        want[f"l{link}"] = len(t), np.hypot(a, b), np.arctan2(b, a) * 12 / np.pi % 24, 1 - left, left ** ((len(t) - 3) / 2)
        rows += [(f"l{link}", "x", int(h) * 3600, float(v)) for h, v in zip(hours, y, strict=True)]
    rows += [("flat", "x", h * 3600, 1.0) for h in range(50)] + [("short", "x", h * 3600, float(h)) for h in range(23)]
    rows += [("two", "x", h * 43200, float(h)) for h in range(30)]
    got = link_daily_cycle(spark.createDataFrame(rows, "ip1 string, ip2 string, bin long, median double")).collect()
    assert {row.ip1: len(row) for row in got} == dict.fromkeys(want, 7)
    for row in got:
        np.testing.assert_allclose(tuple(row)[2:], want[row.ip1], rtol=1e-7, atol=1e-9)


def test_components_of_a_long_chain_keep_a_small_plan(spark):
    """Many rounds must not add up in the plan, which the driver holds."""
    edges = [(f"c{i * 7 % 64:03d}", f"c{(i + 1) * 7 % 64:03d}") for i in range(63)]
    found = connected_components(*frames(spark, edges))
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.constraints().size() < 20
    assert {(row["component"], row["size"]) for row in found.collect()} == {("c000", 64)}
