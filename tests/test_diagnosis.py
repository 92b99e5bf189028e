"""What follows an alarm (where, since when, whose fault), against plain loops over small tables."""

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from hopdelta.operators.change_points import best_cuts
from hopdelta.operators.faults import explain_runs
from hopdelta.plans import jobs

PRIVATE = re.compile(r"(127\.|10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)")


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"


@pytest.fixture(scope="module")
def records(spark, sf):
    """In-period records as dictionaries."""
    p = jobs.STUDY
    rows = jobs.table(spark, sf, "traceroutes").where(f"timestamp >= {p.start} AND timestamp < {p.period_end}")
    return [r.asDict(recursive=True) for r in rows.collect()]


def is_valid(reply):
    return reply["rtt"] is not None and 0 < reply["rtt"] < 1e10


def target_rtt(record):
    """Median round-trip time of the replies from the target, None if there are none."""
    replies = [r for hop in record["result"] or [] if hop["result"] for r in hop["result"]]
    found = [r["rtt"] for r in replies if is_valid(r) and r["from"] and r["from"] == record["dst_addr"]]
    return median(found) if found else None


def plain_cover(runs):
    """(bin, round, router, explained, slowed, failed), one router after another."""
    out = []
    for bin_, here in itertools.groupby(sorted(runs, key=lambda r: r[0]), key=lambda r: r[0]):
        left = list(here)
        for number in itertools.count(1):
            if not left:
                break
            votes = Counter(ip for _, suspects, _, _ in left for ip in suspects)
            ip = min(votes, key=lambda x: (-votes[x], x))
            hit = [r for r in left if ip in r[1]]
            left = [r for r in left if ip not in r[1]]
            out.append((bin_, number, ip, len(hit), sum(r[2] for r in hit), sum(r[3] for r in hit)))
    return sorted(out)


def test_routers_are_chosen_as_one_by_one(spark):
    r = random.Random(7)
    runs = []
    for _ in range(600):
        suspects = sorted(r.sample("abcdefghijkl", r.choice([1, 1, 2, 3, 5])))
        runs.append((r.randint(1, 6), suspects, r.random() < 0.5, r.random() < 0.7))
    runs += [(9, ["a", "b"], True, False)] * 3 + [(9, ["b", "c"], False, True)] * 3
    frame = spark.createDataFrame(runs, "bin long, suspects array<string>, slowed boolean, failed boolean")
    assert sorted(map(tuple, explain_runs(frame).collect())) == plain_cover(runs)
    assert explain_runs(frame.limit(0)).isEmpty()


def test_fault_localisation_matches_plain_loops(spark, sf, records):
    p = jobs.STUDY
    slow = {(a.ip1, a.ip2, a.bin) for a in jobs.delay_alarms_job(spark, sf).collect() if a.direction == "up"}
    runs = []
    for record in records:
        hops = record["result"] or []
        if not hops or hops[0]["result"] is None:
            continue
        clean = [[r["from"] for r in h["result"] or [] if is_valid(r) and r["from"] and not PRIVATE.match(r["from"])] for h in hops]
        if not any(clean):
            continue
        bin_ = record["timestamp"] - (record["timestamp"] - p.start) % p.window
        pairs = {tuple(sorted(pair)) for near, far in zip(clean, clean[1:], strict=False) for pair in itertools.product(near, far)}
        suspects = {ip for pair in pairs if (*pair, bin_) in slow for ip in pair}
        slowed, failed = bool(suspects), record["dst_addr"] is not None and target_rtt(record) is None
        if failed:
            suspects |= set([h for h in clean if h][-1])
        if suspects:
            runs.append((bin_, suspects, slowed, failed))
    assert any(r[2] for r in runs) and any(r[3] for r in runs)
    assert sorted(map(tuple, jobs.fault_localisation_job(spark, sf).collect())) == plain_cover(runs)


def plain_cuts(values, shortest, penalty):
    """The best cuts by trying them all."""
    n, best = len(values), None
    cost = lambda part: sum(abs(v - median(part)) for v in part)
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), count):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:], strict=False)):
                total = sum(cost(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)) + penalty * count
                key = (round(total, 6), count, cuts)
                best = key if best is None or key < best else best
    return best[2]


def test_cuts_are_the_best_of_all():
    r = random.Random(4)
    for _ in range(400):
        shortest, n = r.randint(1, 4), r.randint(4, 11)
        values = [float(r.choice([0, 0, 1, 5, 5, 9])) for _ in range(n)]
        penalty = r.choice([0.5, 1.0, 2.5, 6.0])
        assert best_cuts(values, shortest, penalty) == plain_cuts(values, shortest, penalty), (values, shortest, penalty)


def test_change_points_find_steps_and_ignore_constants(spark):
    r = random.Random(1)
    step = [r.gauss(20 if i >= 60 else 10, 0.3) for i in range(100)]
    rows = [("a", name, 3600 * i, v + more) for name, more in (("b", 0), ("c", 500)) for i, v in enumerate(step)]
    rows += [("flat", "x", i, 5.0) for i in range(50)] + [("short", "x", i, float(i)) for i in range(23)]
    found = jobs.delay_change_points(spark.createDataFrame(rows, "ip1 string, ip2 string, bin long, median double")).collect()
    assert sorted((x.ip2, x.bin, x.direction) for x in found) == [("b", 3600 * 60, "up"), ("c", 3600 * 60, "up")]
    assert all(math.isclose(x.median_after - x.median_before, 10, abs_tol=0.5) for x in found)


def test_controls_match_a_search_of_all_anchor_runs(spark, sf, records):
    anchors = {r.prb_id for r in jobs.table(spark, sf, "probes").where("is_anchor").collect()}
    controls = defaultdict(list)
    for x in records:
        if x["prb_id"] in anchors:
            controls[x["dst_addr"]].append((x["timestamp"], target_rtt(x)))
    want = []
    for x in records:
        if x["dst_addr"] is None or x["prb_id"] in anchors:
            continue
        near = [(abs(t - x["timestamp"]), rtt) for t, rtt in controls[x["dst_addr"]] if abs(t - x["timestamp"]) <= 3600]
        gap = min((g for g, _ in near), default=None)
        rtts = [rtt for g, rtt in near if g == gap]
        got = [rtt for rtt in rtts if rtt is not None]
        own = target_rtt(x)
        trouble = None if own is not None or not rtts else "access" if got else "target"
        row = (x["msm_id"], x["prb_id"], x["timestamp"], x["dst_addr"], own, gap, len(rtts), median(got) if got else None, trouble)
        want.append(row)
    got = [tuple(row) for row in jobs.anchor_control_delay_job(spark, sf).collect()]
    assert {"access", "target"} <= {row[-1] for row in want}
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_outages_match_a_look_at_every_second(spark, sf, records):
    tries = defaultdict(lambda: defaultdict(dict))
    for x in records:
        if x["dst_addr"] is not None:
            seen = tries[x["dst_addr"]][x["prb_id"]]
            seen[x["timestamp"]] = seen.get(x["timestamp"], False) or target_rtt(x) is not None
    want = []
    for target, probes in tries.items():
        spans = []
        for probe, seen in probes.items():
            times = sorted(seen)
            for at, following in itertools.zip_longest(times, times[1:], fillvalue=math.inf):
                if not seen[at]:
                    spans.append((at, min(following, at + 14400), probe))
        edges = sorted({t for span in spans for t in span[:2]})
        start, most = None, 0
        for at in edges:
            failing = sum(a <= at < b for a, b, _ in spans)
            if failing >= 3:
                start, most = (at if start is None else start), max(most, failing)
            elif start is not None:
                failed = {probe for a, b, probe in spans if a < at and b > start}
                reached = {probe for probe, seen in probes.items() if any(ok and start <= t < at for t, ok in seen.items())}
                want.append((target, start, at, len(failed), most, len(reached)))
                start, most = None, 0
    got = sorted(map(tuple, jobs.target_outages_job(spark, sf).collect()))
    assert want and got == sorted(want)


def test_subtotals_match_plain_groups(spark, sf, records):
    known = {r.prb_id: (r.asn_v4, r.country_code and r.country_code.upper()) for r in jobs.table(spark, sf, "probes").collect()}
    groups = defaultdict(list)
    for x in records:
        values = (*known.get(x["prb_id"], (None, None)), x["proto"])
        for split in itertools.product((False, True), repeat=3):
            key = (*split, *(v if s else None for v, s in zip(values, split, strict=True)))
            groups[key].append((target_rtt(x) is not None, x["prb_id"]))
    want = [(*key, len(runs), sum(ok for ok, _ in runs), len({probe for _, probe in runs})) for key, runs in groups.items()]
    got = [tuple(r) for r in jobs.reachability_subtotals_job(spark, sf).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_dependencies_match_plain_counts(spark, sf, records):
    runs, crossing = Counter(), Counter()
    for x in records:
        if x["result"] and x["result"][0]["result"] is not None and target_rtt(x) is not None:
            replies = [r for hop in x["result"] for r in hop["result"] or [] if is_valid(r)]
            target, probe = x["dst_addr"], x["prb_id"]
            runs[target, probe] += 1
            crossing.update((target, ip, probe) for ip in {r["from"] for r in replies} - {None, target} if not PRIVATE.match(ip))
    probes, shares = Counter(target for target, _ in runs), defaultdict(list)
    for (target, ip, probe), n in crossing.items():
        shares[target, ip].append(n / runs[target, probe])
    got = {(r.dst_addr, r.ip): tuple(r)[2:] for r in jobs.target_dependencies_job(spark, sf).collect()}
    assert got.keys() == shares.keys() != set()
    for (target, ip), each in shares.items():
        assert got[target, ip] == (probes[target], len(each), pytest.approx(sum(each) / probes[target]))
    assert all(0 < dependence <= crossed / all_ for all_, crossed, dependence in got.values())
