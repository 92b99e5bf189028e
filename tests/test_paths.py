"""Path changes against a brute-force walk over small records built here (all values made up)."""

import random
from collections import defaultdict

from hopdelta.operators.paths import path_changes, probe_path_changes, traceroute_paths
from hopdelta.params import DetectionParams
from tests.builders import frame, hop, record, reply

ROUTERS = ["198.51.100.1", "198.51.100.2", "203.0.113.7", "192.0.2.9", "10.0.0.1"]
P = DetectionParams(start=86400 - 7200, end=3 * 86400 + 3600, window=3600)


def brute_force(recs, p):
    """Walk each probe-measurement's records in (timestamp, path) order."""
    def path_of(hops):
        out = []
        for h in hops or []:
            ips = {r["from"] for r in (h["result"] or []) if usable(r)}
            if ips:
                out.append(sorted(ips))
        return out

    def usable(r):
        rtt, ip = r["rtt"], r["from"]
        return rtt is not None and rtt == rtt and 0 < rtt < 1e10 and ip is not None and not ip.startswith("10.")

    series = defaultdict(list)
    for r in recs:
        ts = r["timestamp"]
        failed = not r["result"] or r["result"][0]["result"] is None
        if ts is None or not (p.start <= ts < p.end) or failed:
            continue
        b = p.start + (ts - p.start) // p.window * p.window
        series[(r["prb_id"], r["msm_id"])].append((ts, path_of(r["result"]), b))
    out = {}
    for key, rows in series.items():
        rows.sort(key=lambda t: (t[0], t[1]))
        prev = None
        for ts, pth, b in rows:
            rec, paths, changes = out.get((*key, b), (0, set(), 0))
            changed = prev is not None and prev != pth
            out[(*key, b)] = (rec + 1, paths | {repr(pth)}, changes + int(changed))
            prev = pth
    return {k: (n, len(ps), c) for k, (n, ps, c) in out.items()}


def made_up_records(seed):
    rnd = random.Random(seed)
    recs = []
    for _ in range(300):
        hops = []
        for i in range(rnd.randint(1, 4)):
            replies = [reply(rnd.choice([None, 1.5, 2.0, -1.0]), rnd.choice(ROUTERS)) for _ in range(rnd.randint(0, 3))]
            hops.append(hop(i + 1, replies))
        # Timestamps cluster on a few seconds so equal-second ties occur,
        # and span day boundaries and both ends of the period.
        ts = rnd.choice([86400 - 7201, 86400 - 3600, 86399, 86400, 86400, 2 * 86400 - 1, 2 * 86400 + 5, 3 * 86400 + 3600])
        ts = ts if rnd.random() < 0.4 else rnd.randint(P.start - 100, P.end + 100)
        recs.append(record(ts, hops, prb_id=rnd.choice([1, 2]), msm_id=rnd.choice([7, 8])))
    recs.append(record(None, [hop(1, [reply(1.0, ROUTERS[0])])]))
    recs.append(record(86400, None))
    return recs


def test_path_changes_match_a_brute_force_walk(spark):
    for seed in (1, 2, 3):
        recs = made_up_records(seed)
        got = path_changes(traceroute_paths(frame(spark, recs), P)).collect()
        assert {(r.prb_id, r.msm_id, r.bin): (r.records, r.paths, r.path_changes) for r in got} == brute_force(recs, P)


def test_lost_reply_is_not_a_change_and_day_boundary_is(spark):
    a, b = ROUTERS[0], ROUTERS[2]
    recs = [
        record(86400 - 60, [hop(1, [reply(1.0, a)]), hop(2, [reply(2.0, b)])]),
        record(86400 - 30, [hop(1, [reply(1.0, a)]), hop(2, [reply(None, b)]), hop(3, [reply(2.0, b)])]),
        record(86400 + 30, [hop(1, [reply(1.0, b)])]),
    ]
    got = probe_path_changes(frame(spark, recs), P).collect()
    assert [(r.bin, r.records, r.paths, r.path_changes) for r in got] == [(86400, 1, 1, 1)]
