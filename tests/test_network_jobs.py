"""Reroutes, forwarding, last mile and run counts against plain loops over made-up records."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from hopdelta.operators.comparison import compare_periods
from hopdelta.operators.detection import delay_alarms, link_states
from hopdelta.operators.forwarding import forwarding_anomalies
from hopdelta.operators.last_mile import last_mile_delay
from hopdelta.operators.links import link_samples
from hopdelta.operators.reroutes import alarm_reroutes, rerouted_probes
from hopdelta.operators.stats import link_bin_stats
from hopdelta.params import DetectionParams
from hopdelta.plans.pipeline import analyze_and_count
from tests.builders import frame, hop, path, record, reply

DAY = 1_790_035_200
P = DetectionParams(start=DAY, end=DAY + 86400, window=3600)
HOME, NEAR, FAR, ASIDE = "192.168.0.1", "198.51.100.7", "192.0.2.10", "192.0.2.99"


def clean(r):
    return r["rtt"] is not None and 0 < r["rtt"] < 1e10 and r["from"] is not None and not r["from"].startswith("192.168.")


@pytest.fixture(scope="module")
def records():
    """Eight hours of four probes; from the sixth hour on, packets to FAR go ASIDE or get lost."""
    r, out = random.Random(6), []
    for hour in range(8):
        for probe in range(4):
            for msm in (1, 2):
                last = FAR if hour < 6 or r.random() < 0.2 else r.choice([ASIDE, None])
                base = 10 if hour < 5 else 45
                replies = [reply(base + r.random() if last else None, last) for _ in range(3)]
                hops = [hop(1, [reply(1 + r.random(), HOME)] * 2), hop(2, [reply(5 + r.random(), NEAR)] * 3), hop(3, replies)]
                ts = DAY + 3600 * hour + 600 * probe
                out.append(record(ts, hops, msm_id=msm, prb_id=probe, dst_name=None if msm == 1 else "t.example"))
    return out + out[:3]


def test_alarms_with_a_rerouted_and_a_congested_link(spark):
    recs = []
    for hour in range(7):
        slow = 40 if hour in (5, 6) else 0
        for probe in range(5):
            ts = DAY + 3600 * hour + 60 * probe
            via = ASIDE if hour == 5 and probe < 3 else NEAR
            recs.append(record(ts, path((via, 5.0), (FAR, 15.0 + probe + slow)), prb_id=probe))
            recs.append(record(ts, path((NEAR, 5.0), ("203.0.113.9", 9.0 + probe + slow)), prb_id=probe, msm_id=12))
            recs.append(record(ts + 1, path((NEAR, 5.0), (FAR, 15.0 + probe + slow)), prb_id=probe + 50, msm_id=13))
    traces = frame(spark, recs)
    samples = link_samples(traces, P)
    alarms = delay_alarms(link_states(link_bin_stats(samples, P), P))
    got = alarm_reroutes(alarms, samples, rerouted_probes(traces, P)).collect()
    counts = {(r.ip1, r.ip2, (r.bin - DAY) // 3600): (r.n_probes, r.n_rerouted) for r in got}
    assert len(got) == alarms.count()
    # Of FAR's alarm at hour 5, the probes that went aside gave no samples to this link.
    assert counts[(FAR, NEAR, 5)] == (7, 0) and counts[(FAR, NEAR, 6)] == (10, 3)
    assert counts[(NEAR, "203.0.113.9", 5)] == (5, 0)


def test_forwarding_matches_a_plain_loop(spark, records):
    packets = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for rec in records:
        b = rec["timestamp"] - rec["timestamp"] % 3600
        for here, after in zip(rec["result"], rec["result"][1:]):
            for ip in {r["from"] for r in here["result"] if clean(r)}:
                for r in after["result"]:
                    if clean(r) or r["rtt"] is None:
                        packets[(ip, rec["dst_name"])][b]["*" if r["rtt"] is None else r["from"]] += 1
    want = {}
    for flow, bins in packets.items():
        kept = [(b, c) for b, c in sorted(bins.items()) if sum(c.values()) >= 4]
        names = sorted({n for _, c in kept for n in c})
        x = np.array([[c.get(n, 0) for n in names] for _, c in kept], float)
        ref = np.median(x[:3], axis=0)
        for k in range(4, len(kept)):
            ref = 0.99 * ref + 0.01 * x[k]
            on = (x[k] > 0) | (ref > 0)
            if on.sum() > 1 and np.ptp(x[k][on]) and np.ptp(ref[on]) and (c := np.corrcoef(x[k][on], ref[on])[0, 1]) < -0.25:
                for i in np.flatnonzero(on):
                    want[(*flow, kept[k][0], names[i])] = (x[k][i], pytest.approx(ref[i]), pytest.approx(c))
    got = forwarding_anomalies(frame(spark, records), P).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want != {}
    assert len(got) == len(want)


def test_last_mile_matches_a_plain_loop(spark, records):
    samples = defaultdict(list)
    for rec in records:
        for before, here in zip([None, *rec["result"]], rec["result"]):
            if public := [r["rtt"] for r in here["result"] if clean(r)]:
                private = [r["rtt"] for r in before["result"] if r["from"] == HOME] if before else []
                if private:
                    b = rec["timestamp"] - rec["timestamp"] % 3600
                    samples[(rec["prb_id"], b)].append(statistics.median(public) - statistics.median(private))
                break
    delay = {key: statistics.median(v) for key, v in samples.items()}
    least = {probe: min(d for (q, _), d in delay.items() if q == probe) for probe, _ in delay}
    networks = {0: 64500, 1: 64500, 2: 64501, 3: None}
    groups = defaultdict(list)
    for (probe, b), d in delay.items():
        if networks[probe]:
            groups[(networks[probe], b)].append(d - least[probe])
    probes = spark.createDataFrame(list(networks.items()), "prb_id long, asn_v4 long")
    got = last_mile_delay(frame(spark, records), probes, P).collect()
    want = {k: (len(v), pytest.approx(statistics.median(v), abs=2e-6)) for k, v in groups.items()}
    assert {(r.asn_v4, r.bin): (r.n_probes, r.queueing_ms) for r in got} == want != {}


def test_lasting_changes(spark):
    values = [("up", 5, 9), ("down", 9, 5), ("small", 5, 5.5), ("thin", 5, None)]
    rows = [(name, "b", day, v + i / 10) for name, *days in values for day, v in enumerate(days) if v for i in range(6)]
    samples = spark.createDataFrame(rows, "ip1 string, ip2 string, bin long, rtt_diff double")
    got = {r.ip1: (r.n_before, r.n_after, r.change) for r in compare_periods(samples, 1, P).collect()}
    assert got == {"up": (6, 6, "up"), "down": (6, 6, "down"), "small": (6, 6, "none")}


def test_run_counts(spark, tmp_path, records):
    extra = [record(None, []), record(DAY - 5, path((NEAR, 1.0))), record(DAY + 5, None), record(DAY + 5, [])]
    _, counts = analyze_and_count(frame(spark, records + extra), str(tmp_path / "a"), P)
    assert (counts["n_read"], counts["n_in_period"], counts["n_failed"]) == (len(records) + 4, len(records) + 2, 2)
    assert counts["n_links"] > 0 and counts["n_link_bins"] >= counts["n_alarms"] > 0
    _, counts = analyze_and_count(frame(spark, extra[:2]), str(tmp_path / "b"), P)
    assert list(counts.values()) == [2, 0, 0, 0, 0, 0]
    _, counts = analyze_and_count(frame(spark, extra).limit(0), str(tmp_path / "c"), P)
    assert set(counts.values()) == {0}


def test_routes_are_dealt_out_once(spark):
    plan = rerouted_probes(frame(spark, [record(DAY, path(("198.18.0.1", 5.0)))]), P)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1
