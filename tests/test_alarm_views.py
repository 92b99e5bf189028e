"""Views over alarms against plain loops over the alarms and samples of the sf0.01 tables."""

import os
from collections import Counter, defaultdict

import pytest

from hopdelta.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"


@pytest.fixture(scope="module")
def alarms(spark, sf):
    found = jobs.delay_alarms_job(spark, sf).collect()
    assert found
    return found


@pytest.fixture(scope="module")
def samples(spark, sf, alarms):
    """(probe, target) of each sample of an alarmed link-bin."""
    hit, out = {(a.ip1, a.ip2, a.bin) for a in alarms}, defaultdict(list)
    for s in jobs.samples(spark, sf, extra=["dst_name"]).collect():
        if (s.ip1, s.ip2, s.bin) in hit:
            out[s.ip1, s.ip2, s.bin].append((s.prb_id, s.dst_name))
    return out


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def plain(found):
    return sorted(map(repr, found))


def test_targets_and_networks_of_alarms(spark, sf, samples):
    asn = {p.prb_id: p.asn_v4 for p in jobs.table(spark, sf, "probes").collect()}
    for job, group in ((jobs.alarm_impacted_targets_job, lambda s: s[1]), (jobs.alarm_probe_asns_job, lambda s: asn.get(s[0]))):
        want = []
        for place, seen in samples.items():
            for value in {group(s) for s in seen}:
                here = [s for s in seen if group(s) == value]
                want.append((*place, value, len(here), len({s[0] for s in here})))
        assert rows(job(spark, sf)) == plain(want)


def episodes(alarms):
    """Lists of a link's alarms in consecutive evaluated bins."""
    out = []
    for a in sorted(alarms, key=lambda a: (a.ip1, a.ip2, a.k)):
        if out and (out[-1][-1].ip1, out[-1][-1].ip2, out[-1][-1].k + 1) == (a.ip1, a.ip2, a.k):
            out[-1].append(a)
        else:
            out.append([a])
    return out


def test_episodes_and_their_timeline(spark, sf, alarms, samples):
    asn = {p.prb_id: p.asn_v4 for p in jobs.table(spark, sf, "probes").collect()}
    short, long = [], []
    for run in episodes(alarms):
        seen = [s for a in run for s in samples[a.ip1, a.ip2, a.bin]]
        probes = {s[0] for s in seen}
        short.append((run[0].ip1, run[0].ip2, run[0].bin, run[-1].bin, len(run), max(abs(a.median - a.ref_median) for a in run)))
        networks = {asn.get(p) for p in probes} - {None}
        long.append((*short[-1], len(seen), len(probes), len({s[1] for s in seen} - {None}), len(networks)))
    assert rows(jobs.alarm_episodes_job(spark, sf)) == plain(short)
    assert rows(jobs.link_alarm_timeline_job(spark, sf)) == plain(long)


def test_links_with_the_largest_shifts(spark, sf, alarms):
    best = {}
    for a in alarms:
        shift = abs(a.median - a.ref_median)
        best[a.ip1, a.ip2] = max(best.get((a.ip1, a.ip2), (0, 0)), (shift, -a.bin))
    order = sorted(best.items(), key=lambda x: (-x[1][0], x[0]))[:20]
    want = [(rank, *link, -bin_, shift) for rank, (link, (shift, bin_)) in enumerate(order, 1)]
    assert rows(jobs.top_shifted_links_job(spark, sf)) == plain(want)


def test_alarmed_links_of_routers(spark, sf, alarms):
    alarmed = {(a.ip1, a.ip2, a.bin) for a in alarms}
    seen, hit = Counter(), Counter()
    for b in jobs.link_baseline_job(spark, sf).collect():
        for ip in {b.ip1, b.ip2}:
            seen[ip, b.bin] += 1
            hit[ip, b.bin] += (b.ip1, b.ip2, b.bin) in alarmed
    assert rows(jobs.router_alarm_degree_job(spark, sf)) == plain((*key, n, seen[key]) for key, n in hit.items() if n)


def test_alarms_form_components_and_incidents(spark, sf, alarms):
    def components(nodes, near):
        left = set(nodes)
        while left:
            found, todo = set(), [left.pop()]
            while todo:
                node = todo.pop()
                found.add(node)
                new = near(node) & left
                left -= new
                todo += new
            yield found

    ends = defaultdict(set)
    for a in alarms:
        ends[a.bin, a.ip1] |= {(a.bin, a.ip2)}
        ends[a.bin, a.ip2] |= {(a.bin, a.ip1)}
    want = [(*node, min(group)[1], len(group)) for group in components(ends, ends.get) for node in group]
    assert rows(jobs.alarm_components_job(spark, sf)) == plain(want)

    def lasting(node):
        bin_, ip = node
        return ends[node] | {n for n in ((bin_ - 3600, ip), (bin_ + 3600, ip)) if n in ends}

    incidents = []
    for group in components(list(ends), lasting):
        here = [a for a in alarms if (a.bin, a.ip1) in group]
        first = min((a.bin, a.ip1, a.ip2) for a in here)
        incidents.append((*first, max(a.bin for a in here), len(here), len({(a.ip1, a.ip2) for a in here})))
    assert rows(jobs.network_incidents_job(spark, sf).select("first_bin", "ip1", "ip2", "last_bin", "n_alarms", "n_links")) == plain(incidents)
