"""A made-up day on one link: quiet hours, one hour of congestion, and a quiet end.

Every hour four probes see the far router at ``base``, ``base + 1``, ``base + 2``
and ``base + 3`` ms beyond the near one.  With four samples the median is
``base + 1.5`` and the confidence interval spans them all, so each baseline value
can be worked out by hand: the first three hours set it to their medians, and from
the fifth hour on it moves by a hundredth towards the hour's own value.
"""

import pytest

from hopdelta.operators.detection import delay_alarms, link_baseline, link_evolution
from hopdelta.operators.links import link_samples
from hopdelta.params import DetectionParams
from hopdelta.plans.pipeline import link_delay_states
from tests.builders import frame, path, record

FAR, NEAR, OTHER = "192.0.2.10", "198.51.100.7", "203.0.113.5"
DAY = 1_790_035_200
P = DetectionParams(start=DAY, end=DAY + 86400, window=3600)
BASES = [10, 12, 11, 50, 50, 11]

# k, median, ci_low, ci_high, ref_median, ref_low, ref_high
EXPECTED = [
    (1, 11.5, 10, 13, 12.5, 11, 14),
    (2, 13.5, 12, 15, 12.5, 11, 14),
    (3, 12.5, 11, 14, 12.5, 11, 14),
    (4, 51.5, 50, 53, 12.5, 11, 14),
    (5, 51.5, 50, 53, 12.89, 11.39, 14.39),
    (6, 12.5, 11, 14, 12.8861, 11.3861, 14.3861),
]


@pytest.fixture(scope="module")
def traces(spark):
    recs = [
        record(DAY + 3600 * hour + 60 * probe, path((NEAR, 5.0), (FAR, 5.0 + base + probe)), prb_id=probe)
        for hour, base in enumerate(BASES, start=2)
        for probe in range(4)
    ]
    # One more probe goes a way of its own, once.
    recs.append(record(DAY + 7300, path((NEAR, 4.0), (OTHER, 9.5)), prb_id=9))
    # Arrival order is not time order.
    return frame(spark, recs[::-1])


def test_samples(traces):
    s = link_samples(traces, P).collect()
    assert len(s) == 25
    assert [r.rtt_diff for r in s if r.ip2 == OTHER] == [5.5]


def test_baseline(traces):
    rows = link_baseline(link_delay_states(traces, P)).orderBy("bin").collect()
    assert {(r.ip1, r.ip2) for r in rows} == {(FAR, NEAR)}
    got = [(r.k, r.median, r.ci_low, r.ci_high, r.ref_median, r.ref_low, r.ref_high) for r in rows]
    assert len(got) == len(EXPECTED)
    for row, want in zip(got, EXPECTED):
        assert row == pytest.approx(want, abs=1e-9)


def test_alarms(traces):
    alarms = delay_alarms(link_delay_states(traces, P)).collect()
    assert [(r.ip1, r.ip2, r.bin, r.k, r.direction) for r in alarms] == [(FAR, NEAR, DAY + 6 * 3600, 5, "up")]


def test_report(traces):
    rep = {tuple(r.link): r for r in link_evolution(link_delay_states(traces, P)).collect()}
    assert set(rep) == {(FAR, NEAR), (NEAR, OTHER)}
    thin, full = rep[(NEAR, OTHER)], rep[(FAR, NEAR)]
    assert thin.dates == [] and thin.alarmsDates == [] and thin.current.valueMedian == []
    assert full.dates == [DAY + 3600 * hour for hour in range(2, 8)]
    assert full.current.valueLow == pytest.approx([1.5] * 6) and full.current.valueHi == pytest.approx([1.5] * 6)
    assert (full.alarmsDates, full.alarmsValues) == ([DAY + 6 * 3600], [51.5])
