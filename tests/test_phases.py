"""Baseline phases and reply filters by value, on made-up records."""

import pytest

from hopdelta.operators.detection import baseline_ewma, baseline_seed, baseline_warmup
from hopdelta.operators.links import drop_invalid_replies, drop_private_replies
from hopdelta.plans.pipeline import link_delay_states
from tests.builders import frame, hop, path, record, reply
from tests.test_golden import BASES, DAY, EXPECTED, FAR, NEAR, P


def values(df):
    return [(r.k, r.ref_median, r.ref_low, r.ref_high) for r in df.orderBy("k").collect()]


def test_baseline_phases(spark):
    recs = [
        record(DAY + 3600 * hour + probe, path((NEAR, 5.0), (FAR, 5.0 + base + probe)))
        for hour, base in enumerate(BASES)
        for probe in range(4)
    ]
    states = link_delay_states(frame(spark, recs), P)
    own = [(k, m, lo, hi) for k, m, lo, hi, *_ in EXPECTED[:3]]
    ref = [(k, *rest) for k, _, _, _, *rest in EXPECTED]
    for got, want in ((baseline_warmup, own), (baseline_seed, ref[:4]), (baseline_ewma, ref[4:])):
        rows = values(got(states, P))
        assert len(rows) == len(want) and all(a == pytest.approx(b) for a, b in zip(rows, want))


def test_reply_filters(spark):
    replies = [reply(1.0, "192.0.2.1"), reply(2.0, "10.0.0.1"), reply(-1.0, "192.0.2.2"), reply(None, None), reply(3.0, None)]
    df = frame(spark, [record(DAY + 1, [hop(1, replies)]), record(DAY - 1, [hop(1, replies)])])
    assert sorted(r.rtt for r in drop_invalid_replies(df, P).collect()) == [1.0, 2.0, 3.0]
    assert sorted(r.rtt for r in drop_private_replies(df, P).collect()) == [-1.0, 1.0]
