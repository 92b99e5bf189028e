"""Properties of the analysis on generated records (all values made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopdelta.operators.detection import delay_alarms, link_states
from hopdelta.operators.links import link_samples
from hopdelta.operators.stats import link_bin_stats, link_current_state
from hopdelta.params import DetectionParams
from tests.builders import frame, hop, record, reply

ADDRESSES = ["198.51.100.1", "198.51.100.20", "203.0.113.5", "192.168.1.1", "10.0.0.1", "89.0.0.1"]
RTTS = [None, -1.0, 0.0, 0.5, 1.25, 2.0, 3.5, 7.0, 12.0]
P = DetectionParams(start=10_000, end=10_000 + 8 * 600, window=600)

replies = st.lists(
    st.builds(lambda ip, rtt: reply(rtt, ip if rtt is not None else None), st.sampled_from(ADDRESSES), st.sampled_from(RTTS)),
    min_size=0,
    max_size=3,
)
records = st.lists(
    st.builds(
        lambda ts, hops: record(ts, [hop(i + 1, r) for i, r in enumerate(hops)]),
        st.integers(min_value=P.start - 100, max_value=P.end + 100),
        st.lists(replies, min_size=1, max_size=5),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(records, st.randoms())
def test_row_order_and_partitioning_do_not_matter(spark, recs, rnd):
    shuffled = list(recs)
    rnd.shuffle(shuffled)
    a = link_samples(frame(spark, recs), P)
    b = link_samples(frame(spark, shuffled).repartition(3), P)
    assert bag(a) == bag(b)


@SETTINGS
@given(records, st.integers(min_value=-5000, max_value=5000))
def test_time_shift_moves_only_times(spark, recs, shift):
    moved = [dict(r, timestamp=r["timestamp"] + shift) for r in recs]
    q = DetectionParams(start=P.start + shift, end=P.end + shift, window=P.window)
    a = link_samples(frame(spark, recs), P).withColumn("bin", F.col("bin") + shift).withColumn(
        "timestamp", F.col("timestamp") + shift
    )
    b = link_samples(frame(spark, moved), q)
    assert bag(a) == bag(b)


@SETTINGS
@given(records)
def test_bounds_enclose_median_and_no_early_alarm(spark, recs):
    s = link_samples(frame(spark, recs * 3), P)
    for r in link_current_state(s, P).collect():
        assert r.ci_low <= r.median <= r.ci_high
    assert all(r.k >= 5 for r in delay_alarms(link_states(link_bin_stats(s, P), P)).collect())
