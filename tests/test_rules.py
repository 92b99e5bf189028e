"""Each rule of the analysis on small records built here (all values made up)."""

import pytest
from pyspark.sql import functions as F

from hopdelta.functions.columns import wilson_ranks
from hopdelta.operators.binning import assign_bins, filter_period, link_calendar
from hopdelta.operators.cleaning import drop_failed_traceroutes
from hopdelta.operators.detection import delay_alarms, link_baseline, link_states
from hopdelta.operators.links import clean_replies, hop_median_rtt, link_samples
from hopdelta.operators.profiling import dedupe_traceroutes, rtt_histogram, sample_chunks
from hopdelta.operators.stats import link_bin_stats, link_current_state
from hopdelta.params import DetectionParams
from hopdelta.sources.landed import classify_lines
from tests.builders import frame, hop, path, record, reply

X, Y, Z = "198.51.100.1", "203.0.113.7", "192.0.2.9"
P = DetectionParams(start=1000, end=100000, window=100)


def test_bins_align_to_start_and_last_bin_is_not_clipped(spark):
    p = DetectionParams(start=100, end=125, window=10)
    recs = [record(t, path((X, 1.0))) for t in (99, 100, 109, 110, 129, 130)] + [record(None, path((X, 1.0)))]
    got = [r.bin for r in assign_bins(frame(spark, recs), p).orderBy(F.col("timestamp").asc_nulls_last()).collect()]
    assert got == [None, 100, 100, 110, 120, None, None]
    assert filter_period(frame(spark, recs), p).count() == 4


def test_bin_zero_is_ordinary(spark):
    p = DetectionParams(start=0, end=100, window=10)
    assert assign_bins(frame(spark, [record(5, [])]), p).first().bin == 0


def test_window_must_be_positive():
    with pytest.raises(ValueError):
        DetectionParams(start=0, end=10, window=0)


def test_failed_runs(spark):
    recs = [
        record(1000, [hop(1, None)]),
        record(1000, [hop(1, [])]),
        record(1000, []),
        record(1000, None),
        record(1000, [hop(1, [reply(1.0, X)]), hop(2, None)]),
    ]
    kept = drop_failed_traceroutes(frame(spark, recs)).collect()
    assert len(kept) == 2


def test_reply_rules(spark):
    replies = [reply(None, X), reply(0.0, X), reply(-1.0, X), reply(0.001, X), reply(float("nan"), X),
               reply(2.0, None), reply(3.0, X, x="*"), reply(1e10, X)]
    got = clean_replies(frame(spark, [record(1000, [hop(1, replies)])]), P).orderBy("reply_pos").collect()
    assert [(r.reply_pos, r.rtt) for r in got] == [(3, 0.001), (6, 3.0)]


@pytest.mark.parametrize(
    "ip,private",
    [("127.0.0.1", True), ("10.1.2.3", True), ("192.168.0.1", True), ("172.16.0.1", True),
     ("172.31.255.255", True), ("172.15.0.1", False), ("172.32.0.1", False), ("169.254.0.1", False),
     ("100.64.0.1", False), ("fd00::1", False)],
)
def test_private_addresses(spark, ip, private):
    got = clean_replies(frame(spark, [record(1000, [hop(1, [reply(1.0, ip)])])]), P).count()
    assert got == (0 if private else 1)


def test_router_medians_per_hop(spark):
    recs = [record(1000, [hop(1, [reply(1.0, X), reply(2.0, X), reply(9.0, Y)])])]
    got = {r.ip: (r.n, r.median_rtt) for r in hop_median_rtt(frame(spark, recs), P).collect()}
    assert got == {X: (2, 1.5), Y: (1, 9.0)}


def test_links_need_adjacent_positions(spark):
    timeouts = [reply(None, None, x="*")] * 3
    recs = [
        record(1000, [hop(1, [reply(1.0, X)]), hop(2, timeouts), hop(3, [reply(3.0, Z)])]),
        record(1000, [hop(1, [reply(1.0, X)])]),
        record(1000, [hop(3, [reply(1.0, X)]), hop(255, [reply(4.0, Z)])]),
    ]
    got = [(r.ip1, r.ip2, r.rtt_diff) for r in link_samples(frame(spark, recs), P).collect()]
    assert got == [(Z, X, 3.0)]


def test_every_router_pair_and_self_links(spark):
    recs = [record(1000, [hop(1, [reply(1.0, X), reply(2.0, Y)]), hop(2, [reply(5.0, X), reply(7.0, Z)])])]
    got = sorted((r.ip1, r.ip2) for r in link_samples(frame(spark, recs), P).collect())
    assert len(got) == 4 and (X, X) in got


def test_link_key_keeps_path_sign(spark):
    recs = [record(1000, path((X, 1.0), (Y, 3.0))), record(1000, path((Y, 1.0), (X, 3.0)))]
    got = [(r.ip1, r.ip2, r.rtt_diff) for r in link_samples(frame(spark, recs), P).collect()]
    assert got == [(X, Y, 2.0), (X, Y, 2.0)]


def test_exact_difference(spark):
    recs = [record(1000, path((X, 2.68), (Y, 7.31)))]
    assert link_samples(frame(spark, recs), P).first().rtt_diff == 4.63


def test_calendar_drops_bins_past_whole_days(spark):
    p = DetectionParams(start=0, end=10**6, window=50000)
    df = spark.createDataFrame([(X, Y, 0), (X, Y, 50000)], "ip1 string, ip2 string, bin bigint")
    assert [r.bin for r in link_calendar(df, p).collect()] == [0]
    p2 = DetectionParams(start=0, end=10**6, window=172800)
    one = spark.createDataFrame([(X, Y, 0)], "ip1 string, ip2 string, bin bigint")
    assert link_calendar(one, p2).count() == 0


@pytest.mark.parametrize(
    "n,ranks", [(4, (0, 3)), (5, (0, 3)), (6, (1, 4)), (7, (1, 5)), (10, (2, 7)), (100, (40, 59)), (1000, (469, 530))]
)
def test_wilson_ranks(spark, n, ranks):
    lo, hi = wilson_ranks(F.lit(n), 1.959963984540054)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row.lo, row.hi) == ranks


def samples_frame(spark, rows):
    return spark.createDataFrame(
        [(X, Y, b, b, 1, 1, v) for b, v in rows],
        "ip1 string, ip2 string, bin bigint, timestamp bigint, prb_id bigint, msm_id bigint, rtt_diff double",
    )


def test_offsets_versus_bounds(spark):
    st = link_current_state(samples_frame(spark, [(1000, v) for v in (1.0, 2.0, 4.0, 8.0)]), P).first()
    assert (st.median, st.ci_low, st.ci_high, st.low_offset, st.high_offset) == (3.0, 1.0, 8.0, 2.0, 5.0)


def bins_of(values_per_bin, start=1000):
    return [(start + 100 * i, v) for i, vals in enumerate(values_per_bin) for v in vals]


def test_baseline_warmup_and_backfill(spark):
    few = samples_frame(spark, bins_of([[1.0] * 4, [5.0] * 4, [3.0] * 4]))
    base = link_baseline(link_states(link_bin_stats(few, P), P)).orderBy("bin").collect()
    assert [r.ref_median for r in base] == [1.0, 5.0, 3.0]
    more = samples_frame(spark, bins_of([[1.0] * 4, [5.0] * 4, [3.0] * 4, [100.0] * 4]))
    base = link_baseline(link_states(link_bin_stats(more, P), P)).orderBy("bin").collect()
    assert [r.ref_median for r in base] == [3.0, 3.0, 3.0, 3.0]
    assert delay_alarms(link_states(link_bin_stats(more, P), P)).count() == 0


@pytest.mark.parametrize("level,alarms", [(1.005, 0), (1.02, 1)])
def test_alarm_needs_disjoint_intervals_and_shift(spark, level, alarms):
    # The baseline takes 1% of the new level first, so 1.005 shifts by less than 1 ms.
    s = samples_frame(spark, bins_of([[0.0] * 4] * 4 + [[level] * 4]))
    assert delay_alarms(link_states(link_bin_stats(s, P), P)).count() == alarms


def test_links_without_qualifying_bins_keep_empty_reports(spark):
    from hopdelta.operators.detection import link_evolution

    rep = link_evolution(link_states(link_bin_stats(samples_frame(spark, bins_of([[1.0] * 3] * 5)), P), P)).first()
    assert rep.dates == [] and rep.reference.valueMedian == [] and rep.alarmsDates == []


def test_sample_chunks(spark):
    s = samples_frame(spark, [(1000, float(v)) for v in range(7)])
    got = sorted((r.chunk, r.pos) for r in sample_chunks(s, 3).collect())
    assert [c for c, _ in got] == [0, 0, 0, 1, 1, 1, 2]


def test_histogram_width_and_top_class(spark):
    s = samples_frame(spark, [(1000, v) for v in (-1.0, 0.0, 4.5, 10.0)])
    got = {r.bucket: (r.width, r.n) for r in rtt_histogram(s).collect()}
    assert got[20] == (0.55, 1) and got[1] == (0.55, 1) and got[2] == (0.55, 1)
    flat = samples_frame(spark, [(1000, 2.0), (1000, 2.0)])
    assert [(r.bucket, r.n) for r in rtt_histogram(flat).collect()] == [(1, 2)]


@pytest.mark.parametrize(
    "line,reason",
    [
        ("", "blank"),
        ("   \t", "blank"),
        ('{"msm_id": 1, "prb_id": 2, "timestamp": 3', "not_object"),
        ("﻿{}", "not_object"),
        ("<html>502 Bad Gateway</html>", "not_object"),
        ('{"msm_id": 1, "prb_id": 2, "timestamp": 3} {"a": 1}', "not_object"),
        ('{"msm_id": "pending"}', "missing_field"),
        ('{"msm_id": 1, "prb_id": 2, "timestamp": "3"}', "missing_field"),
        ('{"error": "upstream timeout", "code": 504}', "missing_field"),
        ('  {"msm_id": 1, "prb_id": 2, "timestamp": 3, "extra": [1]}  ', None),
    ],
)
def test_line_reasons(spark, line, reason):
    # Landed lines made up for the test, including corrupted ones.
    df = spark.createDataFrame([(1, "f", 1, line)], "line_id bigint, file_name string, line_no bigint, line string")
    assert classify_lines(df).first().reason == reason


def test_integer_rtt_and_missing_reply_list(spark):
    line = '{"msm_id": 1, "prb_id": 2, "timestamp": 3, "result": [{"hop": 1, "result": [{"rtt": 5, "from": "a"}]}, {"hop": 2, "error": "x"}]}'
    df = spark.createDataFrame([(1, "f", 1, line)], "line_id bigint, file_name string, line_no bigint, line string")
    rec = classify_lines(df).first().rec
    assert rec.result[0].result[0].rtt == 5.0 and rec.result[1].result is None


def test_json_job_counts_lines(spark, tmp_path):
    from hopdelta.plans.pipeline import run_link_delay_analysis_from_lines

    # Landed lines made up for the test: one good record, one truncated, one blank.
    good = '{"msm_id": 1, "prb_id": 2, "timestamp": 1000, "result": [{"hop": 1, "result": [{"rtt": 1.0, "from": "198.51.100.1"}]}, {"hop": 2, "result": [{"rtt": 3, "from": "203.0.113.7"}]}]}'
    rows = [(1, "f", 1, good), (2, "f", 2, good[:40]), (3, "f", 3, "  ")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    report, counts = run_link_delay_analysis_from_lines(lines, str(tmp_path / "out"), P)
    assert counts == {"lines": 3, "parsed": 1, "skipped": 2}
    assert [tuple(r.link) for r in report.collect()] == [("198.51.100.1", "203.0.113.7")]


def test_whole_job_rejects_bad_width_and_missing_input(spark, tmp_path):
    from hopdelta.plans.pipeline import run_link_delay_analysis

    with pytest.raises(ValueError):
        run_link_delay_analysis(spark, str(tmp_path), str(tmp_path / "a"), 0, 100, 0)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        run_link_delay_analysis(spark, str(tmp_path / "missing"), str(tmp_path / "b"), 0, 100, 10)


def test_whole_job_writes_one_json_line_per_link(spark, tmp_path):
    from hopdelta.plans.pipeline import run_link_delay_analysis

    src = str(tmp_path / "in")
    frame(spark, [record(1000, path((X, 1.0), (Y, 3.0), (Z, 4.0)))]).write.parquet(src)
    out = tmp_path / "out"
    report = run_link_delay_analysis(spark, src, str(out), 1000, 2000, 100)
    lines = [ln for f in out.glob("part-*") for ln in f.read_text().splitlines()]
    assert len(lines) == report.count() == 2


def test_command_line(spark, tmp_path, capsys):
    from hopdelta.__main__ import main

    src = str(tmp_path / "in")
    frame(spark, [record(1000, path((X, 1.0), (Y, 3.0)))]).write.json(src)
    assert main([src, str(tmp_path / "out"), "1000", "2000", "100", "--format", "json"]) == 0
    assert capsys.readouterr().out.strip() == "1"


def test_only_repeated_records_are_compared_in_full(spark):
    df = spark.createDataFrame([(1, [0.5]), (1, [0.5]), (2, None), (3, [1.5])], "msm_id long, result array<double>")
    want = [(1, [0.5], 2), (2, None, 1), (3, [1.5], 1)]
    found = dedupe_traceroutes(df)
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
    for result in (found, dedupe_traceroutes(df, few=0)):
        assert sorted((tuple(row) for row in result.collect()), key=lambda row: row[0]) == want


def test_samples_are_dealt_out_once_to_be_numbered(spark):
    s = samples_frame(spark, [(1000, float(v)) for v in range(7)])
    plan = sample_chunks(s, 3)._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "rtt_diff" in line]
    assert wide == []
