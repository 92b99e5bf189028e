"""Landed-line parsing against a brute-force classifier built on Python's json module."""

import json

import pytest

from hopdelta.plans import jobs
from hopdelta.sources.landed import classify_lines, ingest_lines, parsed_records


def no_number(name):
    raise ValueError(f"{name} is not JSON")


def reason_of(line):
    text = line.strip()
    if not text:
        return "blank"
    try:
        obj = json.loads(text, parse_constant=no_number)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    for key in ("msm_id", "prb_id", "timestamp"):
        v = obj.get(key)
        if not isinstance(v, int) or isinstance(v, bool):
            return "missing_field"
    return None


def text_of(v):
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_reasons_and_records(spark, data_root, folder):
    lines = jobs.table(spark, f"{data_root}/{folder}", "traceroute_lines")
    raw = {r.line_id: r.line for r in lines.collect()}
    classified = classify_lines(lines)
    got = {r.line_id: r.reason for r in classified.select("line_id", "reason").collect()}
    assert got == {k: reason_of(v) for k, v in raw.items()}
    for r in parsed_records(classified).collect():
        obj = json.loads(raw[r.line_id].strip())
        assert (r.msm_id, r.prb_id, r.timestamp) == (obj["msm_id"], obj["prb_id"], obj["timestamp"])
        assert r.stored_timestamp == obj.get("stored_timestamp")
        assert (r["from"], r.dst_name) == (text_of(obj.get("from")), text_of(obj.get("dst_name")))
        hops = obj.get("result") or []
        assert len(r.result or []) == len(hops)
        for h, hop in zip(r.result or [], hops):
            replies = hop.get("result")
            assert (h.result is None) == (replies is None)
            if replies is not None:
                assert [x.rtt for x in h.result] == [
                    float(x["rtt"]) if isinstance(x.get("rtt"), (int, float)) else None for x in replies
                ]
                assert [(x.x, x["from"]) for x in h.result] == [
                    (text_of(x.get("x")), text_of(x.get("from"))) for x in replies
                ]


def test_mistyped_text_fields_become_null(spark):
    # Made-up lines with numbers, booleans and objects where text is expected.
    lines = [
        '{"msm_id": 1, "prb_id": 2, "timestamp": 3, "from": 5, "dst_name": "a.example",'
        ' "result": [{"hop": 1, "result": [{"rtt": 1, "from": "192.0.2.1", "x": 7}, null, {"x": "*"}]},'
        ' null, {"hop": 3}]}',
        '{"msm_id": 1, "prb_id": 2, "timestamp": 3, "from": "198.51.100.9", "dst_name": true,'
        ' "result": [{"hop": 1, "result": [{"rtt": 2.5, "from": {"ip": "192.0.2.2"}}]}]}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: r for r in parsed_records(classify_lines(df)).collect()}
    a, b = got[0], got[1]
    assert (a["from"], a.dst_name) == (None, "a.example")
    assert [(x.rtt, x.x, x["from"]) if x else None for x in a.result[0].result] == [
        (1.0, None, "192.0.2.1"),
        None,
        (None, "*", None),
    ]
    assert a.result[1] is None and a.result[2].result is None and a.result[2].hop == 3
    assert (b["from"], b.dst_name) == ("198.51.100.9", None)
    assert [(x.rtt, x["from"]) for x in b.result[0].result] == [(2.5, None)]


def test_only_one_complete_object_is_accepted(spark):
    # Made-up lines around one good record.
    good = '{"msm_id": 1, "prb_id": 2, "timestamp": 3, "result": [{"hop": 1, "result": [{"rtt": %s}]}]}'
    lines = [good % 1.5, good % '"NaN"', good % "NaN", good % "Infinity", good % 1 + "] trailing text", good % 1 + "],[1"]
    lines += [good % 1 + " {}", good % 1 + ', {"end": 7}]', "[" + good % 1 + "]", good % 1 + ","]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    classified = classify_lines(df)
    got = [r.reason for r in classified.orderBy("line_id").collect()]
    assert got == [reason_of(line) for line in lines] == [None, None] + ["not_object"] * 8
    rtts = {r.line_id: r.result[0].result[0].rtt for r in parsed_records(classified).collect()}
    assert rtts == {0: 1.5, 1: None}


def test_ingesting_twice_adds_nothing(spark, tmp_path):
    # Made-up lines: a record, a blank one and foreign text.
    lines = ['{"msm_id": 1, "prb_id": 2, "timestamp": 3}', " ", "502 Bad Gateway"]
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    for _ in range(2):
        records, quarantine = ingest_lines(df, str(tmp_path / "records"), str(tmp_path / "quarantine"))
        assert [r.line_id for r in records.collect()] == [0]
        assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(1, "blank"), (2, "not_object")]
