"""Small traceroute records built in the tests.  All values are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopdelta.sources.schemas import TRACEROUTE


def reply(rtt, ip, x=None):
    return {"rtt": rtt, "x": x, "from": ip}


def hop(number, replies):
    return {"result": replies, "hop": number}


def path(*routers):
    """Hops in order; each router is ``(ip, median)`` and gets replies m + 2, m, m - 0.25."""
    return [hop(i, [reply(m + 2, ip), reply(m, ip), reply(m - 0.25, ip)]) for i, (ip, m) in enumerate(routers, start=1)]


def record(ts, hops, msm_id=11, prb_id=21, stored=None, dst_name="target.example"):
    return {
        "msm_id": msm_id,
        "prb_id": prb_id,
        "timestamp": ts,
        "stored_timestamp": stored if stored is not None else (ts if ts is not None else 0),
        "from": "203.0.113.200",
        "dst_name": dst_name,
        "result": hops,
    }


def frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [tuple(r.get(f.name) for f in TRACEROUTE.fields) for r in records]
    return spark.createDataFrame(rows, TRACEROUTE)
