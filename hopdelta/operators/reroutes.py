"""Explaining delay alarms: were their probes' packets sent another way?

A delay shift on a link can come from congestion or from traffic moving to other
routers.  For each alarm this counts the probes whose route changed in that bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.operators.links import prepared
from hopdelta.params import DetectionParams

LINK_BIN = ["ip1", "ip2", "bin"]
PAIR = ["msm_id", "prb_id"]


def route(hops: Column) -> Column:
    """The distinct usable addresses at each hop position that has any."""
    routers = F.transform(
        hops,
        lambda h: F.struct(
            h["hop_pos"].alias("hop_pos"),
            F.array_sort(F.array_distinct(F.transform(h["replies"], lambda r: r["ip"]))).alias("ips"),
        ),
    )
    return F.filter(routers, lambda r: F.size(r["ips"]) > 0)


def routes_differ(a: Column, b: Column) -> Column:
    """Whether both routes have routers at some position, but none in common."""
    return F.exists(
        a, lambda x: F.exists(b, lambda y: (x["hop_pos"] == y["hop_pos"]) & ~F.arrays_overlap(x["ips"], y["ips"]))
    )


def rerouted_probes(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """``msm_id, prb_id, bin`` where a record's route differs from one at the latest earlier time.

    Equal routes of one second count once.  Records are dealt out once, by measurement
    and probe; each time's routes then stand beside those of the time before.  What one
    probe sends for one measurement is bounded by the period.
    """
    dealt = prepared(traces, p).select(*PAIR, "bin", "timestamp", route(F.col("hops")).alias("route")).repartition(*PAIR)
    times = dealt.groupBy(*PAIR, "bin", "timestamp").agg(F.collect_set("route").alias("routes"))
    before = F.lag("routes").over(Window.partitionBy(*PAIR).orderBy("timestamp"))
    steps = times.select(*PAIR, "bin", "routes", before.alias("past")).where("past IS NOT NULL")
    moved = F.exists("routes", lambda now: F.exists("past", lambda then: routes_differ(now, then)))
    return steps.where(moved).select(*PAIR, "bin").distinct()


def alarm_reroutes(alarms: DataFrame, samples: DataFrame, rerouted: DataFrame) -> DataFrame:
    """Each alarm with its distinct probes, and those rerouted in its bin.

    ``samples`` has at least ``ip1, ip2, bin, prb_id, msm_id``; a probe counts as
    rerouted under a measurement that gave samples to the alarm.
    """
    seen = samples.join(alarms.select(*LINK_BIN), LINK_BIN, "left_semi").select(*LINK_BIN, *PAIR).distinct()
    marked = seen.join(rerouted.withColumn("moved", F.lit(True)), [*PAIR, "bin"], "left")
    probes = marked.groupBy(*LINK_BIN).agg(
        F.countDistinct("prb_id").alias("n_probes"),
        F.countDistinct(F.when(F.col("moved"), F.col("prb_id"))).alias("n_rerouted"),
    )
    return alarms.select(*LINK_BIN, "direction").join(probes, LINK_BIN)
