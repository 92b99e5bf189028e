"""Routers that each measured target depends on.

A router that nearly all working runs to a target cross is a single point of
failure.  Runs are counted per target, probe and router first, so a target or router
with a large share of all records reaches the joins as one row for each probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.operators.binning import filter_period
from hopdelta.operators.cleaning import clean_hops, drop_failed_traceroutes
from hopdelta.operators.service_levels import target_rtts
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root


def crossed_routers(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """``dst_addr, prb_id, ip, cnt``: runs of a probe that reached the target across a router.

    Null ``ip`` has all runs of the probe that reached the target.  The target itself is no
    router of its own, and a router with several replies in a run counts once.
    """
    replies = F.flatten(F.transform(clean_hops(F.col("result")), lambda h: h["replies"]))
    routers = F.array_distinct(F.transform(replies, lambda r: r["ip"]))
    whole_run = F.array(F.lit(None).cast("string"))
    return (
        drop_failed_traceroutes(filter_period(traces, p))
        .where(F.col("prb_id").isNotNull() & (F.size(target_rtts(F.col("result"), F.col("dst_addr"))) > 0))
        .select("dst_addr", "prb_id", F.explode(F.concat(routers, whole_run)).alias("ip"))
        .where(F.col("ip").isNull() | (F.col("ip") != F.col("dst_addr")))
        .groupBy("dst_addr", "prb_id", "ip")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def target_dependencies(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Per target and router: the target's probes, those that cross the router, and the dependence.

    A probe's share is the part of its runs to the target that cross the router;
    ``dependence`` is the mean share over all probes that reached the target, so each
    weighs the same however often it measures.  At 1, no run got through without the
    router.  Repeated records count; failed runs and runs that got lost don't.
    """
    checkpoint_root(traces.sparkSession)
    counted = crossed_routers(traces, p).checkpoint()
    runs = counted.where(F.col("ip").isNull()).select("dst_addr", "prb_id", F.col("cnt").alias("runs"))
    probes = runs.groupBy("dst_addr").agg(F.count(F.lit(1)).alias("n_probes"))
    crossed = (
        counted.where(F.col("ip").isNotNull())
        .join(runs, ["dst_addr", "prb_id"])
        .groupBy("dst_addr", "ip")
        .agg(F.count(F.lit(1)).alias("n_crossing"), F.sum(F.col("cnt") / F.col("runs")).alias("shares"))
    )
    dependence = (F.col("shares") / F.col("n_probes")).alias("dependence")
    return crossed.join(probes, "dst_addr").select("dst_addr", "ip", "n_probes", "n_crossing", dependence)
