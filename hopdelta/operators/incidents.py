"""Incidents: delay alarms that spread over neighbouring links and time.

One fault shows as alarms on several links of a router, bin after bin.  Two
alarms belong together if they share an address in the same bin or in
consecutive ones.  Addresses in a bin are the nodes of a graph, alarms connect
their two ends, and an address alarmed in two consecutive bins is connected to
itself; the incidents are this graph's components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.operators.graph import connected_components

LINK = ["ip1", "ip2"]
LINK_BIN = ["ip1", "ip2", "bin"]


def alarm_incidents(alarms: DataFrame, window: int) -> DataFrame:
    """Each alarm (link, bin, ``shift``) with the ``incident`` it belongs to."""
    shift = F.abs(F.col("median") - F.col("ref_median")).alias("shift")
    ends = [F.struct("bin", F.col(ip).alias("ip")).alias(end) for ip, end in zip(LINK, ("src", "dst"), strict=True)]
    placed = alarms.select(*LINK_BIN, shift, *ends)
    nodes = placed.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    after = F.struct((F.col("node.bin") + window).alias("bin"), F.col("node.ip").alias("ip"))
    lasting = nodes.select(F.col("node").alias("src"), after.alias("dst")).join(
        nodes.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    edges = placed.select("src", "dst").unionByName(lasting)
    groups = connected_components(edges, nodes, node="node")
    incident = groups.select(F.col("node").alias("src"), F.col("component").alias("incident"))
    return placed.join(incident, "src").select("incident", *LINK_BIN, "shift")


def network_incidents(alarms: DataFrame, samples: DataFrame, window: int) -> DataFrame:
    """One row per incident: its first link, extent, most involved router and probes.

    ``samples`` gives the probes (``prb_id``) that saw each link in each bin.
    ``top_router`` is the address in most of the alarms, the smallest of equals.
    """
    found = alarm_incidents(alarms, window)
    extent = found.groupBy("incident").agg(
        F.min(F.struct("bin", *LINK)).alias("first"),
        F.max("bin").alias("last_bin"),
        F.count(F.lit(1)).alias("n_alarms"),
        F.countDistinct(*LINK).alias("n_links"),
        F.max("shift").alias("max_shift"),
    )
    ends = found.select("incident", F.explode(F.array_distinct(F.array(*LINK))).alias("ip"))
    per_router = ends.groupBy("incident", "ip").agg((-F.count(F.lit(1))).alias("fewer"))
    routers = per_router.groupBy("incident").agg(
        F.count(F.lit(1)).alias("n_routers"), F.min(F.struct("fewer", "ip"))["ip"].alias("top_router")
    )
    seen = samples.select(*LINK_BIN, "prb_id").distinct()
    probes = found.join(seen, LINK_BIN).groupBy("incident").agg(F.countDistinct("prb_id").alias("n_probes"))
    return (
        extent.join(routers, "incident")
        .join(probes, "incident", "left")
        .select(
            F.col("first.bin").alias("first_bin"),
            "first.ip1",
            "first.ip2",
            "last_bin",
            "n_alarms",
            "n_links",
            "n_routers",
            "top_router",
            F.coalesce("n_probes", F.lit(0).cast("bigint")).alias("n_probes"),
            "max_shift",
        )
    )
