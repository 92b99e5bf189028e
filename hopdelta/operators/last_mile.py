"""Queueing delay between homes and their access networks.

The last private hop of a traceroute is the home router, the first public one
belongs to the access network.  The delay between them, less the probe's smallest,
is time spent in queues; many probes of one network rising together show a
congested provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.functions.columns import exact_diff, is_private, median_of_sorted, valid_rtt
from hopdelta.operators.links import prepared
from hopdelta.operators.quantiles import exact_order_stats
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root


def access_delay(hops: Column, result: Column) -> Column:
    """First public hop's median RTT less that of the private replies one position before; null without both."""
    public = F.get(F.filter(hops, lambda h: F.size(h["replies"]) > 0), 0)
    home = F.when(public["hop_pos"] > 0, F.get(result, public["hop_pos"] - 1)["result"])
    private = F.filter(home, lambda r: valid_rtt(r["rtt"]) & is_private(r["from"]))

    def median(replies: Column) -> Column:
        return median_of_sorted(F.sort_array(F.transform(replies, lambda r: r["rtt"])))

    return exact_diff(median(public["replies"]), median(private))


def last_mile_delay(traces: DataFrame, probes: DataFrame, p: DetectionParams) -> DataFrame:
    """Per access network and bin: its probes and the median of their queueing delay.

    The probes' medians are checkpointed, as their smallest values need them too.
    """
    checkpoint_root(traces.sparkSession)
    delay = access_delay(F.col("hops"), F.col("result")).alias("delay")
    single = prepared(traces, p, ["result"]).select("prb_id", "bin", delay).where("delay IS NOT NULL")
    per_bin = exact_order_stats(single, ["prb_id", "bin"], "delay", {}).select("prb_id", "bin", "median").checkpoint()
    least = per_bin.groupBy("prb_id").agg(F.min("median").alias("least"))
    networks = probes.where("asn_v4 IS NOT NULL").select("prb_id", "asn_v4").distinct()
    queueing = per_bin.join(least, "prb_id").join(networks, "prb_id").select(
        "asn_v4", "bin", exact_diff(F.col("median"), F.col("least")).alias("queueing")
    )
    found = exact_order_stats(queueing, ["asn_v4", "bin"], "queueing", {})
    return found.select("asn_v4", "bin", F.col("n").alias("n_probes"), F.round("median", 6).alias("queueing_ms"))
