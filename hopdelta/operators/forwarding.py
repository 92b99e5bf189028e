"""Forwarding anomalies: routers that suddenly send a target's packets elsewhere, or lose them.

For each router and target the packets to every next hop are counted per bin and
compared with their smoothed usual counts.  A negative correlation between the two
means that the packets go another way than usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopdelta.operators.detection import smoothing_batches
from hopdelta.operators.links import prepared
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root

FLOW = ["ip", "dst_name"]
LOST = "*"


def next_hop_packets(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """``ip, dst_name, bin, next_ip, packets``: replies one position after each router.

    A reply counts for its usable address, or for ``*`` if its RTT is missing;
    other replies are ignored.
    """

    def sent(hop):
        after = hop["hop_pos"] + 1
        answered = F.transform(F.get(F.col("hops"), after)["replies"], lambda r: r["ip"])
        silent = F.filter(F.get(F.col("result"), after)["result"], lambda r: r.isNotNull() & r["rtt"].isNull())
        lost = F.transform(silent, lambda r: F.lit(LOST))
        none = F.array().cast("array<string>")
        return F.struct(
            F.array_distinct(F.transform(hop["replies"], lambda r: r["ip"])).alias("ips"),
            F.concat(F.coalesce(answered, none), F.coalesce(lost, none)).alias("next"),
        )

    rows = prepared(traces, p, ["dst_name", "result"])
    hops = rows.select("dst_name", "bin", F.explode(F.transform("hops", sent)).alias("sent"))
    routers = hops.where(F.size("sent.next") > 0).select("dst_name", "bin", F.explode("sent.ips").alias("ip"), "sent.next")
    packets = routers.select(*FLOW, "bin", F.explode("next").alias("next_ip"))
    return packets.groupBy(*FLOW, "bin", "next_ip").agg(F.count(F.lit(1)).alias("packets"))


def forwarding_anomalies(traces: DataFrame, p: DetectionParams, threshold: float = -0.25) -> DataFrame:
    """Every next hop of each anomaly, with its packets and the usual number.

    Bins with fewer than ``min_samples`` packets are left out.  The baseline is that
    of delay detection, and bins are tested from ``warmup + 2`` on.  The
    correlation runs over next hops with packets now or usually, and needs both
    sides to vary.  A flow's bins are listed once and joined to its next hops.
    """
    checkpoint_root(traces.sparkSession)
    total = F.sum("packets").over(Window.partitionBy(*FLOW, "bin"))
    packets = next_hop_packets(traces, p).withColumn("total", total).where(F.col("total") >= F.lit(p.min_samples))
    counted = packets.checkpoint()
    bins = counted.groupBy(*FLOW).agg(F.sort_array(F.collect_set("bin")).alias("bins"))
    same = [F.col(f"flow.{c}").eqNullSafe(F.col(f"next.{c}")) for c in FLOW]
    hops = counted.groupBy(*FLOW, "next_ip").agg(F.map_from_entries(F.collect_list(F.struct("bin", "packets"))).alias("in_bin"))
    series = (
        hops.alias("next")
        .join(bins.alias("flow"), same)
        .select(*[f"next.{c}" for c in FLOW], "next_ip", "bins", "in_bin")
        .withColumn("packets", F.transform("bins", lambda b: F.coalesce(F.try_element_at("in_bin", b), F.lit(0).cast("bigint"))))
        .where(F.size("bins") > F.lit(p.warmup + 1))
        .drop("in_bin")
    )
    as_double = F.col("packets").cast("array<double>")
    staged = series.withColumns({name: as_double for name in ("xm", "xl", "xh")})
    doubles = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("rm", "rl", "rh")]
    smoothed = staged.mapInArrow(smoothing_batches(p.warmup, float(p.alpha)), T.StructType([*series.schema.fields, *doubles]))
    each = F.arrays_zip(F.col("bins").alias("bin"), F.col("packets"), F.col("rm").alias("expected"))
    tested = smoothed.select(*FLOW, "next_ip", F.inline(F.slice(each, p.warmup + 2, F.size("bins")))).toDF(
        *FLOW, "next_ip", "bin", "packets", "expected"
    )
    rows = tested.where("packets > 0 OR expected > 0")
    now = Window.partitionBy(*FLOW, "bin")
    varies = (F.min("packets").over(now) < F.max("packets").over(now)) & (
        F.min("expected").over(now) < F.max("expected").over(now)
    )
    correlation = F.corr("packets", "expected").over(now)
    compared = rows.withColumn("varies", varies).where("varies").withColumn("correlation", correlation)
    return compared.where(F.col("correlation") < F.lit(threshold)).select(
        *FLOW, "bin", "next_ip", "packets", "expected", "correlation"
    )
