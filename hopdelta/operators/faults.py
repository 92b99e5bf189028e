"""Which few routers explain the slowed and failed runs of each time bin.

A run is a record with usable replies.  It is slowed if it crossed a link that alarmed
upwards in its bin, and failed if it didn't reach its target; it suspects the ends of
these links and the last routers that answered.  The routers are chosen greedily: the
one that most unexplained runs suspect, again and again.

Choosing one by one would take as many steps as there are routers.  But a router that
no run suspects together with a better one is chosen sooner or later, and nothing
chosen before it touches its runs.  All such routers are therefore chosen at once,
with the same counts, and ordered in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.operators.detection import delay_alarms, link_states
from hopdelta.operators.links import HEADER, canonical_links, prepared, unnest, with_links
from hopdelta.operators.service_levels import target_rtts
from hopdelta.operators.stats import link_bin_stats
from hopdelta.params import DetectionParams
from hopdelta.session import checkpoint_root

LINK_BIN = ["ip1", "ip2", "bin"]
COUNTS = ["n_explained", "n_slowed", "n_failed"]


def suspicious_runs(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """One row per slowed or failed run: ``bin``, sorted ``suspects``, ``slowed``, ``failed``.

    ``traces`` needs ``dst_addr``.  Records are read and cleaned once: their links and last
    routers are checkpointed with a number for each run, which stays with it from then on.
    """
    checkpoint_root(traces.sparkSession)
    lost = F.col("dst_addr").isNotNull() & (F.size(target_rtts(F.col("result"), F.col("dst_addr"))) == 0)
    hops = prepared(traces.withColumn("lost", lost), p, ["lost"]).withColumn(
        "answered", F.filter("hops", lambda h: F.size(h["replies"]) > 0)
    )
    last = F.array_distinct(F.transform(F.element_at("answered", -1)["replies"], lambda r: r["ip"]))
    runs = (
        with_links(hops.where(F.size("answered") > 0).withColumn("last", last).drop("answered"))
        .select(F.monotonically_increasing_id().alias("run"), *HEADER, "lost", "last", "links")
        .checkpoint()
    )
    samples = canonical_links(unnest(runs, ["run", "bin"], "links", "near_ip"))
    alarms = delay_alarms(link_states(link_bin_stats(samples, p), p)).where(F.col("direction") == "up")
    slowed = samples.join(alarms.select(*LINK_BIN), LINK_BIN).select(
        "run", "bin", F.explode(F.array("ip1", "ip2")).alias("ip"), F.lit(True).alias("slowed"), F.lit(False).alias("failed")
    )
    failed = runs.where("lost").select(
        "run", "bin", F.explode("last").alias("ip"), F.lit(False).alias("slowed"), F.lit(True).alias("failed")
    )
    return slowed.union(failed).groupBy("run", "bin").agg(
        F.sort_array(F.collect_set("ip")).alias("suspects"), F.max("slowed").alias("slowed"), F.max("failed").alias("failed")
    )


def explain_runs(runs: DataFrame) -> DataFrame:
    """Per bin the chosen routers in order, with the runs that each one newly explains.

    ``runs`` has ``bin, suspects, slowed, failed``.  Of equal routers the smallest address is
    chosen.  Runs with the same suspects are counted together, so a busy bin is a
    list of different groups of suspects.
    """
    checkpoint_root(runs.sparkSession)
    one = [F.count(F.lit(1)), F.count_if("slowed"), F.count_if("failed")]
    left = runs.groupBy("bin", "suspects").agg(*[c.alias(name) for c, name in zip(one, COUNTS, strict=True)]).checkpoint()
    rounds = []
    while not left.isEmpty():
        pairs = left.select("bin", "suspects", "n_explained", F.explode("suspects").alias("ip"))
        weight = pairs.groupBy("bin", "ip").agg(F.sum("n_explained").alias("weight"))
        # The best suspect of each group: most runs, then the smallest address.
        best = F.min(F.struct((-F.col("weight")).alias("fewer"), "ip")).alias("best")
        judged = pairs.join(weight, ["bin", "ip"]).groupBy("bin", "suspects").agg(best)
        sums = [F.sum(name).alias(name) for name in COUNTS]
        settled = left.join(judged, ["bin", "suspects"]).withColumn("ip", F.col("best.ip")).checkpoint()
        chosen = (
            settled.groupBy("bin", "ip", (-F.col("best.fewer")).alias("weight"))
            .agg(*sums)
            .where(F.col("n_explained") == F.col("weight"))
            .drop("weight")
            .checkpoint()
        )
        rounds.append(chosen)
        left = settled.join(chosen.select("bin", "ip"), ["bin", "ip"], "left_anti").select(*left.columns).checkpoint()
    if not rounds:
        return left.select("bin", F.lit(1).alias("round"), F.lit("").alias("ip"), *COUNTS)
    order = Window.partitionBy("bin").orderBy(F.desc("n_explained"), "ip")
    return reduce(DataFrame.union, rounds).select("bin", F.row_number().over(order).alias("round"), "ip", *COUNTS)


def fault_localisation(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Per bin, the routers that together explain all slowed and failed runs."""
    return explain_runs(suspicious_runs(traces, p))
