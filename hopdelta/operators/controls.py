"""Runs beside the nearest-in-time runs of anchors to the same target.

If a probe doesn't reach a target but an anchor does at the same time, the trouble is
near the probe; if no anchor does either, it is near the target.

The nearest anchor runs are sought among seconds, not runs: however busy a target is,
an hour has 3,600 of them, so no task gets more.  Anchor runs are handed to the hours
beside their own, where the runs that may need them are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.functions.columns import median_of_sorted
from hopdelta.operators.binning import filter_period
from hopdelta.operators.service_levels import target_rtts
from hopdelta.params import DetectionParams

AT = ["dst_addr", "timestamp"]


def nearest_controls(times: DataFrame, controls: DataFrame, tolerance_s: int) -> DataFrame:
    """Each target and second with its nearest control seconds: ``gap_s``, ``n_controls``, sorted ``rtts``.

    ``times`` has distinct ``dst_addr, timestamp``; ``controls`` has these with ``n`` runs and
    the ``rtts`` of those that got there.  Seconds before and after count together if they
    are equally near.  Times without a control within ``tolerance_s`` are left out.
    """
    hour = F.floor(F.col("timestamp") / tolerance_s)
    reach = F.explode(F.sequence(hour - 1, hour + 1)).alias("part")
    known = controls.select(*AT, reach, F.struct("timestamp", "n", "rtts").alias("control"))
    asked = times.select(*AT, hour.alias("part"), F.lit(None).cast(known.schema["control"].dataType).alias("control"))
    # Controls of the same second come first, so they count as before.
    near = Window.partitionBy("dst_addr", "part").orderBy("timestamp", F.col("control").isNull())
    before = F.last("control", ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("control", ignorenulls=True).over(near.rowsBetween(1, Window.unboundedFollowing))
    placed = known.union(asked).select(*AT, "control", before.alias("before"), after.alias("after"))
    sides = F.array(
        *[F.struct(F.abs(F.col(s)["timestamp"] - F.col("timestamp")).alias("gap"), F.col(s).alias("c")) for s in ("before", "after")]
    )
    found = placed.where(F.col("control").isNull()).withColumn("gap_s", F.array_min(F.transform(sides, lambda s: s["gap"])))
    taken = F.filter(sides, lambda s: s["gap"] == F.col("gap_s"))
    return found.where(F.col("gap_s") <= tolerance_s).select(
        *AT,
        "gap_s",
        F.aggregate(taken, F.lit(0).cast("bigint"), lambda n, s: n + s["c"]["n"]).alias("n_controls"),
        F.sort_array(F.flatten(F.transform(taken, lambda s: s["c"]["rtts"]))).alias("rtts"),
    )


def anchor_control_delay(traces: DataFrame, probes: DataFrame, p: DetectionParams, tolerance_s: int = 3600) -> DataFrame:
    """Every run of a probe that is no anchor, beside its nearest anchor runs.

    ``trouble`` says where a run that didn't reach its target was stopped: ``access`` if one of
    its controls got there, ``target`` if none did, null without controls.
    """
    anchors = probes.where("is_anchor").select("prb_id").distinct().withColumn("anchor", F.lit(True))
    rtt = median_of_sorted(target_rtts(F.col("result"), F.col("dst_addr")))
    runs = (
        filter_period(traces, p)
        .where(F.col("dst_addr").isNotNull())
        .select("msm_id", "prb_id", *AT, rtt.alias("rtt"))
        .join(anchors, "prb_id", "left")
    )
    own = runs.where(F.col("anchor").isNull()).drop("anchor")
    controls = runs.where("anchor").groupBy(*AT).agg(F.count(F.lit(1)).alias("n"), F.collect_list("rtt").alias("rtts"))
    found = nearest_controls(own.select(*AT).distinct(), controls, tolerance_s)
    stopped = F.col("rtt").isNull() & F.col("gap_s").isNotNull()
    return own.join(found, AT, "left").select(
        "msm_id",
        "prb_id",
        "timestamp",
        "dst_addr",
        "rtt",
        "gap_s",
        F.coalesce("n_controls", F.lit(0)).cast("bigint").alias("n_controls"),
        median_of_sorted(F.col("rtts")).alias("control_rtt"),
        F.when(stopped, F.when(F.size("rtts") > 0, "access").otherwise("target")).alias("trouble"),
    )
