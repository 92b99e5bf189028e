"""Views over delay alarms: where, when, how long and whom they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINK = ["ip1", "ip2"]
LINK_BIN = ["ip1", "ip2", "bin"]


def alarms_per_bin(alarms: DataFrame) -> DataFrame:
    """Network-wide alarm counts per bin, by direction."""
    return alarms.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_alarms"),
        F.count(F.when(F.col("direction") == "up", F.lit(1))).alias("n_up"),
        F.count(F.when(F.col("direction") == "down", F.lit(1))).alias("n_down"),
    )


def alarm_runs(alarms: DataFrame) -> DataFrame:
    """Each alarm with the run of consecutive evaluated bins it belongs to.

    ``k`` counts evaluated bins, so ``k - row_number`` is constant along a run.
    The window spans one link's alarms, which the period bounds.
    """
    order = Window.partitionBy(*LINK).orderBy("k")
    shift = F.abs(F.col("median") - F.col("ref_median"))
    return alarms.select(
        *LINK, "bin", "k", shift.alias("shift"), (F.col("k") - F.row_number().over(order)).alias("run")
    )


def _episodes(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*LINK, "run").agg(
        F.min("bin").alias("first_bin"),
        F.max("bin").alias("last_bin"),
        F.count(F.lit(1)).alias("n_bins"),
        F.max("shift").alias("max_shift"),
    )


def alarm_episodes(alarms: DataFrame) -> DataFrame:
    """Runs of alarms on consecutive evaluated bins of a link, one row per run."""
    return _episodes(alarm_runs(alarms)).drop("run")


def link_alarm_timeline(
    samples: DataFrame, alarms: DataFrame, probes: DataFrame, weight: str | None = None
) -> DataFrame:
    """Each link's alarm episodes with whom they affected.

    ``samples`` carries ``dst_name``; with ``weight``, a row stands for that many
    samples.  Per episode: its bins and largest
    shift, then the samples on its alarmed bins, their distinct probes,
    measurement targets and known probe networks (``asn_v4``; a missing
    probe or ASN counts in none).  Samples are first reduced to one row per
    link-bin, target and probe (combined map-side), so a hot link-bin
    reaches the join as a few rows per probe and target rather than one per
    sample.
    """
    runs = alarm_runs(alarms)
    seen = samples.groupBy(*LINK_BIN, "dst_name", "prb_id").agg(F.sum(weight or F.lit(1)).alias("cnt"))
    hit = seen.join(runs.select(*LINK_BIN, "run"), on=LINK_BIN)
    tagged = hit.join(probes.select("prb_id", "asn_v4"), on="prb_id", how="left")
    reach = tagged.groupBy(*LINK, "run").agg(
        F.sum("cnt").cast("bigint").alias("n_samples"),
        F.countDistinct("prb_id").alias("n_probes"),
        F.countDistinct("dst_name").alias("n_targets"),
        F.countDistinct("asn_v4").alias("n_asns"),
    )
    zero = F.lit(0).cast("bigint")
    return _episodes(runs).join(reach, on=LINK + ["run"], how="left").select(
        *LINK,
        "first_bin",
        "last_bin",
        "n_bins",
        "max_shift",
        *[F.coalesce(c, zero).alias(c) for c in ("n_samples", "n_probes", "n_targets", "n_asns")],
    )


def top_shifted_links(alarms: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` links whose alarms moved furthest from the baseline.

    A top-k report: Spark keeps only ``top`` rows per task before the final merge.
    """
    shift = F.abs(F.col("median") - F.col("ref_median"))
    per = alarms.select(*LINK, "bin", shift.alias("shift"))
    # Largest shift first, then the earliest bin among equal shifts.
    top_of_link = F.max(F.struct(F.col("shift"), (-F.col("bin")).alias("neg_bin")))
    best = per.groupBy(*LINK).agg(top_of_link.alias("b"))
    best = best.select(*LINK, F.col("b.shift").alias("shift"), (-F.col("b.neg_bin")).alias("bin"))
    ranked = best.orderBy(F.col("shift").desc(), "ip1", "ip2").limit(top)
    order = Window.orderBy(F.col("shift").desc(), "ip1", "ip2")
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), *LINK, "bin", "shift")


def link_alarm_rate(scored: DataFrame) -> DataFrame:
    """Per link: tested bins, alarms among them and the alarm rate."""
    tested = scored.where(F.col("is_tested"))
    rate = tested.groupBy(*LINK).agg(
        F.count(F.lit(1)).alias("n_tested"),
        F.count(F.when(F.col("is_alarm"), F.lit(1))).alias("n_alarms"),
    )
    return rate.withColumn("alarm_rate", F.col("n_alarms") / F.col("n_tested"))


def router_alarm_degree(scored: DataFrame) -> DataFrame:
    """Per router and bin: its alarmed links and all its evaluated links.

    ``scored`` has one row per evaluated link-bin with ``is_alarm``.  Only routers
    touched by an alarm in that bin are listed.
    """
    ends = scored.select("bin", "is_alarm", F.explode(F.array_distinct(F.array(*LINK))).alias("ip"))
    return (
        ends.groupBy("ip", "bin")
        .agg(F.count_if("is_alarm").alias("n_links"), F.count(F.lit(1)).alias("n_links_seen"))
        .where("n_links > 0")
    )


def alarm_impacted_targets(samples: DataFrame, alarms: DataFrame, weight: str | None = None) -> DataFrame:
    """For each alarm, the measurement targets whose paths crossed the link in that bin.

    With ``weight``, a row of ``samples`` stands for that many.
    """
    hit = samples.join(alarms.select(*LINK_BIN), on=LINK_BIN, how="left_semi")
    return hit.groupBy(*LINK_BIN, "dst_name").agg(
        F.sum(weight or F.lit(1)).cast("bigint").alias("n_samples"), F.countDistinct("prb_id").alias("n_probes")
    )


def alarm_probe_asns(
    samples: DataFrame, alarms: DataFrame, probes: DataFrame, weight: str | None = None
) -> DataFrame:
    """For each alarm, the networks of the probes whose samples saw it.

    With ``weight``, a row of ``samples`` stands for that many.
    """
    hit = samples.join(alarms.select(*LINK_BIN), on=LINK_BIN, how="left_semi")
    per_probe = hit.groupBy(*LINK_BIN, "prb_id").agg(F.sum(weight or F.lit(1)).alias("cnt"))
    asn = probes.select("prb_id", "asn_v4")
    tagged = per_probe.join(asn, on="prb_id", how="left")
    return tagged.groupBy(*LINK_BIN, "asn_v4").agg(
        F.sum("cnt").cast("bigint").alias("n_samples"), F.count(F.lit(1)).alias("n_probes")
    )
