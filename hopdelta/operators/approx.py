"""Approximate summaries with stated error bounds, all mergeable map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.operators.profiling import utc_day
from hopdelta.session import checkpoint_root

LINK = ["ip1", "ip2"]

#: Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5%
#: error is five standard deviations away.
DISTINCT_RSD = 0.01

#: The probe sketches grow to 2^14 registers at most: a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

#: Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_links_per_bin(samples: DataFrame) -> DataFrame:
    """Per bin: exact sample count and an estimate of distinct links."""
    return samples.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.approx_count_distinct(F.struct(*LINK), rsd=DISTINCT_RSD).alias("links_approx"),
    )


def approx_distinct_probes_per_link(samples: DataFrame) -> DataFrame:
    """Per link: exact sample count and an estimate of distinct probes.

    The sketch lists the hashes of a small set one by one, so it stays small and
    near exact for the few probes that most links have.
    """
    return samples.groupBy(*LINK).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.hll_sketch_estimate(F.hll_sketch_agg("prb_id", F.lit(SKETCH_LOG_SIZE))).alias("probes_approx"),
    )


def approx_link_bin_median(samples: DataFrame) -> DataFrame:
    """Per link-bin: exact count and a sketch median (rank error at most n / 10000)."""
    return samples.groupBy(*LINK, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rtt_diff", 0.5, QUANTILE_ACCURACY).alias("median_approx"),
    )


def approx_link_quantiles(samples: DataFrame) -> DataFrame:
    """Per link and UTC day: sketch 50th, 90th and 99th percentiles."""
    daily = samples.select(*LINK, utc_day(F.col("timestamp")).alias("day"), "rtt_diff")
    qs = F.percentile_approx("rtt_diff", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = daily.groupBy(*LINK, "day").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select(
        *LINK,
        "day",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_links(samples: DataFrame, share: float = 0.01) -> DataFrame:
    """Links carrying at least ``share`` of all samples, with their counts.

    Counting per link combines map-side, so the shuffle carries one row per
    link and task; the counts are then exact, which meets any error bound.  They
    are checkpointed, as both the total and the result need them.
    """
    checkpoint_root(samples.sparkSession)
    counts = samples.groupBy(*LINK).agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = counts.agg(F.sum("est_count").alias("total")).first()["total"] or 0
    return counts.where(F.col("est_count") >= F.lit(share * total))
