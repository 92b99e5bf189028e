"""Per link and bin: sample lists, exact median and Wilson confidence bounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.functions.columns import exact_diff, wilson_ranks
from hopdelta.operators.binning import link_horizon
from hopdelta.operators.quantiles import exact_order_stats, small_group_order_stats, value_ranks
from hopdelta.params import DetectionParams

LINK = ["ip1", "ip2"]
LINK_BIN = ["ip1", "ip2", "bin"]


def link_bin_samples(samples: DataFrame) -> DataFrame:
    """Each link-bin's samples and probes as ascending arrays, repeats kept.

    An inspection view: its arrays are as large as the link-bin.  The analysis
    itself never builds them (see :func:`link_bin_stats`).
    """
    return samples.groupBy(*LINK_BIN).agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("rtt_diff")).alias("rtt_diffs"),
        F.sort_array(F.collect_list("prb_id")).alias("prb_ids"),
    )


def link_bin_wilson_ranks(samples: DataFrame, p: DetectionParams) -> DataFrame:
    """Sample count and the 0-based ranks of the Wilson bounds for every link-bin."""
    counts = samples.groupBy(*LINK_BIN).agg(F.count(F.lit(1)).alias("n"))
    lo, hi = wilson_ranks(F.col("n"), p.z)
    return counts.select(*LINK_BIN, "n", lo.alias("rank_low"), hi.alias("rank_high"))


def _wilson_bounds(p: DetectionParams) -> dict[str, Callable[[Column], Column]]:
    return {"ci_low": lambda n: wilson_ranks(n, p.z)[0], "ci_high": lambda n: wilson_ranks(n, p.z)[1]}


def _with_offsets(stats: DataFrame) -> DataFrame:
    return stats.select(
        *LINK_BIN,
        "n",
        "median",
        "ci_low",
        "ci_high",
        exact_diff(F.col("median"), F.col("ci_low")).alias("low_offset"),
        exact_diff(F.col("ci_high"), F.col("median")).alias("high_offset"),
    )


def link_bin_stats(samples: DataFrame, p: DetectionParams, weight: str | None = None) -> DataFrame:
    """Exact median and Wilson bounds of every observed link-bin, thin ones included.

    Columns: ``ip1, ip2, bin, n, median, ci_low, ci_high, low_offset,
    high_offset``.  Skew-safe: see :mod:`hopdelta.operators.quantiles`.  With
    ``weight``, each row stands for that many samples of its ``rtt_diff``.
    """
    cols = [*LINK_BIN, "rtt_diff"] + ([weight] if weight else [])
    return _with_offsets(
        exact_order_stats(samples.select(*cols), LINK_BIN, "rtt_diff", _wilson_bounds(p), weight=weight)
    )


def saved_link_bin_stats(samples: DataFrame, p: DetectionParams) -> DataFrame:
    """:func:`link_bin_stats` of samples that are saved, so that reading them twice costs little."""
    return _with_offsets(
        small_group_order_stats(samples.select(*LINK_BIN, "rtt_diff"), LINK_BIN, "rtt_diff", _wilson_bounds(p))
    )


def on_calendar(stats: DataFrame, p: DetectionParams) -> DataFrame:
    """Adds ``on_calendar``: the bin ends within whole days counted from the link's first bin.

    The window spans one link's bins, which the period bounds.
    """
    link = Window.partitionBy(*LINK)
    horizon = link_horizon(F.min("bin").over(link), F.max("bin").over(link))
    return stats.withColumn("on_calendar", F.col("bin") + F.lit(p.window) <= horizon)


def qualifying_bins(samples: DataFrame, p: DetectionParams, weight: str | None = None) -> DataFrame:
    """Link-bins with at least ``min_samples`` samples that lie on the link's calendar.

    With ``weight``, a row of ``samples`` stands for that many.
    """
    counts = samples.groupBy(*LINK_BIN).agg(F.sum(weight or F.lit(1)).cast("bigint").alias("n"))
    marked = on_calendar(counts, p)
    return marked.where(F.col("on_calendar") & (F.col("n") >= F.lit(p.min_samples))).select(
        *LINK_BIN, "n"
    )


def link_current_state(samples: DataFrame, p: DetectionParams) -> DataFrame:
    """Median, bounds and the bounds' distances from it for every qualifying link-bin."""
    marked = on_calendar(link_bin_stats(samples, p), p)
    return marked.where(F.col("on_calendar") & (F.col("n") >= F.lit(p.min_samples))).drop(
        "on_calendar"
    )


def sorted_distribution(samples: DataFrame) -> DataFrame:
    """Every sample of each link-bin with its 0-based rank in ascending order.

    Ranks come from the per-value rank ranges, so a hot link-bin is never
    sorted in one task; equal values take consecutive ranks.
    """
    vr = value_ranks(samples.select(*LINK_BIN, "rtt_diff"), LINK_BIN, "rtt_diff")
    pos = F.explode(F.sequence(F.col("first_rank"), F.col("last_rank"))).alias("pos")
    return vr.select(*LINK_BIN, pos, "rtt_diff")
