"""Links that became lastingly slower or faster, which a slowly adapting baseline hides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.functions.columns import exact_diff, wilson_ranks
from hopdelta.operators.quantiles import exact_order_stats
from hopdelta.params import DetectionParams

LINK = ["ip1", "ip2"]


def compare_periods(samples: DataFrame, split: int, p: DetectionParams) -> DataFrame:
    """Each link's samples in bins below ``split`` against those from it on.

    Both sides need ``min_samples`` samples.  ``change`` is ``up`` or ``down`` when
    the confidence intervals of the medians are apart and the medians differ by
    more than ``min_shift_ms``, else ``none``.
    """
    sides = samples.select(*LINK, (F.col("bin") >= F.lit(split)).alias("late"), "rtt_diff")
    ranks = {"low": lambda n: wilson_ranks(n, p.z)[0], "high": lambda n: wilson_ranks(n, p.z)[1]}
    stats = exact_order_stats(sides, [*LINK, "late"], "rtt_diff", ranks).where(F.col("n") >= F.lit(p.min_samples))
    row = F.struct("n", "median", "low", "high")
    both = stats.groupBy(*LINK).agg(
        F.max(F.when(~F.col("late"), row)).alias("a"), F.max(F.when(F.col("late"), row)).alias("b")
    ).where("a IS NOT NULL AND b IS NOT NULL")
    moved = F.abs(exact_diff(F.col("b.median"), F.col("a.median"))) > F.lit(float(p.min_shift_ms))
    change = F.when(moved & (F.col("b.low") > F.col("a.high")), "up").when(
        moved & (F.col("b.high") < F.col("a.low")), "down"
    )
    return both.select(
        *LINK,
        F.col("a.n").alias("n_before"),
        F.col("b.n").alias("n_after"),
        F.col("a.median").alias("median_before"),
        F.col("b.median").alias("median_after"),
        F.coalesce(change, F.lit("none")).alias("change"),
    )
