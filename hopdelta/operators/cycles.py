"""The daily cycle of each link's delay, by least squares on one sine wave.

The fit needs only variances and covariances, which Spark adds up in one pass and around
the mean, so neither gaps in the series nor a large constant delay matter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.params import SECONDS_PER_DAY

LINK = ["ip1", "ip2"]


def link_daily_cycle(current: DataFrame, min_bins: int = 24) -> DataFrame:
    """Amplitude, peak hour (UTC), strength and p-value of each link's daily wave.

    ``current`` has ``ip1, ip2, bin, median``.  ``strength`` is the share of the medians'
    variance that the wave explains.  Links need ``min_bins`` bins at three different
    times of day at least, and medians that aren't all equal.
    """
    time = F.pmod(F.col("bin"), F.lit(SECONDS_PER_DAY))
    angle = time * F.lit(2 * math.pi / SECONDS_PER_DAY)
    waves = current.select(*LINK, time.alias("time"), F.col("median").alias("y"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    pairs = ["yy", "yc", "ys", "cc", "ss", "cs"]
    sums = waves.groupBy(*LINK).agg(
        F.count("y").alias("n"),
        F.size(F.collect_set("time")).alias("times"),
        (F.min("y") < F.max("y")).alias("moves"),
        *[F.covar_pop(*pair).alias(pair) for pair in pairs],
    )
    yy, yc, ys, cc, ss, cs = map(F.col, pairs)
    whole = cc * ss - cs * cs
    fitted = sums.where((F.col("n") >= min_bins) & (F.col("times") >= 3) & F.col("moves")).select(
        *LINK, "n", ((yc * ss - ys * cs) / whole).alias("a"), ((ys * cc - yc * cs) / whole).alias("b"), yy, yc, ys
    )
    a, b = F.col("a"), F.col("b")
    rest = F.greatest(F.lit(1.0) - (a * yc + b * ys) / yy, F.lit(0.0))
    hour = F.pmod(F.atan2(b, a) * F.lit(12 / math.pi), F.lit(24.0))
    return fitted.select(
        *LINK,
        "n",
        F.sqrt(a * a + b * b).alias("amplitude"),
        F.when(hour < 24.0, hour).otherwise(0.0).alias("peak_hour"),
        (F.lit(1.0) - rest).alias("strength"),
        F.pow(rest, (F.col("n") - 3) / 2).alias("p_value"),
    )
